"""Approximate statistics with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def approx_distinct_per_group(df: DataFrame, group: Column, value: str, bits: int = 14,
                              out: str = "estimate") -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per group. A group's
    sketch has at most 2^``bits`` registers, which give a standard error of
    about 1 / sqrt(2^``bits``), and is exact and small for few values."""
    return (df.where(F.col(value).isNotNull())
              .groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(bits))).alias(out)))


def approx_median_per_group(df: DataFrame, group: Column, value: Column, accuracy: int = 10_000,
                            out: str = "approx_median") -> DataFrame:
    """Greenwald-Khanna quantile sketch median per group: a value of the
    group whose rank error is at most n / accuracy."""
    return df.groupBy(group).agg(F.percentile_approx(value, 0.5, accuracy).alias(out))


def top_values(df: DataFrame, value: str, k: int = 10, max_rows: int = 20, out: str = "count",
               tracked: int = 10_000) -> DataFrame:
    """The most frequent non-null values: those counted at least as often as
    the ``k``-th most frequent one, at most ``max_rows`` of them.

    Each task keeps a sketch of at most ``tracked`` counters, whatever the number
    of distinct values. A count is off by at most about 5 / ``tracked`` of all rows.
    """
    top = df.agg(F.expr(f"approx_top_k(`{value}`, {int(max_rows)}, {int(tracked)})").alias("_top"))
    least = F.coalesce(F.get("_top", F.lit(k - 1))["count"], F.lit(0))
    kept = top.select(F.explode(F.filter("_top", lambda t: t["count"] >= least)).alias("_t"))
    return kept.select(F.col("_t.item").alias(value), F.col("_t.count").alias(out))
