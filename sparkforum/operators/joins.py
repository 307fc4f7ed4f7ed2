"""Joins: the five join kinds, Bloom-screened, lookup (latest row per key),
bucketed shuffle-free, bounded cross product and shared-word pairs.

Outer joins are assembled from pieces Spark can split when one key is hot.
Adaptive execution splits a skewed partition only on a side whose unmatched
rows are not emitted from that partition (the streamed side of an inner join,
the preserved side of a left or right join), so a plain full outer join, or
a left join skewed on its right side, would leave a hot key in one task.
Instead:

* inner: a plain inner join;
* right: a plain right outer join (the right side may be split);
* left: inner join plus the left rows whose key is not among the distinct
  right keys (a left anti join against a pre-aggregated key set);
* full: right outer join plus those unmatched left rows;
* anti (symmetric): unmatched right rows plus unmatched left rows.

The distinct-key sets are partially aggregated, so a key that holds a third
of all rows contributes one row per task to the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.functions.text import whitespace_tokens
from sparkforum.operators.similar_sets import pairs_in_common
from sparkforum.session import scratch_path

JOIN_TYPES = ("inner", "left", "right", "full", "anti")


def normalize_join_type(how: str) -> str:
    """Accept a join type in any letter case; unknown types are an error."""
    h = (how or "").strip().lower()
    if h not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {', '.join(JOIN_TYPES)}")
    return h


def _unmatched(side: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    keys = other.select(F.col(other_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return side.join(keys, side[key] == keys["_k"], "left_anti")


def join_by_type(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str) -> DataFrame:
    """Equi-join on ``left_key = right_key`` (nulls never match) of the given
    kind: inner, left, right, full or anti (the symmetric anti join: unmatched
    rows of both sides). The two inputs must have distinct column names; the
    output has the left columns, then the right ones, null on a missing side.
    """
    how = normalize_join_type(how)
    cond = left[left_key] == right[right_key]
    cols = left.columns + right.columns
    if how == "inner":
        return left.join(right, cond, "inner").select(*cols)
    if how == "right":
        return left.join(right, cond, "right").select(*cols)
    left_only = _unmatched(left, left_key, right, right_key)
    if how == "left":
        return left.join(right, cond, "inner").select(*cols).unionByName(left_only, allowMissingColumns=True)
    if how == "full":
        return left.join(right, cond, "right").select(*cols).unionByName(left_only, allowMissingColumns=True)
    right_only = _unmatched(right, right_key, left, left_key)
    return (left_only.unionByName(right_only, allowMissingColumns=True)).select(*cols)


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_by_type(left, right, left_key, right_key, "inner")


def join_left(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_by_type(left, right, left_key, right_key, "left")


def join_right(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_by_type(left, right, left_key, right_key, "right")


def join_full(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_by_type(left, right, left_key, right_key, "full")


def join_anti_symmetric(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_by_type(left, right, left_key, right_key, "anti")


def join_bloom_prefiltered(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           fpp: float = 0.1, how: str = "inner") -> DataFrame:
    """Screen the right side with a Bloom filter of the left keys, then join.

    The filter only removes right rows that cannot match, so the result equals
    the plain join. Only inner and left joins may use it: right, full and anti
    joins need the unmatched right rows the screen would discard.
    """
    from sparkforum.operators.bloom import bloom_build, bloom_probe

    how = normalize_join_type(how)
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be screened by a Bloom filter")
    keys = left.agg(F.approx_count_distinct(left_key)).first()[0]
    bloom = bloom_build(left, left_key, fpp=fpp, n=keys)
    screened = bloom_probe(right, right_key, bloom)
    return join_by_type(left, screened, left_key, right_key, how)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The last row per key by ``order_by`` (greatest first field, then the
    next, ...), reduced to the key and ``values``. Partially aggregated."""
    pick = F.max_by(F.struct(*values), F.struct(*order_by)).alias("_r")
    return df.groupBy(key).agg(pick).select(key, *[F.col(f"_r.{v}").alias(v) for v in values])


def join_lookup(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner") -> DataFrame:
    """Look up each big-side row in a side with at most one row per key.

    ``how`` is ``inner`` (misses dropped) or ``left`` (misses kept, nulls).
    The strategy is chosen at run time: adaptive execution
    measures the lookup side after its shuffle stage and switches to a
    broadcast join when it is small, otherwise keeps the sort-merge join
    and splits skewed big-side partitions (the big side is the preserved
    side of a left join). This avoids computing a derived lookup twice.
    """
    how = normalize_join_type(how)
    if how not in ("inner", "left"):
        raise ValueError("a lookup join is inner or left")
    return big.join(small, big[big_key] == small[small_key], how)


def join_broadcast_inner(big: DataFrame, small: DataFrame, on: str, order_by: Sequence[str]) -> DataFrame:
    """Lookup join keeping only the last small-side row per key; misses are dropped."""
    values = [c for c in small.columns if c != on]
    lookup = latest_per_key(small, on, order_by, values).withColumnRenamed(on, "_lk")
    return join_lookup(big, lookup, on, "_lk", "inner").drop("_lk")


def join_broadcast_left(big: DataFrame, small: DataFrame, on: str, order_by: Sequence[str]) -> DataFrame:
    """As ``join_broadcast_inner``, keeping misses with null lookup columns."""
    values = [c for c in small.columns if c != on]
    lookup = latest_per_key(small, on, order_by, values).withColumnRenamed(on, "_lk")
    return join_lookup(big, lookup, on, "_lk", "left").drop("_lk")


def save_bucketed(df: DataFrame, keys: Sequence[str], buckets: int, path: str) -> DataFrame:
    """Store ``df`` at ``path``, bucketed and sorted by ``keys`` with one file
    per bucket, and return the stored rows. Two tables bucketed alike on their
    join keys join without a shuffle.

    Only a catalog table can be bucketed. Its entry is dropped once the rows
    have been resolved; the files stay.
    """
    spark = df.sparkSession
    table = f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
       .option("path", path).saveAsTable(table))
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every ordered pair of a row of ``left`` with a row of ``right``. Meant for
    short lists: the result has as many rows as the product of both."""
    return left.crossJoin(right)


def shared_word_pairs(df: DataFrame, id_col: str, text_col: str, min_shared: int = 3) -> DataFrame:
    """Ordered pairs of rows with different text sharing at least
    ``min_shared`` distinct case-sensitive white-space tokens.

    Each distinct text is compared once, however many rows have it, and only
    with texts that it shares rare or several tokens with. Output: left id,
    right id, shared_words (sorted by code point) and shared_count, both
    directions of each pair.
    """
    t = int(min_shared)
    if t < 1:
        raise ValueError("min_shared must be at least 1")
    rows = df.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
    path = scratch_path(df.sparkSession, "texts")
    (rows.select("_text").distinct()
         .select("_text", F.array_distinct(whitespace_tokens(F.col("_text"))).alias("_toks"), F.monotonically_increasing_id().alias("_n"))
         .where(F.size("_toks") >= t).write.parquet(path))
    texts = df.sparkSession.read.parquet(path)
    pairs = pairs_in_common(texts, "_n", "_toks", t)
    both = pairs.join(texts.select(F.col("_n").alias("a"), F.col("_toks").alias("_a")), "a").join(
        texts.select(F.col("_n").alias("b"), F.col("_toks").alias("_b")), "b")
    ways = F.explode(F.array(F.struct(F.col("a").alias("l"), F.col("b").alias("r")), F.struct(F.col("b").alias("l"), F.col("a").alias("r"))))
    shared = both.select(F.array_sort(F.array_intersect("_a", "_b")).alias("shared_words"), ways.alias("_way")).select("_way.*", "shared_words")
    known = rows.join(texts, "_text").select("_n", "_id")
    return (shared.join(known.toDF("l", "left_id"), "l").join(known.toDF("r", "right_id"), "r")
                  .where(F.col("left_id") != F.col("right_id"))
                  .select("left_id", "right_id", "shared_words", F.size("shared_words").alias("shared_count")))
