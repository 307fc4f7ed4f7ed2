"""Distinct rows and tagged unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct whole rows, or distinct values of the given columns. Nulls
    compare equal to nulls. Partially aggregated before the shuffle."""
    return (df if cols is None else df.select(*cols)).distinct()


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "type") -> DataFrame:
    """Bag union of differently shaped inputs, matched by column name, each
    row tagged with its input's name; a column an input lacks is null."""
    items = list(frames.items())
    out = None
    for tag, f in items:
        t = f.select(F.lit(tag).alias(tag_col), *f.columns)
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out
