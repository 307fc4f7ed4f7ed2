"""Nesting child rows into arrays of their parent rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def nest_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                  fields: Sequence[str], order_by: Sequence[str], into: str = "children",
                  parent_fields: Sequence[str] | None = None) -> DataFrame:
    """One row per parent with the array of its children's ``fields``,
    ordered by ``order_by`` (then by the remaining fields), duplicates kept,
    ``[]`` when it has none. Children whose key is null or names no parent
    are left out.

    Children are aggregated per key first; the result is hash-partitioned on
    the key, so the join with the parents shuffles only the parent side.
    """
    sort_fields = list(order_by) + [f for f in fields if f not in order_by]
    elem_type = StructType([StructField(f, children.schema[f].dataType, True) for f in fields])
    grouped = (children.where(F.col(child_key).isNotNull())
                       .groupBy(F.col(child_key).alias("_pk"))
                       .agg(F.sort_array(F.collect_list(F.struct(*sort_fields))).alias("_kids")))
    reordered = F.transform(F.col("_kids"), lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    keep = list(parent_fields) if parent_fields is not None else parents.columns
    joined = parents.join(grouped, parents[parent_key] == grouped["_pk"], "left")
    empty = F.array().cast(ArrayType(elem_type))
    return joined.select(*[parents[c] for c in keep],
                         F.coalesce(reordered, empty).alias(into))


def nest_self(df: DataFrame, id_col: str, parent_col: str, fields: Sequence[str],
              order_by: Sequence[str], into: str = "answers",
              parent_fields: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null parent are roots; each gets the array of the rows
    whose parent it is (one level only). Rows replying to a non-root, or to a
    missing row, appear nowhere."""
    roots = df.where(F.col(parent_col).isNull())
    kids = df.where(F.col(parent_col).isNotNull())
    return nest_children(roots, kids, id_col, parent_col, fields, order_by, into, parent_fields)
