"""Columns of vectors: which rows take part, and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def finite_vectors(df: DataFrame) -> DataFrame:
    """The first two columns of a table as ``vec_id`` and ``vector``, an array
    of doubles, without rows whose vector is null or holds a null, NaN or
    infinite number."""
    key, values = (F.col(f"`{c}`") for c in df.columns[:2])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(key.alias("vec_id"), values.cast("array<double>").alias("vector")).where(F.col("vector").isNotNull() & finite)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; 0 stands for what shorter ones lack."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows
