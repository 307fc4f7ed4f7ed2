"""Whiten vectors: uncorrelated components of variance one.

Spark sums up the covariance of all vectors, whose size depends on their width
alone. Its eigenvectors are first taken in single precision and then corrected
in double precision by matrix products, after T. Ogita and K. Aishima,
"Iterative refinement for symmetric eigenvalue decomposition" (2018, 2019).
Eigenvalues too close for that are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.llm.vectors import finite_vectors, matrix
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: A component with less than this share of the first one's variance has none.
NO_VARIANCE = 1e-10
#: Eigenvalues closer than this multiple of the present error form a cluster.
CLOSE = 1000
_ROUNDS = 12


def _sums(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of an array that is measured per block of them.
    Each task sends one array, and Spark adds these up entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(matrix(batch.column(0), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    parts = vectors.select("vector").mapInArrow(run, f"part array<{kind}>")
    rows = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toPandas()
    return rows["total"].to_numpy()


def covariance(vectors: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance, with divisor n, of prepared vectors. They should lie
    around 0, so that products lose no digits; what is left of their mean is
    taken out."""
    upper = np.triu_indices(width + 1)

    def products(rows: np.ndarray) -> np.ndarray:
        rows = np.hstack([np.ones((len(rows), 1)), prepare(rows)])
        return (rows.T @ rows)[upper]

    full = np.zeros((width + 1, width + 1))
    full[upper] = _sums(vectors, width, products, "double")
    full = (full + np.triu(full, 1).T) / full[0, 0]
    return full[1:, 1:] - np.outer(full[0, 1:], full[0, 1:])


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and the unit eigenvectors in the same order.

    Starts from single precision. Each round corrects all vectors at once by
    how far they are from orthogonal and from diagonalising the matrix. Pairs
    of eigenvalues closer than the present error only get orthogonal vectors
    in that step; each cluster of them is then solved as a small matrix of its
    own, shifted by its mean so that the small differences keep their digits.
    """
    width = len(symmetric)
    size = np.abs(symmetric).max(initial=0)
    if not size:
        return np.zeros(width), np.eye(width)
    a, one = symmetric / size, np.eye(width)
    norm = np.linalg.norm(a, 2)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    least = np.inf
    for _ in range(_ROUNDS):
        rest, turned = one - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(rest))
        error = np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(rest, 2)
        if error < least:
            least, best = error, (values, x)
        if error <= 4 * width * np.finfo(float).eps:  # only rounding is left
            break
        order = np.argsort(values)
        x, values, rest, turned = x[:, order], values[order], rest[order][:, order], turned[order][:, order]
        cluster = np.concatenate([[0], np.cumsum(np.diff(values) > CLOSE * error)])
        close = cluster == cluster[:, None]
        mixed = (turned + turned.T + (values + values[:, None]) * rest) / 2
        x = x + x @ (rest / 2 + np.where(close, 0, mixed / np.where(close, 1, values - values[:, None])))
        for i in np.flatnonzero(np.bincount(cluster) > 1):
            part = x[:, cluster == i]
            small = part.T @ (a @ part - values[cluster == i].mean() * part)
            x[:, cluster == i] = part @ np.linalg.eigh((small + small.T) / 2)[1]
    values, x = best
    order = np.argsort(-values, kind="stable")
    return values[order] * size, (x / np.linalg.norm(x, axis=0))[:, order]


def _squares(n: int, rows: np.ndarray, rest: np.ndarray) -> list[int | None]:
    """Exact sums of (n * x - rest)^2 per row; null beyond a long."""
    most = n * float(np.abs(rows).max(initial=0)) + float(np.abs(rest).max(initial=0))
    whole = rows.astype(np.int64)
    if most**2 * rows.shape[1] >= 2**62:
        whole, rest = whole.astype(object), rest.astype(object)
    return [v if v < 2**63 else None for v in ((n * whole - rest) ** 2).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, components: int = 32, scale: float = 64) -> DataFrame:
    """The whitened components of every vector, strongest first.

    The first two columns of ``vectors`` are an id and an array of numbers;
    others are ignored. A number c counts as the whole number x = floor(scale
    * c); adding the same constant to all would change nothing. Rows whose
    vector is null or holds a null, NaN or infinite number, or one whose x has
    more than 53 bits, are left out. Shorter vectors are filled up with 0.
    Repeated rows count, and are returned, as often as they appear.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors that take
    part), ``deviation`` (n^2 times the squared distance to the mean, exact,
    null where it exceeds a long), ``whitened``, ``explained`` (the share of
    all variance) and ``identity_error`` (how far the covariance of the
    returned values is from the identity, measured on them). ``whitened`` is
    null for components without variance, as with fewer vectors than
    components; ``explained`` and ``identity_error`` are null if none has any.
    """
    spark = vectors.sparkSession
    clean = finite_vectors(vectors).where(F.forall("vector", lambda x: F.abs(x * scale) < 2.0**53))
    kind = f"vec_id {clean.schema['vec_id'].dataType.simpleString()}, deviation long, vector array<double>"
    width = clean.agg(F.max(F.size("vector"))).first()[0] or 0

    def counted(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(rows)], np.floor(rows * scale).sum(axis=0).astype(np.int64)])

    n, *sums = (int(v) for v in _sums(clean, width, counted, "long")) if width else (0,)
    centre = np.array([round(s / n) for s in sums], float)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.int64)
    spread = covariance(clean, width, lambda rows: np.floor(rows * scale) - centre) if width else np.zeros((0, 0))
    values, axes = eigenvectors(spread)
    kept = min(components, width)
    real = int((values[:kept] > NO_VARIANCE * values[:1].max(initial=0)).sum())
    turn = axes[:, :real] / np.sqrt(values[:real])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.floor(matrix(batch.column(1), width) * scale) - centre
            white = (rows - rest / max(n, 1)) @ turn
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * real, pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_squares(n, rows, rest), pa.int64()), lists],
                                             names=["vec_id", "deviation", "vector"])

    path = scratch_path(spark, "whitened")
    clean.mapInArrow(run, kind).write.parquet(path)
    white = spark.read.schema(kind).parquet(path)
    error = float(np.abs(covariance(white, real, lambda rows: rows) - np.eye(real)).max()) if real else None
    shares = [float(v) for v in values[:kept] / np.trace(spread)] if real else [None] * kept
    table = F.array(*(F.struct(F.lit(i + 1).alias("component"), F.lit(s).cast("double").alias("explained"))
                      for i, s in enumerate(shares))) if kept else F.array().cast("array<struct<component: int, explained: double>>")
    rows = white.select("vec_id", "deviation", "vector", F.explode(table).alias("c"))
    return rows.select("vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation",
                       F.get("vector", F.col("c.component") - 1).alias("whitened"), "c.explained",
                       F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
