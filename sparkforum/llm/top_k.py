"""Exact nearest vectors by inner product, as products of packed blocks.

Queries and vectors are packed into blocks. Every block of queries meets every
block of vectors in one matrix product, from which each query keeps its k best
scores. A task merges the lists of the blocks it has seen, and the lists of all
tasks are merged sixteen at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: Rows of a block of queries and of vectors: a product has 8 million scores.
QUERY_ROWS, VECTOR_ROWS = 1024, 8192
#: Lists that one step merges; query blocks whose lists a task holds.
MERGED, HELD = 16, 64


def _pack(rows: int, scale: float):
    """Blocks of whole-number vectors, in ascending id."""

    def block(ids: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> list[pa.Array]:
        width = int(lengths.max())
        matrix = np.zeros((len(ids), width))
        matrix[np.arange(width) < lengths[:, None]] = np.floor(values * scale)
        order = np.argsort(ids, kind="stable")
        exact = np.float32 if np.abs(matrix).max(initial=0) < 1 << 24 else np.float64
        return [pa.array([ids[order].tobytes()], pa.binary()), pa.array([width], pa.int32()),
                pa.array([matrix[order].astype(exact).tobytes()], pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= rows:
                table = pa.Table.from_batches(held)
                yield made(table.slice(0, rows))
                held = table.slice(rows).to_batches()
        if sum(map(len, held)):
            yield made(pa.Table.from_batches(held))

    def made(table: pa.Table) -> pa.RecordBatch:
        vectors = table.column(1).combine_chunks()
        return pa.RecordBatch.from_arrays(
            block(table.column(0).to_numpy(), np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()),
            names=["ids", "width", "vectors"])

    return run


def _matrix(row: dict, name: str) -> tuple[np.ndarray, np.ndarray]:
    ids, data = np.frombuffer(row[f"{name}_ids"], np.int64), row[f"{name}_vectors"]
    kind = np.float32 if len(data) == 4 * len(ids) * row[f"{name}_width"] else np.float64
    return ids, np.frombuffer(data, kind).reshape(len(ids), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products; single precision only where it is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    kind = np.float32 if most < 1 << 24 else np.float64
    return a.astype(kind, copy=False) @ b.astype(kind, copy=False).T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids, which ascend by
    column; equal scores go to the smaller id."""
    n = scores.shape[1]
    if n <= k:
        return scores.astype(np.float64), np.broadcast_to(ids, scores.shape)
    least = np.partition(scores, n - k, axis=1)[:, n - k, None]
    above, equal = scores > least, scores == least
    equal &= np.cumsum(equal, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    at = np.nonzero(above | equal)[1].reshape(-1, k)
    return np.take_along_axis(scores, at, 1).astype(np.float64), ids[at]


def _search(k: int):
    def rows(held: dict) -> pa.RecordBatch:
        queries = np.concatenate([q for q, _, _ in held.values()])
        scores, ids = (np.concatenate([x[i].ravel() for x in held.values()]) for i in (1, 2))
        widths = np.concatenate([np.isfinite(s).sum(axis=1) for _, s, _ in held.values()])
        real = np.isfinite(scores)
        top = pa.StructArray.from_arrays([pa.array((-scores[real]).astype(np.int64)), pa.array(ids[real])], names=["minus", "vec_id"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(widths)]), pa.int32()), top)
        part = pa.array(np.full(len(queries), TaskContext.get().partitionId()), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(queries), part, lists], names=["query_id", "part", "top"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                (queries, a), (ids, b) = _matrix(row, "query"), _matrix(row, "vector")
                scores = _products(a, b)
                low, high = np.searchsorted(ids, queries), np.searchsorted(ids, queries, "right")
                for q in np.flatnonzero(low < high):
                    scores[q, low[q] : high[q]] = -np.inf
                scores, found = best(scores, ids, k)
                if (key := row["query_ids"]) in held:
                    scores, found = np.hstack([held[key][1], scores]), np.hstack([held[key][2], found])
                    order = np.lexsort((found, -scores), axis=1)[:, :k]
                    scores, found = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
                elif len(held) == HELD:
                    yield rows(held)
                    held = {}
                held[key] = queries, scores, found
        if held:
            yield rows(held)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 64) -> DataFrame:
    """Each query's k highest inner products over all vectors but its own.

    Both tables hold an id and an array of numbers x, which count as
    floor(scale * x). Arrays that are null or hold a null, NaN or infinite
    number take no part, nor do rows without an id; missing components of
    shorter arrays count as 0. A vector with the query's id is its own. Equal
    scores go to the smaller id. Repeated vectors count as often as they
    appear; of repeated query ids one row is searched for. Scores are exact up
    to 2^53. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        key, values = (F.col(f"`{c}`") for c in df.columns[:2])
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(key.cast("long").alias("id"), values.cast("array<double>").alias("vector")).where(
            key.isNotNull() & values.isNotNull() & finite & (F.size(values) > 0))

    def packed(df: DataFrame, rows: int, name: str) -> DataFrame:
        blocks = df.mapInArrow(_pack(rows, scale), "ids binary, width int, vectors binary")
        return blocks.toDF(*(f"{name}_{c}" for c in blocks.columns))

    asked = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    path = scratch_path(spark, "top_k")
    packed(asked, QUERY_ROWS, "query").write.parquet(f"{path}/queries")
    packed(clean(vectors), VECTOR_ROWS, "vector").write.parquet(f"{path}/vectors")
    # Pairs of blocks, not of rows: this is the matrix product, tile by tile.
    tiles = spark.read.parquet(f"{path}/queries").crossJoin(spark.read.parquet(f"{path}/vectors"))
    kind = "query_id long, part int, top array<struct<minus: long, vec_id: long>>"
    tiles.mapInArrow(_search(k), kind).write.parquet(f"{path}/lists")
    lists = spark.read.schema(kind).parquet(f"{path}/lists")
    parts = (lists.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        lists = lists.groupBy("query_id", F.floor(F.col("part") / MERGED).alias("part")).agg(merged)
        parts = -(-parts // MERGED)
        if parts == 1:
            break
    best_first = lists.select("query_id", F.posexplode("top").alias("at", "hit"))
    return best_first.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
