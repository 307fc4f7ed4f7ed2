"""Approximate nearest vectors by inner product, with vantage-point trees.

All vectors are dealt into shards, and each shard is a tree: a vector, the
vantage point, splits its rows into a nearer and a farther half, and so on down
to small leaves. Blocks of queries meet every shard. The triangle inequality
says how near a half can be to a query; halves that can't hold one of its k
nearest are passed over.

Distances are angles. Vectors of a shard get one more component that brings all
of them to the length of the longest, which the queries have as 0. Then a
smaller angle to a query means a larger inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkforum.llm.vectors import finite_vectors, matrix
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: Rows of a shard and of a block of queries, fewer for wide vectors, and the
#: bytes that either may have. Rows of a leaf; blocks whose results a task holds.
SHARD_ROWS, QUERY_ROWS, BLOCK_BYTES = 8192, 1024, 1 << 23
LEAF, HELD = 256, 64
#: Angles are right to about 1e-8.
_SLACK = 1e-7


class Tree(NamedTuple):
    """Rows in the order of the leaves. Node i has the halves 2i+1 and 2i+2;
    ``near`` is the largest angle of its nearer half to its vantage point, and
    ``far`` the smallest of the other."""

    ids: np.ndarray
    rows: np.ndarray
    points: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b, -1, 1))


def grow(ids: np.ndarray, rows: np.ndarray) -> Tree:
    """The vantage-point tree of one shard."""
    lengths = np.linalg.norm(rows, axis=1)
    unit = np.hstack([rows, np.sqrt(np.maximum(lengths.max() ** 2 - lengths**2, 0))[:, None]]) / lengths.max()
    order, inner = np.arange(len(rows)), []
    todo = [(0, 0, len(rows))]
    for node, low, high in todo:
        if high - low > LEAF:
            part, middle = order[low:high], (low + high) // 2
            angles = _angles(unit[part], unit[part[0]])
            inner.append((node, part[0], np.partition(angles, middle - low - 1)[middle - low - 1], np.partition(angles, middle - low)[middle - low]))
            order[low:high] = part[np.argpartition(angles, middle - low)]
            todo += [(2 * node + 1, low, middle), (2 * node + 2, middle, high)]
    size = max((node for node, *_ in inner), default=-1) + 1
    points, near, far = np.zeros((size, rows.shape[1])), np.zeros(size), np.zeros(size)
    for node, point, near[node], far[node] in inner:
        points[node] = rows[point] / lengths.max()
    return Tree(ids[order], rows[order], points, near, far)


class Found:
    """The k best rows so far of a block of queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.lengths = np.linalg.norm(rows, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, who: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Compare some of the queries with some rows. Matrix products may round
        equal scores differently, so whatever comes close is scored once more,
        each pair in the same way."""
        scores = self.rows[who] @ rows.T
        scores[self.ids[who, None] == ids] = -np.inf
        least = self.scores[who, -1]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        rounding = 1e-15 * rows.shape[1] * self.lengths[who] * np.linalg.norm(rows, axis=1).max()
        query, row = np.nonzero((scores >= (least - rounding)[:, None]) & (scores > -np.inf))
        if not len(query):
            return
        query, at = who[query], np.unique(who[query])
        exact = (self.rows[query] * rows[row]).sum(axis=1)
        owner = np.concatenate([np.repeat(at, self.k), query])
        scores, found = np.concatenate([self.scores[at].ravel(), exact]), np.concatenate([self.found[at].ravel(), ids[row]])
        order = np.lexsort((found, -scores, owner))
        best = order[np.searchsorted(owner[order], at)[:, None] + np.arange(self.k)]
        self.scores[at], self.found[at] = scores[best], found[best]

    def search(self, tree: Tree, factor: float) -> int:
        """Look through a tree; returns how many pairs were compared."""
        longest, compared = np.linalg.norm(tree.rows, axis=1).max(), 0
        unit = self.rows / self.lengths[:, None]

        def visit(node: int, low: int, high: int, who: np.ndarray) -> None:
            nonlocal compared
            if high - low <= LEAF:
                self.add(who, tree.ids[low:high], tree.rows[low:high])
                compared += len(who) * (high - low)
                return
            angles, near, far, middle = _angles(unit[who], tree.points[node]), tree.near[node], tree.far[node], (low + high) // 2
            halves = [(2 * node + 1, low, middle, angles - near), (2 * node + 2, middle, high, far - angles)]
            if np.median(angles) > (near + far) / 2:
                halves.reverse()
            for child, start, end, least in halves:
                reach = np.arccos(np.clip(self.scores[who, -1] / (self.lengths[who] * longest), -1, 1))
                if len(stay := who[least * factor <= reach + _SLACK]):
                    visit(child, start, end, stay)

        visit(0, 0, len(tree.ids), np.arange(len(self.ids)))
        return compared


def _blocks(width: int, most: int, pack: Callable[[np.ndarray, np.ndarray], NamedTuple]):
    """Cut a column of ids and one of vectors into blocks and pack each."""
    size = max(1, min(most, BLOCK_BYTES // (8 * width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            while rows >= size:
                table = pa.Table.from_batches(held)
                yield made(table.slice(0, size))
                held, rows = table.slice(size).to_batches(), rows - size
        if rows:
            yield made(pa.Table.from_batches(held))

    def made(table: pa.Table) -> pa.RecordBatch:
        ids, vectors = (c.combine_chunks() for c in table.columns)
        parts = pack(ids.to_numpy(), matrix(vectors, width))
        return pa.RecordBatch.from_pydict({name: pa.array([part.tobytes()], pa.binary()) for name, part in parts._asdict().items()})

    return run


class Queries(NamedTuple):
    query_ids: np.ndarray
    query_rows: np.ndarray


def _search(width: int, k: int, factor: float):
    def result(found: Found) -> pa.RecordBatch:
        real = found.scores > -np.inf
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(found.ids, real.sum(axis=1))), pa.array(found.found[real]), pa.array(found.scores[real])],
                                          names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Found] = {}
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                numbers = {name: np.frombuffer(data) for name, data in row.items() if not name.endswith("ids")}
                if (key := row["query_ids"]) not in held:
                    if len(held) == HELD:
                        yield result(held.pop(next(iter(held))))
                    held[key] = Found(np.frombuffer(key, np.int64), numbers["query_rows"].reshape(-1, width), k)
                held[key].search(Tree(np.frombuffer(row["ids"], np.int64), numbers["rows"].reshape(-1, width),
                                      numbers["points"].reshape(-1, width), numbers["near"], numbers["far"]), factor)
        for found in held.values():
            yield result(found)

    return run


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int, factor: float = 3) -> DataFrame:
    """Each query's k nearest vectors by inner product, as found by the trees.

    Both tables hold an id and an array of numbers in their first two columns;
    others are ignored. A half of a tree is passed over when ``factor`` times
    its least possible angle exceeds the angle to the k-th best row so far:
    with 1 the result is exact, with more the search is faster and may miss
    rows. On vectors without any clusters, 3 finds over 99% of the nearest. Vectors that are null, empty or all zero, or that hold a null, NaN
    or infinite number, take no part, nor do rows without an id; shorter
    vectors are filled up with 0. A vector with the query's id is its own and
    not a candidate. Of repeated query ids one row counts. Equal scores go to
    the smaller id; a query has fewer rows where there are fewer candidates.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        real = finite_vectors(df).where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0))
        return real.select(F.col("vec_id").cast("long"), "vector")

    asked = clean(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    width = clean(vectors).select("vector").union(asked.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 1
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    useful = clean(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    path = scratch_path(spark, "vantage_trees")
    useful.mapInArrow(_blocks(width, SHARD_ROWS, grow), ", ".join(f"{c} binary" for c in Tree._fields)).write.parquet(f"{path}/trees")
    asked.mapInArrow(_blocks(width, QUERY_ROWS, Queries), "query_ids binary, query_rows binary").write.parquet(f"{path}/queries")
    # The queries meet all rows in blocks: what follows pairs blocks, not rows.
    tiles = spark.read.parquet(f"{path}/queries").crossJoin(spark.read.parquet(f"{path}/trees"))
    found = tiles.mapInArrow(_search(width, k, factor), "query_id long, vec_id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return near_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
