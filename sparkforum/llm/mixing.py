"""Mix overlapping sources to target weights.

Documents are summed up by the set of sources they belong to. A min-cost flow
routes the words of each such set to the quotas of its sources; a second and a
third copy of the same words cost ever more, so repeats are spread as evenly
as the quotas allow. The flow says how often each set is taken. Whole rounds
take every document, and the rest takes documents in a seeded random order.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkforum.llm.words import count_words
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: How often a document can be taken.
COPIES = 3


def share_out(total: float, weights: Sequence[float], most: Sequence[float]) -> list[float]:
    """Divide ``total`` by weight. What exceeds a share's limit is divided
    again among the others, until no share is above its limit."""
    shares, open_ = [0.0] * len(weights), set(range(len(weights)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        if not (full := {i for i in open_ if weights[i] * unit > most[i]}):
            return [weights[i] * unit if i in open_ else s for i, s in enumerate(shares)]
        for i in full:
            shares[i] = float(most[i])
            total -= most[i]
        open_ -= full
    return shares


def route(sets: Sequence[Sequence[int]], sizes: Sequence[int], quotas: Sequence[int], copies: int = COPIES) -> list[int]:
    """Words to take from each set of sources, by min-cost flow.

    ``sets`` holds the source numbers of each set, ``sizes`` its words. Copy k
    of a word costs k. Each step adds flow along a cheapest path.
    """
    n = len(sets)
    start, end = n + len(quotas), n + len(quotas) + 1
    heads, room, cost, out = [], [], [], [[] for _ in range(end + 1)]

    def edge(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(heads))
            heads.append(y)
            room.append(c)
            cost.append(p)

    for i, members in enumerate(sets):
        for k in range(copies):
            edge(start, i, sizes[i], k + 1)
        for s in members:
            edge(i, n + s, copies * sizes[i], 0)
    for s, quota in enumerate(quotas):
        edge(n + s, end, quota, 0)
    while True:
        far, via, queue, waiting = {start: 0}, {}, deque([start]), {start}
        while queue:
            a = queue.popleft()
            waiting.discard(a)
            for e in out[a]:
                if room[e] and far[a] + cost[e] < far.get(heads[e], float("inf")):
                    far[heads[e]], via[heads[e]] = far[a] + cost[e], e
                    if heads[e] not in waiting:
                        waiting.add(heads[e])
                        queue.append(heads[e])
        if end not in via:
            taken = [0] * n
            for e in out[start]:
                taken[heads[e]] += room[e ^ 1]
            return taken
        path, a = [], end
        while a != start:
            path.append(via[a])
            a = heads[via[a] ^ 1]
        more = min(room[e] for e in path)
        for e in path:
            room[e] -= more
            room[e ^ 1] += more


def _set_of(sources: Column) -> Column:
    """The set of sources as text, such as ``["a",null]``."""
    return F.to_json(F.sort_array(F.array_distinct(sources)), {"ignoreNullFields": "false"})


def _draw(seed: int, *columns: Column) -> Column:
    """A seeded random number from 0 to 2^63 - 1 for a row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def _per_set(spark: SparkSession, rows: Sequence[Sequence], **columns: pa.DataType) -> DataFrame:
    """A table with one row for each set of sources. Made from Arrow, it has a
    size that the optimizer knows: it is broadcast while small, and the documents
    of a source that holds many of them are not shuffled into one task."""
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return spark.createDataFrame(pa.table([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], names=list(columns)))


def plan_mix(docs: DataFrame, sources: Column, weights: Sequence[float], seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is taken.

    ``sources`` is an array column of the sources a row belongs to; null is a
    source as well. In code point order, null last, they weigh ``weights``,
    repeated as needed. The targets add up to the words of all documents; none
    exceeds ``COPIES`` times its source's words.

    Returns the documents as (doc_id, set, draw, size) and a small table with
    one row for each set of sources: ``set``, ``source_size`` and ``target``
    (of its first source), ``rounds``, ``cut`` and ``swap``. A document is taken
    ``rounds`` times, and once more if its draw is at most ``cut``; for the one
    document whose draw is ``swap``, that last choice is turned round, which
    brings the words taken closest to the flow.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix")
    key = [F.col(f"`{id_col}`"), F.col(f"`{text_col}`")]
    (docs.select(key[0].cast("long").alias("doc_id"), _set_of(sources).alias("set"), _draw(seed, *key).alias("draw"),
                 count_words(key[1]).alias("size")).write.parquet(path))
    rows = spark.read.parquet(path)
    sums = sorted((r["set"], r["size"]) for r in rows.groupBy("set").agg(F.sum("size").alias("size")).collect())
    sets = [json.loads(s) for s, _ in sums]
    names = sorted({s for members in sets for s in members}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    words = [0] * len(names)
    for members, (_, size) in zip(sets, sums, strict=True):
        for s in members:
            words[number[s]] += size
    targets = share_out(sum(size for _, size in sums), [weights[i % len(weights)] for i in range(len(names))],
                        [COPIES * w for w in words])
    taken = route([[number[s] for s in members] for members in sets], [size for _, size in sums], [round(t) for t in targets])
    plan = [(name, words[number[members[0]]] if members else 0, targets[number[members[0]]] if members else 0.0,
             *(divmod(take, size) if size else (0, 0)))
            for (name, size), members, take in zip(sums, sets, taken, strict=True)]
    columns = {"set": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "rounds": pa.int64()}
    plans = _per_set(spark, plan, **columns, rest=pa.int64())

    # The bucket of draws in which the words of the rest are reached, then the draw.
    bucket = F.shiftright("draw", 51)
    so_far = F.sum("words").over(Window.partitionBy("set").orderBy("bucket"))
    reached = (rows.groupBy("set", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
               .withColumn("before", so_far - F.col("words")).join(plans, "set")
               .where("before <= rest and rest < before + words").select("set", "bucket", "before", "rest"))
    edges = _per_set(spark, reached.collect(), set=pa.string(), bucket=pa.int64(), before=pa.int64(), rest=pa.int64())
    middle = (F.col("before") + F.sum("size").over(Window.partitionBy("set").orderBy("draw", "doc_id")) - F.col("size") / 2)
    inside = rows.withColumn("bucket", bucket).join(edges, ["set", "bucket"]).withColumn("middle", middle)
    cuts = {r["set"]: r for r in inside.groupBy("set").agg(
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("draw"),
        F.min(F.col("bucket")).alias("bucket")).collect()}
    cut = lambda name: -1 if name not in cuts else cuts[name].draw if cuts[name].draw is not None else (cuts[name].bucket << 51) - 1
    plans = _per_set(spark, [(*p, cut(p[0])) for p in plan], **columns, rest=pa.int64(), cut=pa.int64())

    # One document to add or leave out whose size makes up best for the gap.
    gaps = rows.join(plans, "set").groupBy("set").agg(
        (F.first("rest") - F.sum(F.when(F.col("draw") <= F.col("cut"), F.col("size")).otherwise(0))).alias("gap"))
    gaps = _per_set(spark, gaps.collect(), set=pa.string(), gap=pa.int64())
    off = F.abs(F.abs("gap") - F.col("size"))
    fitting = ((F.col("gap") > 0) == (F.col("draw") > F.col("cut"))) & (off < F.abs("gap"))
    swaps = {r["set"]: r.best.draw for r in rows.join(plans, "set").join(gaps, "set").where(fitting).groupBy("set")
             .agg(F.min(F.struct(off.alias("off"), "draw")).alias("best")).collect()}
    return rows, _per_set(spark, [(*p[:4], cut(p[0]), swaps.get(p[0], -1)) for p in plan], **columns, cut=pa.int64(), swap=pa.int64())


def _times() -> Column:
    """How often a row is taken, from its draw and the plan of its set."""
    return F.col("rounds") + ((F.col("draw") <= F.col("cut")) != (F.col("draw") == F.col("swap"))).cast("long")


def mixed_documents(docs: DataFrame, sources: Column, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    plans = plan_mix(docs, sources, weights, seed)[1]
    marked = docs.select(F.struct("*").alias("row"), _set_of(sources).alias("set"), _draw(seed, F.col("doc_id"), F.col("text")).alias("draw"))
    times = marked.join(plans, "set").withColumn("times", _times()).where("times > 0")
    return times.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh
    5, 2, 1, 5, 2, 1 and so on."""
    rows, plans = plan_mix(read_table(spark, data_dir, "documents"), F.array("source"), (5, 2, 1))
    return rows.join(plans, "set").select("doc_id", "size", "source_size", "target", (_times() * F.col("size")).alias("taken"))
