"""Spread documents over shards that are even in bytes, words and rows.

Texts are hashed into a fixed number of buckets, and each bucket is summed up
as a vector of its bytes, words and rows. The buckets are packed on the
driver, heaviest first, each where the dot product of its vector with what
the shard has left is highest. Equal texts share a bucket and so a shard. A
text whose copies weigh much is packed by itself, and a bucket that still
weighs much in smaller buckets. Only the copies of a text that no shard could
hold are dealt out to several.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkforum.llm.words import count_words
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

BUCKETS, PARTS = 2048, 32
#: The share of a shard up to which a bucket stays in one piece, and a text in its bucket.
WHOLE = 1 / 32
#: What bytes, words and rows count for in the dot product. Shards take as long
#: to read as they have bytes.
WEIGHTS = (8.0, 1.0, 1.0)


def pack(vectors: np.ndarray, shards: int, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """A shard for each vector, given as shares of one shard's capacity."""
    left = np.ones((shards, vectors.shape[1]))
    place = np.zeros(len(vectors), np.int64)
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        place[i] = np.argmax(left @ (vectors[i] * weights))
        left[place[i]] -= vectors[i]
    return place


def _placed(cells: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each cell (cell, part, bytes, words, rows). Cells below 0
    are texts, in parts; the others are small buckets."""
    sizes = cells[:, 2:].astype(float)
    shares = sizes * shards / np.maximum(sizes.sum(axis=0), 1)
    text = cells[:, 0] < 0
    groups, back = np.unique(np.where(text, cells[:, 0], cells[:, 0] % BUCKETS), return_inverse=True)
    whole = np.zeros((len(groups), 3))
    np.add.at(whole, back, shares)
    # An over-full group's cells are items of their own.
    split = whole.max(axis=1)[back] > np.where(text, 1, WHOLE)
    items, item = np.unique(np.where(split, len(groups) + np.arange(len(cells)), back), return_inverse=True)
    vectors = np.zeros((len(items), 3))
    np.add.at(vectors, item, shares)
    return pack(vectors, shards)[item]


def _heavy_texts(rows: DataFrame, shards: int) -> DataFrame:
    """The hashes of texts whose copies weigh more than ``WHOLE``, numbered
    from -1 down. There are at most ``3 * shards / WHOLE``."""
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    totals = rows.agg(*sums).first()
    heavy = F.greatest(*(F.col(c) * shards / max(totals[c] or 0, 1) for c in ("size", "words", "rows"))) > WHOLE
    hashes = rows.groupBy("hash").agg(*sums).where(heavy).select("hash").collect()
    return rows.sparkSession.createDataFrame([(r.hash, -1 - i) for i, r in enumerate(hashes)], "hash long, heavy int")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row a shard and a gapless place in it.

    A row's size is its text's UTF-8 bytes plus 1; a null text has no bytes.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (from 0 in each shard). Equal texts go to one shard unless they
    are too many for it. Rows without an id, and repeated rows, get places of
    their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    path = scratch_path(spark, "shards")
    # Kept once: the parts are dealt by row number, which a later run could deal otherwise.
    (docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"), count_words(text).alias("words"),
                 F.xxhash64(text).alias("hash"),
                 F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part")).write.parquet(path))
    rows = spark.read.parquet(path)
    rows = rows.join(F.broadcast(_heavy_texts(rows, shards)), "hash", "left").select(
        "doc_id", "size", "text_crc32", "words",
        F.coalesce("heavy", F.pmod("hash", F.lit(BUCKETS * PARTS)).cast("int")).alias("cell"),
        F.when(F.col("heavy").isNull(), 0).otherwise(F.col("part")).alias("part"))
    sums = rows.groupBy("cell", "part").agg(F.sum("size"), F.sum("words"), F.count("*")).orderBy("cell", "part")
    cells = np.array([tuple(r) for r in sums.collect()], np.int64).reshape(-1, 5)
    shard = _placed(cells, shards)
    # Where a cell's rows begin in its shard.
    order = np.argsort(shard, kind="stable")
    before = np.cumsum(cells[order, 4]) - cells[order, 4]
    first = np.searchsorted(shard[order], shard[order])
    begin = np.empty(len(cells), np.int64)
    begin[order] = before - before[first]
    places = spark.createDataFrame(np.column_stack([cells[:, :2], shard, begin]).tolist(),
                                   "cell int, part int, shard int, begin long")
    number = F.row_number().over(Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("number", number).join(places, ["cell", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("number")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
