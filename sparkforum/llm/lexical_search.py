"""Rank all documents by the words they share with each search item.

The words that the items ask for are dealt to a few owners, rare words first.
Every owner has the occurrences of its words in all documents, in slices of a
few thousand documents. A bundle of items visits the owners one after another
and carries the scores that it has gathered: at each, it is joined to the
owner's occurrences slice by slice and adds what these are worth. Documents
that can't be among the best of their slice any more, whatever the later owners
add, are left behind, so few of them travel on to the owners of common words.

After A. Moffat, W. Webber, J. Zobel and R. Baeza-Yates, "A pipelined
architecture for distributed text query evaluation" (2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkforum.llm.words import distinct, word_blocks
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: A bundle ends at so many items, or words of items; more items make more bundles.
BUNDLE_ITEMS, BUNDLE_WORDS = 1024, 1 << 20
#: A slice ends at so many documents, or words that they share with the bundle.
SLICE_DOCUMENTS, SLICE_WORDS = 8192, 1 << 21
#: Shares of all occurrences that the owners up to each one hold, rare words first.
OWNERS = (0.03, 0.15, 0.45, 1.0)

_SLICES = "slice long, doc_ids binary, lengths binary, docs binary, words binary, counts binary"
_POSTINGS = "owner int, slice long, docs binary, words binary, impacts binary"
_BUNDLES = "slice long, doc_ids binary, at binary, scores binary"


class Bundle(NamedTuple):
    """Some items and the sorted hashes of their words. Item ``items[i]`` has
    the word number ``words[i]``; both are sorted by word."""

    item_ids: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    words: np.ndarray


def _bundles(items: DataFrame) -> Iterator[Bundle]:
    """The items in bundles of bounded size, fetched one after another."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in word_blocks(batch.column(1), marks=False):
                words = [distinct(found.hashes[a:b]).tobytes() for a, b in zip(found.bounds, found.bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(words, pa.binary())], names=["item_id", "words"])

    def bundle(held: list[tuple[int, np.ndarray]]) -> Bundle:
        words = np.concatenate([w for _, w in held])
        item = np.repeat(np.arange(len(held)), [len(w) for _, w in held])
        hashes, number = np.unique(words, return_inverse=True)
        order = np.argsort(number, kind="stable")
        return Bundle(np.array([i for i, _ in held], np.int64), hashes, item[order], number[order])

    held, size = [], 0
    for row in items.mapInArrow(hashed, "item_id long, words binary").toLocalIterator():
        if len(row["words"]):
            held.append((row["item_id"], np.frombuffer(row["words"], np.uint64)))
            size += len(held[-1][1])
        if len(held) == BUNDLE_ITEMS or size >= BUNDLE_WORDS:
            yield bundle(held)
            held, size = [], 0
    if held:
        yield bundle(held)


def _occurrences(wanted: np.ndarray):
    """Slices of documents: their lengths in words, and for each wanted word of
    a document the document's place in the slice, the word's number and how
    often it occurs. Documents without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, documents, size = TaskContext.get().partitionId() << 32, [], 0, 0

        def made() -> pa.RecordBatch:
            starts = np.cumsum([0] + [len(h[0]) for h in held])
            ids, lengths, docs, words, counts = (np.concatenate(c) for c in zip(*held))
            docs = docs + np.repeat(starts[:-1], [len(h[2]) for h in held])
            data = [ids, lengths, docs.astype(np.int32), words.astype(np.int32), counts.astype(np.int32)]
            return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([d.tobytes()], pa.binary()) for d in data)],
                                              names=["slice", "doc_ids", "lengths", "docs", "words", "counts"])

        for batch in batches:
            for rows, found in word_blocks(batch.column(1), marks=False, size=1 << 20):
                lengths = np.diff(found.bounds)
                real = lengths > 0
                doc = np.repeat(np.cumsum(real) - 1, lengths)
                word = np.minimum(np.searchsorted(wanted, found.hashes), len(wanted) - 1)
                hit = wanted[word] == found.hashes
                pairs, counts = np.unique(doc[hit] * len(wanted) + word[hit], return_counts=True)
                ids = batch.column(0)[rows].to_numpy()[real]
                held.append((ids, lengths[real], pairs // len(wanted), pairs % len(wanted), counts))
                documents, size = documents + len(ids), size + len(pairs)
                if documents >= SLICE_DOCUMENTS or size >= SLICE_WORDS:
                    yield made()
                    number, held, documents, size = number + 1, [], 0, 0
        if documents:
            yield made()

    return run


def _counted(words: int):
    """How many documents there are, how many words they have, and how many of
    them have each wanted word, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words + 2, np.int64)
        for batch in batches:
            for lengths, found in zip(batch.column(0), batch.column(1)):
                lengths = np.frombuffer(lengths.as_py(), np.int64)
                total += np.concatenate([[len(lengths), lengths.sum()], np.bincount(np.frombuffer(found.as_py(), np.int32), minlength=words)])
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    return run


def _dealt(owner: np.ndarray, documents: int, length: int):
    """The occurrences by owner, with what each is worth per unit of weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                docs, words, counts = (np.frombuffer(row[c], np.int32) for c in ("docs", "words", "counts"))
                damping = 50 + 50 * lengths * documents // length
                impacts = 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 20 * damping[docs])
                for o in range(len(OWNERS)):
                    at = np.flatnonzero(owner[words] == o)
                    at = at[np.argsort(words[at], kind="stable")]
                    data = [docs[at], words[at], impacts[at].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array([o], pa.int32()), pa.array([row["slice"]]), *(pa.array([d.tobytes()], pa.binary()) for d in data)],
                                                     names=["owner", "slice", "docs", "words", "impacts"])

    return run


def _visit(bundle: Bundle, weights: np.ndarray, later: np.ndarray, k: int):
    """Add one owner's part to the scores of a slice. ``later`` is the most
    that the owners still to come can add for each item."""

    def run(carried: pa.Table, postings: pa.Table) -> pa.Table:
        row = carried.to_pylist()[0]
        documents = len(row["doc_ids"]) // 8
        scores = np.zeros(len(bundle.item_ids) * documents, np.int64)
        scores[np.frombuffer(row["at"], np.int64)] = np.frombuffer(row["scores"], np.int64)
        scores = scores.reshape(-1, documents)
        for part in postings.select(["docs", "words", "impacts"]).to_pylist():
            docs, words, impacts = (np.frombuffer(part[c], np.int32) for c in ("docs", "words", "impacts"))
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(words))):
                word = words[start]
                asking = bundle.items[slice(*np.searchsorted(bundle.words, [word, word + 1]))]
                scores[asking[:, None], docs[start:end]] += weights[word] * impacts[start:end].astype(np.int64)
        least = np.ones(len(scores), np.int64)
        if documents > k:
            least = np.maximum(least, np.partition(scores, documents - k, axis=1)[:, documents - k] - later)
        at = np.flatnonzero(scores >= least[:, None])
        return pa.table({"slice": [row["slice"]], "doc_ids": pa.array([row["doc_ids"]], pa.binary()),
                         "at": pa.array([at.tobytes()], pa.binary()), "scores": pa.array([scores.ravel()[at].tobytes()], pa.binary())})

    return run


def _hits(item_ids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, at, scores = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "at", "scores"))
                item, doc = np.divmod(at, len(doc_ids))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (item_ids[item], doc_ids[doc], scores)], names=["item_id", "doc_id", "score"])

    return run


def _search(documents: DataFrame, bundle: Bundle, k: int, path: str) -> DataFrame:
    """The best documents of every slice for each item of a bundle."""
    spark, words = documents.sparkSession, len(bundle.hashes)
    documents.mapInArrow(_occurrences(bundle.hashes), _SLICES).write.parquet(f"{path}/slices")
    slices = spark.read.schema(_SLICES).parquet(f"{path}/slices")
    parts = slices.select("lengths", "words").mapInArrow(_counted(words), "part array<long>")
    totals = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toPandas()["total"].to_numpy()
    count, length, having = (int(totals[0]), int(totals[1]), totals[2:]) if len(totals) else (0, 0, np.zeros(words, np.int64))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in having], np.int64)
    order = np.argsort(having, kind="stable")
    owner = np.empty(words, int)
    owner[order] = np.minimum(np.searchsorted(OWNERS, np.cumsum(having[order]) / max(int(having.sum()), 1)), len(OWNERS) - 1)

    slices.mapInArrow(_dealt(owner, count, length), _POSTINGS).write.partitionBy("owner").parquet(f"{path}/owners")
    postings = spark.read.schema(_POSTINGS).parquet(f"{path}/owners")
    none = F.lit(b"")
    carried = slices.select("slice", "doc_ids", none.alias("at"), none.alias("scores"))
    for o in range(len(OWNERS)):
        # No occurrence is worth a million or more per unit of weight.
        later = np.bincount(bundle.items, (weights * (owner > o))[bundle.words], len(bundle.item_ids)).astype(np.int64) * 1_000_000
        owned = postings.where(F.col("owner") == o).drop("owner")
        carried = carried.groupBy("slice").cogroup(owned.groupBy("slice")).applyInArrow(_visit(bundle, weights, later, k), _BUNDLES)
    return carried.mapInArrow(_hits(bundle.item_ids), "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k documents that share most with each item, by weighted words.

    The first two columns of each table are an id and a text; others are
    ignored. Words are runs of letters and digits, where every character
    beyond ASCII counts as a letter and only A-Z are folded. With N documents
    that have words, L words in all of them and df documents that have a word,
    the word weighs w = floor(1000 ln((2N + 2) / (2df + 1))). It adds
    w * (10^9 tf div (1000 tf + 20 m)) to a document that has n words and this
    one tf times, where m = 50 + 50 n N div L. An item's repeated words count
    once, and whole texts count whatever their length.

    Null and empty texts have no words: such documents are never found, and
    such items find none. Rows without an id are left out. Of items with the
    same id, the smallest text counts; repeated documents are ranked each.
    Equal scores are ranked by ascending id. Documents with a score of 0 are
    left out, so that an item can have fewer than k.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    spark = documents.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        key, text = (F.col(f"`{c}`") for c in df.columns[:2])
        return df.select(key.cast("long").alias("id"), text.cast("string").alias("text")).where(key.isNotNull() & text.isNotNull())

    path, hits = scratch_path(spark, "lexical_search"), "item_id long, doc_id long, score long"
    found = spark.createDataFrame([], hits)
    for number, bundle in enumerate(_bundles(clean(items).groupBy("id").agg(F.min("text").alias("text")))):
        found = found.union(_search(clean(documents), bundle, k, f"{path}/{number}"))
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                            read_table(spark, data_dir, "benchmark").select("item_id", "text"), 50)
