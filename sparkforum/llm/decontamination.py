"""Find passages of benchmark items in documents.

A document is contaminated by an item when some window of as many words as
the item is similar enough to it. A document with fewer words than the item is
one window. Every window is held against the items of its length, or longer
ones if it is a whole document, in three steps:

1. A similar window consists mostly of the item's shingles, so windows with
   too few shingles of any item of that length are out. This loses none.
2. A window's SimHash of 256 bits is compared with those of the items. It is
   cut into 16 blocks: two fingerprints that differ in at most 63 bits differ in
   at most 3 bits of some block, so looking up every block value with up to 3
   bits changed finds all items within that radius.
3. The exact similarity of the windows' shingles, weighted by how often each
   occurs, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.llm.near_duplicates import row_key
from sparkforum.llm.words import mix, released, shingle_hashes, word_blocks, word_hashes
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

BITS, BLOCKS, NEAR = 256, 16, 3
#: The most bits in which a fingerprint may differ. Sets of similarity 0.8
#: differ in 39 bits on average, with a deviation of 6.
RADIUS = BLOCKS * (NEAR + 1) - 1
#: Items that are shared with the tasks at once; more take further passes.
ITEMS = 50_000

#: All ways to change up to NEAR bits of a block of 16.
_CHANGES = np.array([sum(1 << b for b in bits) for n in range(NEAR + 1) for bits in combinations(range(16), n)], np.uint16)


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """The SimHash of each row of shingle hashes, as 16 blocks of 16 bits."""
    votes = np.empty((len(shingles), BITS), np.int32)
    for i in range(BITS // 64):
        bits = np.unpackbits(mix(shingles + np.uint64(i)).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
        votes[:, 64 * i : 64 * i + 64] = 2 * bits.sum(axis=1, dtype=np.int32) - shingles.shape[1]
    return np.packbits(votes > 0, axis=1).view(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two runs of shingles."""
    both, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(w, minlength=len(both)) for w in (where[: len(a)], where[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class Items:
    """Benchmark items of one length in words."""

    def __init__(self, ids: list[int], shingles: np.ndarray):
        self.ids, self.shingles = ids, shingles
        self.known = np.unique(shingles)
        self.prints = fingerprints(shingles)
        order = np.argsort(self.prints, axis=0, kind="stable")
        self.index = [(self.prints[order[:, i], i], order[:, i]) for i in range(BLOCKS)]

    def near(self, window: np.ndarray) -> np.ndarray:
        """Items whose fingerprint is within the radius of the window's."""
        print_ = fingerprints(window[None])[0]
        if len(self.ids) < len(_CHANGES):
            # Looking at every item's blocks is less work than looking up every change.
            apart = np.bitwise_count(self.prints ^ print_)
            return np.flatnonzero((apart.min(axis=1) <= NEAR) & (apart.sum(axis=1) <= RADIUS))
        found = []
        for value, (values, items) in zip(print_, self.index, strict=True):
            low, high = (np.searchsorted(values, value ^ _CHANGES, side) for side in ("left", "right"))
            found += [items[a:b] for a, b in zip(low[low < high], high[low < high], strict=True)]
        if not found:
            return np.empty(0, np.int64)
        items = np.unique(np.concatenate(found))
        return items[np.bitwise_count(self.prints[items] ^ print_).sum(axis=1) <= RADIUS]


def _by_length(items: list[tuple[int, str]], width: int) -> dict[int, Items]:
    groups: dict[int, list] = {}
    for item_id, text in items:
        if len(words := word_hashes(text.encode())):
            groups.setdefault(len(words), []).append((item_id, shingle_hashes(words, width)))
    return {n: Items([i for i, _ in group], np.stack([s for _, s in group])) for n, group in groups.items()}


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the known ones, which ascend."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _matches(words: np.ndarray, seen: np.ndarray, groups: dict[int, Items], width: int,
             percent: int) -> Iterator[tuple[int, float, int, int]]:
    """(item, similarity, first word, words) of the best window for each item.
    ``seen`` has the places of shingles that any item has."""
    best: dict[int, tuple[float, int, int]] = {}
    full = shingle_hashes(words, width)
    for n, items in groups.items():
        # Items shorter than a shingle are one shingle of their own width.
        shingles = full if n >= width else shingle_hashes(words, n)
        size = max(n - width, 0) + 1
        # A document shorter than the item is one window, if it is long enough to be similar.
        if 100 * len(shingles) < percent * size:
            continue
        span = min(size, len(shingles))
        places = seen if n >= width else np.arange(len(shingles))
        places = places[_in(shingles[places], items.known)]
        if 100 * len(places) < percent * size:
            continue
        hits = np.zeros(len(shingles) + 1, np.int64)
        hits[places + 1] = 1
        hits = np.cumsum(hits)
        for at in np.flatnonzero(100 * (hits[span:] - hits[:-span]) >= percent * size).tolist():
            window = shingles[at : at + span]
            for i in items.near(window).tolist():
                score = similarity(window, items.shingles[i])
                if 100 * score >= percent - 1e-9 and score > best.get(items.ids[i], (0.0,))[0]:
                    best[items.ids[i]] = score, at, min(n, len(words))
    return ((item, *found) for item, found in best.items())


def _scan(shared, width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _by_length(shared.value, width)
        known = np.unique(np.concatenate([np.zeros(1, np.uint64), *(items.known for n, items in groups.items() if n >= width)]))
        maybe = np.zeros(1 << 22, bool)
        maybe[(known >> np.uint64(42)).astype(np.int64)] = True
        short = min(groups, default=width) < width
        for batch in batches:
            rows, found = [], []
            for part, words in word_blocks(batch.column(1), size=1 << 19):
                # Most texts share no shingle with any item.
                shingles = shingle_hashes(words.hashes, width)
                seen = np.flatnonzero(maybe[(shingles >> np.uint64(42)).astype(np.int64)])
                seen = seen[_in(shingles[seen], known)]
                begin, end = (np.searchsorted(seen, words.bounds[i]) for i in (slice(-1), slice(1, None)))
                for i in (range(len(begin)) if short else np.flatnonzero(begin < end).tolist()):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    # A shingle that runs into the next text is none of this one.
                    own = seen[begin[i] : end[i]]
                    for match in _matches(words.hashes[a:b], own[own <= b - width] - a, groups, width, percent):
                        rows.append(part.start + i)
                        found.append(match)
            columns = list(zip(*found, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[batch.schema.names[0], "item_id", "similarity", "first_word", "n_words"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The benchmark items that documents contain.

    ``benchmark`` holds item ids and texts. Returns one row per document row and
    item with a window of similarity ``percent`` / 100 or more: the document's
    id, ``item_id``, and of its best window ``similarity``, ``first_word`` and
    ``n_words``. Null texts and texts without words match nothing, and items
    without an id or words are never found. Other columns are ignored.
    """
    spark = docs.sparkSession
    key, text = (F.col(f"`{c}`") for c in benchmark.columns[:2])
    items = benchmark.select(key.cast("long").alias("id"), text.alias("text")).where("id is not null and text is not null")
    passes = -(-items.count() // ITEMS)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias(id_col), F.col(f"`{text_col}`").alias("text"))
    kind = f"`{id_col}` long, item_id long, similarity double, first_word long, n_words long"
    found = []
    for i in range(max(passes, 1)):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(max(passes, 1))) == i)
        shared = spark.sparkContext.broadcast([tuple(r) for r in some.collect()])
        found.append(rows.mapInArrow(released(_scan(shared, width, percent)), kind))
    return reduce(DataFrame.unionAll, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the rows that contain a benchmark item."""
    path = scratch_path(docs.sparkSession, "leaks")
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    find_leaks(docs.select(row_key().alias("row_key"), "text"), benchmark, id_col="row_key").select(
        "row_key").distinct().write.parquet(path)
    return rows.join(docs.sparkSession.read.parquet(path), "row_key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, and which."""
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return find_leaks(read_table(spark, data_dir, "documents"), items)
