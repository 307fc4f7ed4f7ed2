"""Hashed words and word shingles of whole texts, computed with numpy.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return); the letters A-Z count
as a-z. Words and shingles are represented by 64-bit hashes, so two different
ones are taken for equal with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: With marks as gaps, only ASCII letters and digits and all other characters make words.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes hashed at once. Every worker process keeps two tables of that length.
_BLOCK = 1 << 16


def count_words(text: Column) -> Column:
    """The number of words of a text, computed by Spark; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


#: A random-looking value for each byte; in the second table A-Z have those of a-z.
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_POWERS = np.concatenate([np.ones(1, np.uint64), np.full(_BLOCK, _BASE)]).cumprod(dtype=np.uint64)
_INVERSES = np.concatenate([np.ones(1, np.uint64), np.full(_BLOCK, _INVERSE)]).cumprod(dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    if n <= len(_POWERS):
        return _POWERS[:n], _INVERSES[:n]
    grow = lambda x: np.concatenate([np.ones(1, np.uint64), np.full(n - 1, x)]).cumprod(dtype=np.uint64)
    return grow(_BASE), grow(_INVERSE)


class Words(NamedTuple):
    """The words of several texts that lie one after another in ``data``."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Word numbers at which each text begins, and the number of all words.
    bounds: np.ndarray
    #: The same in bytes.
    texts: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray, fold: bool = True, marks: bool = True) -> Words:
    """Find and hash the words of UTF-8 texts that begin at ``bounds[:-1]``.

    ``fold`` takes the letters A-Z for a-z; without ``marks``, ASCII marks
    separate words as white space does. The bytes are hashed in blocks of
    whole words, which bounds the memory for long texts.
    """
    inside = ~(_SPACE if marks else _GAPS)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes, at, table = np.empty(len(starts), np.uint64), 0, _FOLDED if fold else _EXACT
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + _BLOCK - 1, "right")))
        block = data[begin : ends[to - 1]]
        powers, inverses = _powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(table[block] * powers[:-1], out=sums[1:])
        hashes[at:to] = (sums[ends[at:to] - begin] - sums[starts[at:to] - begin]) * inverses[starts[at:to] - begin]
        at = to
    return Words(data, mix(hashes), starts, ends, np.searchsorted(starts, bounds), bounds)


def word_blocks(texts: pa.Array, fold: bool = True, marks: bool = True, size: int = 1 << 22) -> Iterator[tuple[slice, Words]]:
    """The words of a column of texts, as (rows, words) for runs of whole
    texts of about ``size`` bytes. A null text has no words."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield slice(row, to), find_words(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], fold, marks)
        row = to


def released(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """The same step of ``mapInArrow``, which gives the memory of its texts back
    at the end of a task. Worker processes outlive their tasks, and Arrow would
    keep about 100 MB in each."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return step


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text, in order."""
    return find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)])).hashes


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in order. Fewer words than that
    make one shingle of the whole sequence; no words make none."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    h = words[:n].copy()
    for i in range(1, width):
        h *= _BASE
        h += words[i : i + n]
    return mix(h + np.uint64(width))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
