"""Language identification by rank-order n-gram profiles.

A language's profile lists the most frequent letter n-grams of its documents.
A document's own n-grams are ranked in the same way, and each language gets
the sum of how far every n-gram is out of place in its profile. The smallest
sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkforum.llm.words import word_blocks
from sparkforum.sources.tables import read_table

#: N-grams in a profile, and the distance of one that is missing.
PROFILE = 400
UNKNOWN = "und"
_SPACE, _CHUNK = 32, 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter, or a blank if it is none."""
    lower = ((chr(i), chr(i).lower()) for i in range(0x110000))
    return np.array([ord(x) if len(x) == 1 else ord(c) if c.isalpha() else _SPACE
                     for c, x in ((c, x if c.isalpha() else " ") for c, x in lower)], np.int64)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams within words, which begin and end with a blank, as
    numbers, and the place at which each one begins."""
    c = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    blank = c == _SPACE
    one = np.flatnonzero(~blank)
    two = np.flatnonzero(~(blank[:-1] & blank[1:]))
    three = np.flatnonzero(~blank[1:-1])
    pairs = c[:-1] << 21 | c[1:]
    return (np.concatenate([c[one], pairs[two], pairs[three] << 21 | c[three + 2]]) if len(c) > 2 else c[one],
            np.concatenate([one, two, three]) if len(c) > 2 else one)


def _distinct_words(words, owner: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """The distinct words of each owner as one text with a blank before each,
    with the owner and the number of occurrences of every word."""
    keys = words.hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    starts, lengths = words.starts[first] - 1, words.ends[first] - words.starts[first] + 1
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    data = words.data[np.maximum(shift + np.arange(len(shift)), 0)]
    data[np.cumsum(lengths) - lengths] = _SPACE
    return data.tobytes().decode("utf-8", "replace") + " ", owner[first], times


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in each language, summed up in the task."""
    names: list[str] = []
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lang, gram, times = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((gram, lang))
        lang, gram, times = lang[order], gram[order], times[order]
        new = np.flatnonzero(np.concatenate([[True], (lang[1:] != lang[:-1]) | (gram[1:] != gram[:-1])]))
        return lang[new], gram[new], np.add.reduceat(times, new)

    for batch in batches:
        langs = batch.column(0).to_pylist()
        names += sorted(set(langs) - set(names))
        number = np.array([names.index(x) for x in langs], np.int64)
        for rows, words in word_blocks(batch.column(1)):
            if not len(words.hashes):
                continue
            text, owner, times = _distinct_words(words, np.repeat(number[rows], np.diff(words.bounds)))
            grams, at = _grams(text)
            word = np.cumsum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) == _SPACE)[at] - 1
            # A word's last n-grams may begin at the blank after it.
            word = np.minimum(word, len(times) - 1)
            held.append((owner[word], grams, times[word]))
            if sum(len(x) for x, _, _ in held) > 1 << 22:
                held = [summed()]
    if held:
        lang, gram, times = summed()
        yield pa.RecordBatch.from_arrays([pa.array(names).take(pa.array(lang)), pa.array(gram), pa.array(times)],
                                         names=["lang", "gram", "times"])


def learn_profiles(docs: DataFrame, lang: Column, text: Column, size: int = PROFILE) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, best first. Rows without a
    language or text are not learned from."""
    rows = docs.select(lang.cast("string").alias("lang"), text.alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(_learn, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


class Profiles:
    """The profiles as a table of ranks for the n-grams that any of them has."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.array([g for grams in profiles.values() for g in grams], np.int64))
        self.size = max(map(len, profiles.values()), default=1)
        self.ranks = np.full((len(self.names), len(self.grams)), self.size, np.int32)
        for i, name in enumerate(self.names):
            self.ranks[i, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))
        slots = self._slot(self.grams)
        self._first = np.full(1 << 16, -1, np.int32)
        self._first[slots] = np.arange(len(self.grams))
        # The few that share a slot with another are looked up by search.
        self._shared = np.zeros(1 << 16, bool)
        self._shared[np.flatnonzero(np.bincount(slots, minlength=1 << 16) > 1)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The number of each n-gram, or -1."""
        slots = self._slot(grams)
        found = self._first[slots]
        more = np.flatnonzero(self._shared[slots])
        found[more] = np.minimum(np.searchsorted(self.grams, grams[more]), len(self.grams) - 1)
        return np.where(self.grams[found] == grams, found, -1)

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How often each text has each known n-gram; whether it has a letter."""
        width, sums, some = len(self.grams), np.zeros((len(texts), len(self.grams)), np.int64), np.zeros(len(texts), bool)
        ends = np.cumsum([len(t) + 1 for t in texts])
        whole = " " + " ".join(texts) + " "
        for begin in range(0, len(whole), _CHUNK):
            grams, at = _grams(whole[begin : begin + _CHUNK + 2])
            own = at < _CHUNK
            grams, owner = grams[own], np.minimum(np.searchsorted(ends, at[own] + begin, "right"), len(texts) - 1)
            some[owner[grams < 1 << 21]] = True
            found = self.find(grams)
            known = found >= 0
            low = int(owner.min(initial=0)) if len(owner) else 0
            high = int(owner.max(initial=-1)) + 1
            sums[low:high] += np.bincount((owner[known] - low) * width + found[known], minlength=max(high - low, 0) * width).reshape(-1, width)
        return sums, some

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text, and 1 less its distance as a
        share of the greatest possible one."""
        sums, some = self.counts(texts)
        order = np.argsort(-sums, axis=1, kind="stable")[:, : self.size]
        used = np.take_along_axis(sums, order, 1) > 0
        places = np.arange(order.shape[1])
        apart = np.stack([(np.abs(r[order] - places) * used).sum(axis=1) for r in self.ranks], axis=1)
        score = np.where(used.any(axis=1), 1 - apart.min(axis=1) / np.maximum(used.sum(axis=1) * self.size, 1), 0.0)
        names = [self.names[i] if s else UNKNOWN for i, s in zip(apart.argmin(axis=1), some, strict=True)]
        return names, np.where(some, np.clip(score, 0, 1), 0.0)


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                names, scores = profiles.predict(texts) if profiles.names else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(names), pa.array(scores)],
                                                 names=["doc_id", "held_out", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       folds: int = 5) -> DataFrame:
    """Learn languages from labelled rows and predict that of every row.

    Rows whose id has a CRC-32 divisible by ``folds`` are held out: they are not
    learned from, nor are rows without an id. Returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score`` (0 to 1). Texts that are null or have no letter,
    and all texts if there is nothing to learn from, are ``und`` with score 0.
    Equal distances go to the first language by name. Other columns are ignored.
    """
    key, text = F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")
    held_out = F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(True))
    profiles = learn_profiles(docs.where(~held_out), F.col(f"`{lang_col}`"), text)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    rows = docs.select(key.alias("doc_id"), text.alias("text"), held_out.alias("held_out"))
    return rows.mapInArrow(_predict(shared), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, a fifth of them held out."""
    return identify_languages(read_table(spark, data_dir, "documents"))
