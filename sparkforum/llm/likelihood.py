"""Score texts by masked pseudo-likelihood.

A small network sees the two words on either side of a masked word and
predicts it. The sum of the log probabilities of all words of a document, each
given its neighbours, is the document's score.

The words are the leaves of a binary Huffman tree. At each fork on the way to a
word the network predicts the side from the neighbours, so the probability of
every word depends on them, and those of all leaves add up to 1.

Every word that occurs often enough to learn from has a leaf, however many these
are. The rarer ones share a leaf with those that begin with the same three
bytes, and the rest of the word is spelled: each byte has its probability after
the two before it, counted over the rare words of all documents.

Every core of the cluster trains the network on its own share of the documents,
from the same start, with every word masked once, and hands on what it changed.
The model is the mean of these changes, each weighted by the squared gradients
behind it. So what is exchanged grows with the vocabulary and the cores, not with
the number of files.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.llm.words import Words, word_blocks
from sparkforum.sources.tables import read_table

#: How often a word must occur to have a leaf of its own.
LEAST = 32
WIDTH = 16
#: Where the neighbours stand, counted from two words before the masked one.
PLACES = (0, 1, 3, 4)
#: The most words in one step of training.
BATCH = 8192
RATE = 0.1
#: Depths of the tree near its root, where many words of a step share their way.
TOP = 8
#: What a task changed of a word's vector and of the fork of the same number.
CHANGE = np.dtype([("seen", "f4", 2), ("vector", "f2", WIDTH), ("fork", "f2", WIDTH + 1)])

#: A byte of a word as a letter from 1 to 256, with A-Z as a-z; 0 is what lies before and after the word.
LETTERS = 257
_LETTER = np.arange(1, LETTERS)
_LETTER[65:91] = _LETTER[97:123]


def three_letters(words: Words, which: np.ndarray, last: np.ndarray | int) -> np.ndarray:
    """Three letters of some words, up to place ``last``, as a number."""
    result = np.zeros(len(which), np.int64)
    for place in (last - 2, last - 1, last):
        at = words.starts[which] + place
        inside = (at >= words.starts[which]) & (at < words.ends[which])
        result = result * LETTERS + np.where(inside, _LETTER[words.data[np.where(inside, at, 0)]], 0)
    return result


class Vocabulary(NamedTuple):
    """Known words by ascending hash, with their rank by frequency, which is
    their number. Beginnings of rare words are among them, with their three
    letters for a hash: below ``LETTERS**3``, where hashes of words do not fall
    but for one in 10^12. Number ``len(words)`` is any other word, and the next
    one the edge of a text. All other fields go by number."""

    words: np.ndarray
    ranks: np.ndarray
    #: The way to each leaf: its length, and its turns from the highest bit on.
    lengths: np.ndarray
    codes: np.ndarray
    #: For each depth, what turns the first bits of a code into the number of a fork.
    shifts: list[int]
    #: The log odds of the right side at each fork.
    odds: np.ndarray

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of known hashes, and ``len(words)`` for others."""
        n = len(self.words)
        if not n:
            return np.zeros(len(hashes), np.int32)
        found = np.minimum(np.searchsorted(self.words, hashes), n - 1)
        return np.where(self.words[found] == hashes, self.ranks[found], np.int32(n))

    def numbers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' numbers with two edges around each text, the place of
        each word, and which words are rare."""
        n, texts = len(self.words), len(words.bounds) - 1
        at = np.arange(len(words.hashes)) + 2 + 2 * np.repeat(np.arange(texts), np.diff(words.bounds))
        own = self._find(words.hashes)
        rare = np.flatnonzero(own == n)
        own[rare] = self._find(three_letters(words, rare, 2).astype(np.uint64))
        numbers = np.full(len(words.hashes) + 2 * texts + 2, n + 1, np.int32)
        numbers[at] = own
        return numbers, at, rare


def spelled(words: Words, rare: np.ndarray, begin: np.ndarray | int = 3) -> tuple[np.ndarray, np.ndarray]:
    """What is left to spell of rare words from place ``begin`` on, up to the
    end mark: for each letter which word it belongs to, and it with the two before."""
    lengths = np.maximum(words.ends[rare] - words.starts[rare] + 1 - begin, 0)
    own = np.repeat(np.arange(len(rare)), lengths)
    first = np.cumsum(lengths) - lengths - begin
    return own, three_letters(words, rare[own], np.arange(len(own)) - first[own])


class Spelling:
    """How often each letter follows two others in rare words."""

    def __init__(self, letters: np.ndarray, counts: np.ndarray):
        order = np.argsort(letters)
        # The number past all others has no count, so every search ends at one.
        self.letters, self.counts = np.append(letters[order], LETTERS**3), np.append(counts[order], 0)
        self.pairs = np.bincount(letters // LETTERS, counts, LETTERS**2)
        self.last_pairs = np.bincount(letters % LETTERS**2, counts, LETTERS**2)
        self.singles = self.last_pairs.reshape(LETTERS, LETTERS).sum(axis=1)

    def logs(self, letters: np.ndarray) -> np.ndarray:
        """The log probability of the last of three letters after the others.
        Few counts are filled up with those after one letter, and these evenly."""
        short = letters % LETTERS**2
        after_one = (self.last_pairs[short] + 1 / LETTERS) / (self.singles[short // LETTERS] + 1)
        found = np.searchsorted(self.letters, letters)
        counts = np.where(self.letters[found] == letters, self.counts[found], 0)
        return np.log((counts + after_one) / (self.pairs[letters // LETTERS] + 1))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, summed up in the task as far as memory
    allows, and its first three letters."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, counts, letters = (np.concatenate(x) for x in zip(*held, strict=True))
        found, first, back = np.unique(words, return_index=True, return_inverse=True)
        return found, np.bincount(back, counts, len(found)).astype(np.int64), letters[first]

    def rows(words: np.ndarray, counts: np.ndarray, letters: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts), pa.array(letters)], names=["word", "n", "letters"])

    for batch in batches:
        for _, words in word_blocks(batch.column(0)):
            found, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            held.append((found, counts, three_letters(words, first, 2)))
        if len(held) > 16:
            held = [summed()]
            if len(held[0][0]) > 1 << 22:
                yield rows(*held.pop())
    if held:
        yield rows(*summed())


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """The lengths of a Huffman code for descending counts, ascending."""
    n, weights = len(counts), counts[::-1].tolist()
    parents, leaf, fork = [0] * (2 * n - 1), 0, n
    for new in range(n, 2 * n - 1):
        weights.append(0)
        for _ in range(2):
            if leaf < n and (fork == new or weights[leaf] <= weights[fork]):
                least, leaf = leaf, leaf + 1
            else:
                least, fork = fork, fork + 1
            parents[least] = new
            weights[new] += weights[least]
    depths = [0] * (2 * n - 1)
    for i in range(2 * n - 3, -1, -1):
        depths[i] = depths[parents[i]] + 1
    return np.sort(np.array(depths[:n]))


def build_vocabulary(words: np.ndarray, counts: np.ndarray) -> Vocabulary:
    """The tree over words and one leaf for all others."""
    order = np.lexsort([words, -counts])
    leaves = np.append(counts[order], 1)
    lengths = code_lengths(leaves)
    depth = int(lengths[-1])
    sizes = np.int64(1) << (depth - lengths)
    codes = np.cumsum(sizes) - sizes
    sums, shifts, odds, forks = np.concatenate([[0], np.cumsum(leaves)]), [], [np.zeros(0)], 0
    for d in range(depth):
        # Shorter codes come first, so the forks of a depth are the last of its nodes.
        first = int(codes[np.searchsorted(lengths, d, "right")]) >> (depth - d)
        begin = np.arange(first, 1 << d, dtype=np.int64) << (depth - d)
        half = 1 << (depth - d - 1)
        low, middle, high = (sums[np.searchsorted(codes, begin + x)] for x in (0, half, 2 * half))
        odds.append(np.log((high - middle) / (middle - low)))
        shifts.append(forks - first)
        forks += len(begin)
    ascending = np.argsort(words[order])
    return Vocabulary(words[order][ascending], ascending.astype(np.int32), lengths, codes, shifts, np.concatenate(odds))


def learn_vocabulary(texts: DataFrame, least: int = LEAST) -> Vocabulary:
    """Count all words of a table of texts. Those that occur ``least`` times or
    more are kept, and of the others how they begin."""
    counts = texts.mapInArrow(_word_counts, "word long, n long, letters long").groupBy("word").agg(
        F.sum("n").alias("n"), F.min("letters").alias("letters"))
    leaves = counts.select(F.when(F.col("n") >= least, F.col("word")).otherwise(F.col("letters")).alias("word"), "n").groupBy(
        "word").agg(F.sum("n").alias("n")).toArrow()
    words, n = (c.to_numpy() for c in leaves.columns)
    return build_vocabulary(words.view(np.uint64), n)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end of the last."""
    first = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.append(np.flatnonzero(first), len(values))


class Network:
    """A vector of each word, a matrix for each neighbour's place, a hidden
    layer, and the weights of each fork, of which the last is for a constant 1.
    The matrices are the last rows of ``vectors``."""

    def __init__(self, vocabulary: Vocabulary):
        words, forks = len(vocabulary.words) + 2 + len(PLACES) * WIDTH, len(vocabulary.odds)
        self.vocabulary = vocabulary
        self.vectors = np.random.default_rng(0).random((words, WIDTH), np.float32) - np.float32(0.5)
        self.forks = np.zeros((forks, WIDTH + 1), np.float32)
        self.forks[:, -1] = vocabulary.odds
        #: The sums of squared gradients of each row.
        self.seen = np.zeros(words, np.float32), np.zeros(forks, np.float32)

    @property
    def matrices(self) -> np.ndarray:
        """The matrices of all places side by side."""
        return self.vectors[-len(PLACES) * WIDTH :].reshape(WIDTH, -1)

    def hidden(self, numbers: np.ndarray) -> np.ndarray:
        """The hidden layer for each word but the first and last two."""
        n, rows = len(numbers) - 4, self.vectors.take(numbers, 0) @ self.matrices
        result = np.ones((n, WIDTH + 1), np.float32)
        total = sum(rows[p : p + n, i * WIDTH : (i + 1) * WIDTH] for i, p in enumerate(PLACES))
        np.tanh(total, out=result[:, :-1])
        return result

    def _sorted(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all words but edges by ascending code, and their numbers."""
        places = np.flatnonzero(numbers <= len(self.vocabulary.words))
        order = places[np.argsort(self.vocabulary.codes[numbers[places]])]
        return order, numbers[order]

    def _top(self, own: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The first ``TOP`` forks on the way to each word: where runs of words
        with the same ones begin and end, these forks, the sides taken, as -1 or
        1 and 0 past the leaf, and the scores of these sides."""
        codes, depth = self.vocabulary.codes[own], len(self.vocabulary.shifts)
        levels = np.arange(min(TOP, depth))
        turns = codes[:, None] >> (depth - 1 - levels)
        inside = levels < self.vocabulary.lengths[own][:, None]
        sides = np.where(inside, 2 * (turns & 1) - 1, 0).astype(np.float32)
        runs = _runs(codes >> (depth - len(levels)))
        first = runs[:-1]
        forks = np.where(inside[first], (turns[first] >> 1) + np.array(self.vocabulary.shifts[:TOP], np.int64), 0)
        scores = np.empty_like(sides)
        for weights, a, b in zip(self.forks[forks], runs, runs[1:]):
            np.matmul(hidden[a:b], weights.T, out=scores[a:b])
        return runs, forks, sides, scores * sides

    def _ways(self, own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each depth from ``TOP`` on, the first word that goes on, and from
        there the forks, in order, and the sides taken, as -1 or 1."""
        codes, lengths, depth = self.vocabulary.codes[own], self.vocabulary.lengths[own], len(self.vocabulary.shifts)
        for d, shift in enumerate(self.vocabulary.shifts[TOP:], TOP):
            k = int(np.searchsorted(lengths, d, "right"))
            if k == len(own):
                return
            bits = codes[k:] >> (depth - d - 1)
            yield k, (bits >> 1) + shift, (2 * (bits & 1) - 1).astype(np.float32)

    def logs(self, numbers: np.ndarray) -> np.ndarray:
        """The log probability of each word's leaf; 0 for edges."""
        result = np.zeros(len(numbers))
        for i in range(2, len(numbers) - 2, BATCH):
            some = numbers[i - 2 : min(i + BATCH, len(numbers) - 2) + 2]
            order, own = self._sorted(some[2:-2])
            hidden = self.hidden(some).take(order, 0)
            _, _, sides, scores = self._top(own, hidden)
            total = -(np.log1p(np.exp(np.minimum(-scores, 80))) * np.abs(sides)).sum(axis=1, dtype=np.float64)
            for k, forks, sides in self._ways(own):
                scores = np.einsum("ij,ij->i", hidden[k:], self.forks.take(forks, 0)) * sides
                total[k:] -= np.log1p(np.exp(np.minimum(-scores, 80)))
            result[i + order] = total
        return result

    def _change(self, kind: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Move rows along their gradients, the less the more they have moved."""
        seen, table = self.seen[kind], (self.vectors, self.forks)[kind]
        total = seen[rows] + np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        seen[rows] = total
        table[rows] = table.take(rows, 0) + gradient * (RATE / np.sqrt(total + 1e-12))[:, None]

    def step(self, numbers: np.ndarray) -> None:
        """One step of training on each word but the first and last two."""
        order, own = self._sorted(numbers[2:-2])
        if not len(own):
            return
        hidden = self.hidden(numbers).take(order, 0)
        back = np.empty_like(hidden)
        runs, forks, sides, scores = self._top(own, hidden)
        error = sides / (1 + np.exp(np.minimum(scores, 80)))
        weights = self.forks[forks]
        gradient = np.empty_like(weights)
        for i, (a, b) in enumerate(zip(runs, runs[1:])):
            np.matmul(error[a:b], weights[i], out=back[a:b])
            np.matmul(error[a:b].T, hidden[a:b], out=gradient[i])
        rows, at = np.unique(forks, return_inverse=True)
        total = np.zeros((len(rows), WIDTH + 1), np.float32)
        np.add.at(total, at.ravel(), gradient.reshape(-1, WIDTH + 1))
        self._change(1, rows, total)
        for k, forks, sides in self._ways(own):
            weights = self.forks.take(forks, 0)
            scores = np.einsum("ij,ij->i", hidden[k:], weights) * sides
            error = (sides / (1 + np.exp(np.minimum(scores, 80))))[:, None]
            back[k:] += error * weights
            runs = _runs(forks)[:-1]
            self._change(1, forks[runs], np.add.reduceat(error * hidden[k:], runs))
        masked = np.zeros((len(numbers) - 4, WIDTH), np.float32)
        masked[order] = (back * (1 - hidden**2))[:, :-1]
        # The words around a masked one and the matrices of their places get what it hands back.
        rows, matrices = self.vectors.take(numbers, 0), self.matrices
        words, places = np.zeros_like(rows), np.empty_like(matrices)
        for i, p in enumerate(PLACES):
            own = slice(i * WIDTH, (i + 1) * WIDTH)
            words[p : p + len(masked)] += masked @ matrices[:, own].T
            places[:, own] = rows[p : p + len(masked)].T @ masked
        order = np.argsort(numbers)
        runs = _runs(numbers[order])[:-1]
        self._change(0, numbers[order[runs]], np.add.reduceat(words.take(order, 0), runs))
        self._change(0, np.arange(len(self.vectors) - places.size // WIDTH, len(self.vectors)), places.reshape(-1, WIDTH))


def _change_rows(rows: np.ndarray, changes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), 1 << 16):
        some = changes[i : i + (1 << 16)]
        ends = np.arange(len(some) + 1, dtype=np.int32) * CHANGE.itemsize
        data = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(some.tobytes())])
        yield pa.RecordBatch.from_arrays([pa.array(rows[i : i + (1 << 16)], pa.int32()), data], names=["number", "change"])


def _changes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[2], CHANGE, len(column), np.frombuffer(column.buffers()[1], np.int32)[column.offset])


def _train(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(shared.value)
        seen = 0
        for batch in batches:
            for _, words in word_blocks(batch.column(0)):
                numbers, _, _ = shared.value.numbers(words)
                at, end = 2, len(numbers) - 2
                while at < end:
                    # Short steps first, so that a small corpus has some too.
                    to = min(at + min(BATCH, 256 + seen // 8), end)
                    network.step(numbers[at - 2 : to + 2])
                    seen, at = seen + to - at, to
        start = Network(shared.value)
        seen = np.zeros((len(network.vectors), 2), np.float32)
        seen[:, 0] = network.seen[0]
        seen[: len(network.forks), 1] = network.seen[1]
        rows = np.flatnonzero(seen.any(axis=1))
        changes = np.zeros(len(rows), CHANGE)
        changes["seen"], changes["vector"] = seen[rows], network.vectors[rows] - start.vectors[rows]
        forks = rows[: np.searchsorted(rows, len(network.forks))]
        changes["fork"][: len(forks)] = network.forks[forks] - start.forks[forks]
        yield from _change_rows(rows, changes)

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted mean of all tasks' changes of each row."""
    held: list[tuple[np.ndarray, ...]] = []
    rows, most = 0, 1 << 16

    def summed() -> tuple[np.ndarray, ...]:
        numbers, *sums = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(numbers, kind="stable")
        runs = np.flatnonzero(np.diff(numbers[order], prepend=-1))
        return numbers[order][runs], *(np.add.reduceat(x[order], runs) for x in sums)

    for batch in batches:
        if not len(batch):
            continue
        changes = _changes(batch.column(1))
        seen = changes["seen"]
        held.append((batch.column(0).to_numpy(), seen, changes["vector"] * seen[:, :1], changes["fork"] * seen[:, 1:]))
        rows += len(batch)
        if rows > most:
            held = [summed()]
            rows = len(held[0][0])
            most = 2 * rows + (1 << 16)
    if held:
        numbers, seen, vectors, forks = summed()
        changes = np.zeros(len(numbers), CHANGE)
        changes["seen"] = seen
        changes["vector"], changes["fork"] = (x / np.maximum(seen[:, i : i + 1], 1e-30) for i, x in enumerate((vectors, forks)))
        yield from _change_rows(numbers, changes)


def train(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """The network, trained on a table of texts."""
    shared, kind = texts.sparkSession.sparkContext.broadcast(vocabulary), "number int, change binary"
    network = Network(vocabulary)
    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    for batch in texts.mapInArrow(_train(shared), kind).repartition("number").mapInArrow(_average, kind).toArrow().to_batches():
        numbers, changes = batch.column(0).to_numpy(), _changes(batch.column(1))
        network.vectors[numbers] += changes["vector"]
        forks = numbers < len(network.forks)
        network.forks[numbers[forks]] += changes["fork"][forks]
    return network


def _spelled_counts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in word_blocks(batch.column(0)):
                _, _, rare = shared.value.numbers(words)
                letters, counts = np.unique(spelled(words, rare)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(letters), pa.array(counts)], names=["letters", "n"])

    return run


def learn_spelling(texts: DataFrame, vocabulary: Vocabulary) -> Spelling:
    """Count the letters of all rare words of a table of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    counts = texts.mapInArrow(_spelled_counts(shared), "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    return Spelling(*(c.to_numpy() for c in counts.toArrow().columns))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, spelling = shared.value
        vocabulary = network.vocabulary
        for batch in batches:
            counts, logs = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for rows, words in word_blocks(batch.column(1)):
                numbers, at, rare = vocabulary.numbers(words)
                each = network.logs(numbers)[at]
                # A word whose beginning is unknown too is spelled from its first letter.
                own, letters = spelled(words, rare, np.where(numbers[at[rare]] < len(vocabulary.words), 3, 0))
                each[rare] += np.bincount(own, spelling.logs(letters), len(rare))
                counts[rows] = np.diff(words.bounds)
                logs[rows] = np.diff(np.concatenate([[0], np.cumsum(each)])[words.bounds])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(logs)], names=["doc_id", "n_words", "log_likelihood"])

    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all texts, then score each one.

    Returns one row per input row: ``doc_id``, ``n_words``, ``log_likelihood`` (the
    sum over all words, each given its neighbours) and ``mean_log_likelihood``.
    Texts that are null or have no words have 0 words, sum 0 and no mean. Other
    columns are ignored.
    """
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    vocabulary = learn_vocabulary(texts)
    shared = docs.sparkSession.sparkContext.broadcast((train(texts, vocabulary), learn_spelling(texts, vocabulary)))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(_score(shared), "doc_id long, n_words long, log_likelihood double").withColumn(
        "mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model of all of them."""
    return score_texts(read_table(spark, data_dir, "documents"))
