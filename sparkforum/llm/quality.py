"""Document quality from the text and from the site it came from.

A logistic classifier gives each document's own evidence. Documents of one
site tend to be alike, so the share of good documents of the site's host and of
the path below it serves as prior. These shares are empirical Bayes estimates:
a path is shrunk toward its host and a host toward all documents, the more so
the fewer documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from sparkforum.llm.words import Words, distinct, mix, released, word_blocks
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: The classifier is fitted on at most this many labelled documents, the same ones on every run.
LABELLED = 20_000
#: Words and word beginnings whose presence is evidence: the most telling ones
#: of those that occur in enough labelled documents.
TELLING, SEEN_IN = 512, 5
#: Bytes of a word's beginning; it stands for all forms of the word.
STEM = 4

#: Kinds of bytes whose shares describe a text's style.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|<>{}[]\\/=_+~^", b"#$%&*@", b".,;:'\"()-", b" \t\r\n")
_KIND = np.array([[b in kind for kind in _KINDS] for b in range(256)], np.float64)


def _style(words: Words, owner: np.ndarray) -> np.ndarray:
    """Measures of each text's style, all of them between 0 and about 1."""
    n = np.diff(words.bounds)
    edges = words.texts.tolist()
    size = np.maximum(np.diff(words.texts), 1)
    kinds = np.stack([np.bincount(words.data[a:b], minlength=256) @ _KIND for a, b in zip(edges[:-1], edges[1:], strict=True)])
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[again], minlength=len(n)) / np.maximum(n, 1)
    shares = kinds / size[:, None]
    return np.column_stack([np.sqrt(shares), shares, repeats, np.sqrt(repeats), np.log1p(n) / 10, np.minimum(size / np.maximum(n, 1), 50) / 50])


def _stems(words: Words) -> np.ndarray:
    """A hash for the first bytes of each word, in lower case."""
    stem = np.zeros(len(words.hashes), np.uint64)
    for i in range(STEM):
        at = words.starts + i
        byte = words.data[np.minimum(at, len(words.data) - 1)]
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte) * (at < words.ends)
        stem = stem << np.uint64(8) | byte.astype(np.uint64)
    return mix(stem)


def _pairs(words: Words, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a text and a word or word beginning."""
    owner, hashes = np.concatenate([owner, owner]), np.concatenate([words.hashes, _stems(words)])
    order = np.lexsort((hashes, owner))
    o, h = owner[order], hashes[order]
    new = np.concatenate([[True], (o[1:] != o[:-1]) | (h[1:] != h[:-1])]) if len(o) else np.zeros(0, bool)
    return o[new], h[new]


def _word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many good and bad texts each word occurs."""
    for batch in batches:
        good = np.array(batch.column(1).to_pylist(), bool)
        for rows, words in word_blocks(batch.column(0), marks=False, size=1 << 20):
            owner, hashes = _pairs(words, np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)))
            found, back = np.unique(hashes, return_inverse=True)
            yes = np.bincount(back, good[rows][owner], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(yes), pa.array(np.bincount(back, minlength=len(found)) - yes)],
                                             names=["word", "good", "bad"])


def _features(column: pa.Array, telling: np.ndarray) -> Iterator[np.ndarray]:
    """Style and presence of the telling words (ascending hashes) for each text."""
    slots = np.full(1 << 16, -1, np.int64)
    slots[(telling >> np.uint64(48)).astype(np.int64)] = np.arange(len(telling))
    for _, words in word_blocks(column, marks=False, size=1 << 20):
        owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        present = np.zeros((len(words.bounds) - 1, len(telling)))
        for hashes in (words.hashes, _stems(words)) if len(telling) else ():
            at = slots[(hashes >> np.uint64(48)).astype(np.int64)]
            hit = np.flatnonzero(at >= 0)
            hit = hit[telling[at[hit]] == hashes[hit]]
            present[owner[hit], at[hit]] = 1
        yield np.hstack([np.ones((len(present), 1)), _style(words, owner), present])


def fit(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], penalty: float = 0.02) -> np.ndarray:
    """Weights of a logistic classifier, by Newton's method.

    A block holds the constant 1 and the style of some texts, the presence of
    telling words as packed bits, and whether each text is good. Only one block
    is unpacked at a time. The constant's weight has no penalty.
    """
    width = blocks[0][0].shape[1] + 8 * blocks[0][1].shape[1]
    ridge = np.full(width, penalty)
    ridge[0] = 1e-3
    w = np.zeros(width)
    for _ in range(25):
        slope, curve = -ridge * w, np.diag(ridge)
        for style, bits, good in blocks:
            x = np.hstack([style, np.unpackbits(bits, axis=1)])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope += x.T @ (good - p)
            curve += (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _sample_features(telling: np.ndarray):
    """The training blocks' rows: style as numbers, then presence as bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r[: -len(telling) or None].tobytes(), np.packbits(r[len(r) - len(telling) :] > 0).tobytes())
                    for x in _features(batch.column(0), telling) for r in x]
            style, bits = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(style, pa.binary()), pa.array(bits, pa.binary())],
                                             names=["good", "style", "bits"])

    return run


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifier on a table of (text, good), which must be small.
    Returns the telling words' hashes and the weights."""
    counts = labelled.mapInArrow(released(_word_labels), "word long, good long, bad long").groupBy("word").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")).where(F.col("good") + F.col("bad") >= SEEN_IN)
    total = labelled.agg(F.count(F.when(F.col("good"), 1)), F.count(F.when(~F.col("good"), 1))).first()
    # Log odds of the word in good and bad documents, times the root of how common it is.
    odds = F.log((F.col("good") + 1) / (F.col("bad") + 1) * ((total[1] + 1) / (total[0] + 1)))
    apart = F.abs(odds) * F.sqrt(F.col("good") / max(total[0], 1) + F.col("bad") / max(total[1], 1))
    telling = distinct(np.array([r.word for r in counts.orderBy(apart.desc(), "word").limit(TELLING).collect()], np.int64).view(np.uint64))
    # One slot each in the lookup; a second word of a slot is left out.
    telling = telling[np.unique(telling >> np.uint64(48), return_index=True)[1]]
    rows = labelled.mapInArrow(released(_sample_features(telling)), "good boolean, style binary, bits binary").collect()
    if not rows:
        return telling, np.zeros(1)
    read = lambda values, kind: np.stack([np.frombuffer(v, kind) for v in values])
    blocks = [(read([r.style for r in part], np.float64), read([r.bits for r in part], np.uint8), np.array([r.good for r in part], float))
              for part in (rows[i : i + 1000] for i in range(0, len(rows), 1000))]
    weights = fit(blocks)
    return telling, weights[: blocks[0][0].shape[1] + len(telling)]


def _evidence(shared, text: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling, weights = shared.value
        for batch in batches:
            column = batch.column(text)
            logits = [x @ weights if len(weights) > 1 else np.zeros(len(x)) for x in _features(column, telling)]
            logits = np.clip(np.concatenate(logits), -20, 20) if logits else np.empty(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(logits)], names=[*keep, "evidence"])

    return run


def judge(docs: DataFrame, labels: DataFrame, host: Column, path: Column, keep: list[str], id_col: str = "doc_id",
          text_col: str = "text", labelled: int = LABELLED) -> DataFrame:
    """Judge every row of ``docs``; learn from ``labels`` (id, good).

    Returns the columns ``keep`` and a struct ``__verdict`` with ``host``, ``path``,
    ``evidence`` (log odds by the text alone), ``site_rate`` (the share of good
    documents expected of the row's path, from its other documents), ``quality``
    (the probability that the row is good) and ``accepted`` (whether that is at
    least one half). A row alone on its host gets the rate of all rows. Rows without a host or path share an unnamed
    one. Texts that are null count as empty. A label that is null, or whose id is
    missing in ``docs``, is left out; of several for one id, any bad one counts.
    Without labels every row is accepted.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "quality")
    key, good = (F.col(f"`{c}`") for c in labels.columns[:2])
    chosen = (labels.select(key.alias("__id"), good.alias("good")).where("__id is not null and good is not null")
              .groupBy("__id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("__id"), "__id").limit(labelled))
    docs.select(F.col(f"`{id_col}`").alias("__id"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(chosen), "__id").select(
        "text", "good").write.parquet(f"{scratch}/labelled")
    shared = spark.sparkContext.broadcast(train(spark.read.parquet(f"{scratch}/labelled")))

    # The caller's columns are numbered, so that their names can't clash with those used here.
    numbered = {c: f"c{i}" for i, c in enumerate(dict.fromkeys([*keep, text_col]))}
    rows = docs.select(*(F.col(f"`{c}`").alias(i) for c, i in numbered.items()),
                       F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    kept = [*(numbered[c] for c in keep), "host", "path"]
    schema = StructType([rows.schema[c] for c in kept]).add("evidence", "double")
    rows.mapInArrow(released(_evidence(shared, numbered[text_col], kept)), schema).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows").withColumn("p", 1 / (1 + F.exp(-F.col("evidence"))))

    # Sums for each path, then host; the spread of true rates sets how far to shrink.
    rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("s")).write.parquet(f"{scratch}/paths")
    paths = spark.read.parquet(f"{scratch}/paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    n, s = (x or 0 for x in paths.agg(F.sum("n"), F.sum("s")).first())
    mean = min(max(s / n, 1e-3), 1 - 1e-3) if n else 0.5
    host_weight = _strength(hosts, F.col("host_n"), F.col("host_s"), F.lit(mean))
    joined = paths.join(hosts, "host")
    path_weight = _strength(joined, F.col("n"), F.col("s"), _shrunk(F.col("host_n"), F.col("host_s"), F.lit(mean), host_weight))
    joined.write.parquet(f"{scratch}/sites")

    # What a row says itself is taken out of the sums of its host and of its path.
    others = lambda n, s: (F.col(n) - 1, F.greatest(F.col(s) - F.col("p"), F.lit(0.0)))
    rate = _shrunk(*others("n", "s"), _shrunk(*others("host_n", "host_s"), F.lit(mean), host_weight), path_weight)
    odds = lambda p: F.log(p / (1 - p))
    site = F.least(F.greatest(rate, F.lit(1e-3)), F.lit(1 - 1e-3))
    judged = rows.join(spark.read.parquet(f"{scratch}/sites"), ["host", "path"]).withColumn("site_rate", site)
    quality = 1 / (1 + F.exp(-(F.col("evidence") + odds(F.col("site_rate")) - odds(F.lit(mean)))))
    verdict = F.struct("host", "path", "evidence", "site_rate", quality.alias("quality"), (quality >= 0.5).alias("accepted"))
    return judged.select(*(F.col(numbered[c]).alias(c) for c in keep), verdict.alias("__verdict"))


def _shrunk(n: Column, s: Column, prior: Column, weight: float) -> Column:
    """The rate of a group of n documents, s of them good, drawn to its prior."""
    return (s + weight * prior) / (n + weight)


def _strength(groups: DataFrame, n: Column, s: Column, center: Column) -> float:
    """How many documents the prior of a group weighs, by moments: the spread
    of the groups' rates beyond what chance gives groups of their sizes."""
    r = groups.agg(F.sum(n * F.pow(s / n - center, 2)).alias("spread"), F.sum(center * (1 - center)).alias("chance"),
                   F.sum(n).alias("n"), F.sum(n * center * (1 - center)).alias("usual")).first()
    if not r.n or r.spread <= r.chance:
        return 1e4
    return float(min(max(r.usual / (r.spread - r.chance) - 1, 1.0), 1e4))


def _site(source: Column) -> tuple[Column, Column]:
    """The host of a source and the first directory below it."""
    return F.substring_index(source, "/", 1), F.substring_index(source, "/", 2)


def judged_documents(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Judge documents by their source; good ones are labelled so and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return judge(docs, labels.select("doc_id", good.alias("good")), *_site(F.col("source")), keep=keep)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are accepted, with all their columns. Null and
    empty texts are judged by their source and the style of an empty text;
    repeated rows are judged each and stay or go together."""
    return judged_documents(docs, labels, docs.columns).where("__verdict.accepted").drop("__verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, from its text and its source."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return judged_documents(docs, labels, ["doc_id"]).select("doc_id", "__verdict.*")
