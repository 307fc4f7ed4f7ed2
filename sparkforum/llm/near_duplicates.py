"""Documents grouped by the word n-grams they share: an exact Jaccard join.

Two sets whose Jaccard similarity reaches t must share a token among the
first ``n - ceil(t * n) + 1`` tokens of each, in whatever order all tokens are
put. The join therefore looks only at such prefixes:

1. A fixed-size count sketch over every shingle of the corpus ranks tokens by
   how common they are. The first order puts rare tokens first, so passages
   that many documents share rarely reach a prefix.
2. Documents that share a prefix token, with sizes and positions that still
   allow the similarity, become candidates. Under a token of few documents, all
   their pairs are formed. Under a common one, each document meets only a few
   leaders.
3. The second order is that of the tokens' hashes, the third its reverse. How
   much a candidate pair shares of its prefixes under both bounds what the whole
   sets can share. Only pairs that can still be similar enough have their texts
   fetched and compared.
4. Under common tokens, documents that the links so far leave in different
   components are compared as well. Pairs inside one component are skipped,
   since they cannot change the components. So no component is missed, and a
   large group of copies never turns into all of its pairs.

Equal sets are joined once, by a 64-bit signature, before any of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkforum.llm.components import connected_components
from sparkforum.llm.words import distinct, mix, released, shingle_hashes, word_hashes
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: Counters of the sketch (2^20), kept in blocks of 2^13.
SKETCH_BITS, BLOCK_BITS = 20, 13
#: Documents under a token up to which all their pairs are formed.
FEW = 48
#: Bits of a signature by which the sets of candidates are picked out.
PICK_BITS = 22
#: Leaders that each document under a common token is compared with.
LEADERS = 4

_PROFILE = "doc_id long, row_key long, n_shingles long, signature long, outer binary, block int, positions binary, counts binary"


def prefix_length(n, percent: int):
    """How many leading tokens of a set of n must hold one that is shared."""
    return n - -(-percent * n // 100) + 1


def _shingles(text: bytes | None, width: int) -> np.ndarray:
    return distinct(shingle_hashes(word_hashes(text or b""), width))


def _signature(tokens: np.ndarray) -> int:
    """One value for a set of tokens, whatever their order."""
    return int(mix(mix(tokens).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64)[0])


def _outer(tokens: np.ndarray, percent: int) -> np.ndarray:
    """A set's size, then its prefixes under the second and third order, as 32
    bits of each token: the first and the last of the ascending hashes. If the
    prefixes meet, this is the whole set."""
    n = prefix_length(len(tokens), percent)
    ends = np.concatenate([tokens[:n], tokens[-n:]]) if 2 * n < len(tokens) else tokens
    return np.concatenate([[len(tokens)], ends >> np.uint64(32)]).astype(np.uint32)


def _profile(width: int, percent: int):
    """Per document its set's size, signature and prefixes under the second and
    third order; per task its token counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            sizes, marks, outer = [], [], []
            for text in batch.column(1):
                tokens = _shingles(text.as_py(), width)
                sizes.append(len(tokens))
                marks.append(_signature(tokens) if len(tokens) else None)
                outer.append(_outer(tokens, percent).tobytes() if len(tokens) else None)
                np.add.at(counts, (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()),
                 pa.array(outer, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary()), none.cast(pa.binary())],
                names=_PROFILE_ARROW.names)
        for block, part in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)):
            if (at := np.flatnonzero(part)).size:
                yield pa.RecordBatch.from_pylist(
                    [{"block": block, "positions": at.astype(np.uint16).tobytes(), "counts": part[at].tobytes()}],
                    schema=_PROFILE_ARROW)

    return run


_PROFILE_ARROW = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), ("n_shingles", pa.int64()),
                            ("signature", pa.int64()), ("outer", pa.binary()), ("block", pa.int32()),
                            ("positions", pa.binary()), ("counts", pa.binary())])


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each block; give each counter a class of
    commonness, 0 for those no higher than chance collisions make them."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            total = sums.setdefault(row["block"], np.zeros(1 << BLOCK_BITS, np.uint64))
            total[np.frombuffer(row["positions"], np.uint16)] += np.frombuffer(row["counts"], np.uint32)
    for block, total in sums.items():
        usual = total.mean() + 3 * np.sqrt(total.mean()) + 1
        level = np.where(total > usual, 1 + np.floor(2 * np.log2(np.maximum(total / usual, 1))), 0)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                          "levels": pa.array([np.minimum(level, 63).astype(np.uint8).tobytes()])})


def _token_levels(profile: DataFrame) -> np.ndarray:
    """The class of commonness for every counter; 1 MB at any corpus size."""
    blocks = profile.where("block is not null").select("block", "positions", "counts").repartition("block")
    levels = np.zeros((1 << (SKETCH_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    for row in blocks.mapInArrow(_levels, "block int, levels binary").collect():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def _prefixes(width: int, percent: int, shared_levels):
    """The prefix of each document's set when rare tokens come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared_levels.value
        for batch in batches:
            seen: set[int] = set()
            rows: list[tuple[np.ndarray, ...]] = []
            for text in batch.column(0):
                tokens = _shingles(text.as_py(), width)
                if not len(tokens) or (mark := _signature(tokens)) in seen:
                    continue
                seen.add(mark)
                level = levels[(tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
                keys = np.sort(level << np.uint64(57) | mix(tokens) >> np.uint64(7))
                keys = keys[: prefix_length(len(tokens), percent)].view(np.int64)
                rows.append((keys, np.full(len(keys), mark, np.int64), np.full(len(keys), len(tokens), np.int64) << 32
                             | np.arange(len(keys))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)],
                                                 names=["token", "signature", "place"])

    return run


def _possible(pa_, pb, percent: int) -> np.ndarray:
    """Whether two sets can be similar enough, given the size (upper half)
    and the shared token's position (lower half) of each. What follows the
    shared token bounds the overlap."""
    (na, ia), (nb, ib) = ((p >> 32, p & 0xFFFFFFFF) for p in (pa_, pb))
    most = np.minimum(na - ia, nb - ib)
    return most * (100 + percent) >= percent * (na + nb)


def _neighbours(percent: int):
    """Pairs of documents under each token that has few; the rows of others
    pass through. Rows come sorted by token."""

    def pairs(token: np.ndarray, mark: np.ndarray, place: np.ndarray) -> np.ndarray:
        found, step = [np.empty((0, 2), np.int64)], 1
        while step < len(token) and (at := np.flatnonzero(token[step:] == token[:-step])).size:
            at = at[_possible(place[at], place[at + step], percent) & (mark[at] != mark[at + step])]
            found.append(np.sort(np.stack([mark[at], mark[at + step]], 1), axis=1))
            step += 1
        return np.unique(np.concatenate(found), axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = [np.empty(0, np.int64)] * 3, None
        for batch in _and_end(batches):
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:3]]
                held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            if not len(token := held[0]):
                continue
            first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            rows = np.diff(np.append(first, len(token)))
            # The sketch's common tokens are dealt over several tasks, so none sees all their rows.
            many = np.repeat((rows > FEW) | (token[first] >= 1 << 57) | (token[first] == large), rows)
            # The last token may go on in the next batch.
            done = len(token) if batch is None or many[-1] else int(first[-1])
            large = token[-1] if many[-1] else None
            some, few = many[:done], ~many[:done]
            if some.any():
                token, mark, place = (x[:done][some] for x in held)
                yield _pair_rows(mark, None, token, place)
            if len(found := pairs(*(x[:done][few] for x in held))):
                yield _pair_rows(found[:, 0], found[:, 1], None, None)
            held = [x[done:] for x in held]

    return run


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _pair_rows(a, b, token, place) -> pa.RecordBatch:
    none = pa.nulls(len(a), pa.int64())
    return pa.RecordBatch.from_arrays([none if x is None else pa.array(x) for x in (a, b, token, place)],
                                      names=["a", "b", "token", "place"])


def _texts(width: int, shared_marks):
    """One text for each signature that may be wanted. Texts take less room
    than the hashes of their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared_marks.value
        for batch in batches:
            found: dict[int, bytes] = {}
            for text in batch.column(0):
                tokens = _shingles(text.as_py(), width)
                if len(tokens) and wanted[(mark := _signature(tokens)) & (len(wanted) - 1)]:
                    found[mark] = text.as_py()
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())],
                                             names=["signature", "value"])

    return run


def _pick(shared_marks):
    """The outer tokens of the documents whose signature may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared_marks.value
        for batch in batches:
            marks = batch.column(0).to_numpy()
            first = np.unique(marks, return_index=True)[1]
            yield batch.take(pa.array(first[wanted[marks[first] & (len(wanted) - 1)]]))

    return run


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two arrays of distinct values share."""
    both = np.sort(np.concatenate([x, y]))
    return int((both[1:] == both[:-1]).sum())


def _keep(similar):
    """Keep the pairs (a, b) whose arrays x and y are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(x.as_py(), y.as_py()) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _prefixes_allow(percent: int):
    """Whether two sets can be similar enough, given their outer tokens."""

    def known(outer: np.ndarray) -> tuple[int, int]:
        """All of a set's tokens below the first and above the second value are given."""
        n = len(outer) - 1
        return (1 << 32, -1) if n == outer[0] else (int(outer[n // 2]), int(outer[n // 2 + 1]))

    def similar(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
        (low, high), (low_y, high_y) = known(x), known(y)
        low, high = min(low, low_y), max(high, high_y)
        of_x, of_y = (z[1:][(z[1:] < low) | (z[1:] > high)] for z in (x, y))
        # Different tokens can have the same 32 bits, which only raises the bound.
        most = int(np.isin(of_x, of_y).sum()) + min(int(x[0]) - len(of_x), int(y[0]) - len(of_y))
        return most * (100 + percent) >= percent * (int(x[0]) + int(y[0]))

    return similar


def _sets_are_similar(width: int, percent: int):
    def similar(x: bytes, y: bytes) -> bool:
        x, y = _shingles(x, width), _shingles(y, width)
        return 100 * (n := _common(x, y)) >= percent * (len(x) + len(y) - n)

    return similar


def _wanted(pairs: DataFrame) -> Broadcast:
    """A bit for each signature in ``pairs``; others may share it. 4 MB at most."""
    bits = 1 << PICK_BITS
    wanted = np.zeros(bits, bool)
    marks = pairs.select(F.explode(F.array("a", "b")).alias("m")).select(F.col("m").bitwiseAND(bits - 1).alias("m"))
    wanted[marks.distinct().toPandas()["m"].to_numpy(np.int64)] = True
    return pairs.sparkSession.sparkContext.broadcast(wanted)


def _links(texts: DataFrame, profile: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of signatures whose sets are similar enough."""

    def kept(pairs: DataFrame, arrays: DataFrame, similar) -> DataFrame:
        one = arrays.groupBy("signature").agg(F.first("value").alias("value"))
        both = pairs.join(one.toDF("a", "x"), "a").join(one.toDF("b", "y"), "b")
        return both.select("a", "b", "x", "y").mapInArrow(released(_keep(similar)), "a long, b long")

    outer = profile.where("signature is not null").select("signature", F.col("outer").alias("value"))
    path = scratch_path(texts.sparkSession, "candidates")
    kept(pairs, outer.mapInArrow(released(_pick(_wanted(pairs))), "signature long, value binary"), _prefixes_allow(percent)).write.parquet(path)
    pairs = texts.sparkSession.read.schema("a long, b long").parquet(path)
    return kept(pairs, texts.mapInArrow(released(_texts(width, _wanted(pairs))), "signature long, value binary"),
                _sets_are_similar(width, percent))


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Every row's ``doc_id``, ``row_key`` (a hash of its id and text),
    ``n_shingles``, ``component`` (null without words) and ``component_id``."""
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"),
                       row_key(id_col, text_col).alias("row_key"))
    texts, path = rows.select("text"), scratch_path(spark, "near_duplicates")
    rows.mapInArrow(released(_profile(width, percent)), _PROFILE).write.parquet(f"{path}/profile")
    profile = spark.read.schema(_PROFILE).parquet(f"{path}/profile")
    levels = spark.sparkContext.broadcast(_token_levels(profile))

    salt = F.when(F.col("token") >= 1 << 57, F.col("signature").bitwiseAND(63))
    (texts.mapInArrow(released(_prefixes(width, percent, levels)), "token long, signature long, place long")
     .repartition("token", salt).sortWithinPartitions("token")
     .mapInArrow(released(_neighbours(percent)), "a long, b long, token long, place long").write.parquet(f"{path}/shared"))
    shared = spark.read.parquet(f"{path}/shared")
    common = shared.where("token is not null").select("token", F.col("a").alias("m"), "place").distinct()

    def possible(p: str, q: str):
        size, at = (lambda x: F.shiftright(x, 32)), (lambda x: F.col(x).bitwiseAND(0xFFFFFFFF))
        most = F.least(size(p) - at(p), size(q) - at(q))
        return most * (100 + percent) >= (size(p) + size(q)) * percent

    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.least("m", "other").alias("a"), F.greatest("m", "other").alias("b")).distinct()

    # The leaders under a token are the documents with the fewest rare tokens.
    leaders = (common.groupBy("token", F.pmod("m", F.lit(LEADERS)).alias("part"))
               .agg(F.min(F.struct(F.col("place").bitwiseAND(0xFFFFFFFF).alias("at"), "m", "place")).alias("first"))
               .select("token", F.col("first.m").alias("other"), F.col("first.place").alias("at_other")))
    led = ordered(common.join(leaders, "token").where((F.col("m") != F.col("other")) & possible("place", "at_other")))
    pairs = shared.where("b is not null").select("a", "b").union(led).distinct()
    pairs.write.parquet(f"{path}/pairs")
    _links(texts, profile, spark.read.parquet(f"{path}/pairs"), width, percent).write.parquet(f"{path}/links/0")
    groups = connected_components(spark.read.parquet(f"{path}/links/0"))

    # Under each common token, whoever is outside its first leader's component meets the others.
    placed = (common.join(groups.withColumnRenamed("node", "m"), "m", "left")
              .withColumn("component", F.coalesce("component", "m")))
    main = placed.groupBy("token").agg(
        F.min(F.struct(F.col("place").bitwiseAND(0xFFFFFFFF), "m", "component")).alias("first"))
    outside = (placed.join(main, "token").where("component != first.component")
               .select("token", F.col("m").alias("other"), F.col("place").alias("at_other"),
                       F.col("component").alias("apart")))
    late = ordered(placed.join(outside, "token").where((F.col("component") != F.col("apart"))
                                                       & possible("place", "at_other")))
    late.join(spark.read.parquet(f"{path}/pairs"), ["a", "b"], "left_anti").write.parquet(f"{path}/late")
    late = spark.read.parquet(f"{path}/late")
    if not late.isEmpty():
        _links(texts, profile, late, width, percent).write.parquet(f"{path}/links/1")
        if not (more := spark.read.parquet(f"{path}/links/1")).isEmpty():
            groups = connected_components(spark.read.parquet(f"{path}/links/0").union(more))

    seen = profile.where("n_shingles is not null").select("doc_id", "row_key", "n_shingles", "signature")
    firsts = seen.where("signature is not null").groupBy("signature").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(groups.withColumnRenamed("node", "signature"), "signature", "left").select(
        "signature", "first", F.coalesce("component", "signature").alias("component"))
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(least, "component").select("signature", "component", "component_id")
    return seen.join(named, "signature", "left").select(
        "doc_id", "row_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A number for a row, from its id and text."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of ``width``-word shingles.

    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` / 100. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (the set's size) and ``component_id``, the smallest id
    reachable by links, the document itself included. A text of fewer words
    has its whole sequence as its one shingle. Null texts and texts without
    words have an empty set and stay alone. A row without an id stays in its
    group, but is never the smallest. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, width, percent).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that of the
    smallest ``doc_id``. Rows without words all stay."""
    groups = _grouped(docs, "doc_id", "text", width, percent).where("component is not null")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    path = scratch_path(docs.sparkSession, "first_of_group")
    groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias("row_key")).write.parquet(path)
    firsts = docs.sparkSession.read.parquet(path)
    worded = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = docs.where(worded).select(F.struct("*").alias("row"), row_key().alias("row_key")).join(firsts, "row_key", "left_semi")
    # Only rows repeated with their id share a key.
    repeated = groups.select("row_key").join(firsts, "row_key", "left_semi").groupBy("row_key").count().where("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["row_key"])
    return kept.select("row.*").unionAll(docs.where(~worded))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the size of its set of 5-word shingles and the
    smallest document reachable over similarities of at least 0.8."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
