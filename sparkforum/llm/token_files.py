"""Token-id files with one small compressed frame per document.

A folder holds three Parquet tables:

- ``dictionary``: the zstandard dictionary and its SHA-256. It is trained on
  the id arrays of short documents, which compress badly on their own.
- ``segments``: about 4 MB of frames each, in ascending document id, with the
  dictionary's hash and an index of (document id, byte offset, ids before it).
  One document can be read without decompressing its neighbours.
- ``parts``: the ids before each part, a part being what one task wrote.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from sparkforum.llm.word_encoder import read_definition, word_encoder
from sparkforum.llm.words import released, word_blocks
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table

#: Bytes of frames in a segment, before the one that fills it.
SEGMENT_BYTES = 4 << 20
#: The dictionary is trained on this many documents of at most so many bytes.
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 8192, 64 << 10

_SEGMENTS = ("part int, segment int, dictionary_sha256 string, id_bytes int, doc_ids array<long>, "
             "offsets array<long>, starts array<long>, frames binary")


def _encoded(column: pa.Array, definition: str, end_id: int, dtype) -> Iterator[np.ndarray]:
    """Each text's ids with the end id, from small blocks of texts: every core
    of a machine has such a process."""
    encoder = word_encoder(definition)
    for _, words in word_blocks(column, fold=False, size=1 << 19):
        numbers = encoder.number(words)
        ids = encoder.ids(numbers).astype(dtype)
        ends = np.concatenate([[0], np.cumsum(encoder.lengths(numbers))])[words.bounds]
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            yield np.append(ids[a:b], dtype(end_id))


def _samples(shared, end_id: int, dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.tobytes() for x in _encoded(batch.column(0), shared.value, end_id, dtype)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    return run


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for short id arrays; empty if there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(set(samples)), level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def _compress(shared, dictionary: bytes, end_id: int, dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1, **_dictionary(dictionary))
        for batch in batches:
            counts, frames = [], []
            for ids in _encoded(batch.column(1), shared.value, end_id, dtype):
                counts.append(len(ids))
                frames.append(packer.compress(ids.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())],
                                             names=["doc_id", "n_tokens", "frame"])

    return run


def _pack(sha256: str, id_bytes: int):
    """Gather a task's frames, which come in order, into segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        ids, frames, counts, size = [], [], [], 0

        def made() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in frames])])
            starts = before + np.concatenate([[0], np.cumsum(counts)])
            row = [part, segment, sha256, id_bytes, ids, offsets.tolist(), starts.tolist(), b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            names = [x.split()[0] for x in _SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, n, frame in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                ids.append(doc_id)
                counts.append(n)
                frames.append(frame)
                size += len(frame)
                if size >= SEGMENT_BYTES:
                    yield made()
                    segment, before = segment + 1, before + sum(counts)
                    ids, frames, counts, size = [], [], [], 0
        if ids:
            yield made()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path``.

    Documents lie in ascending id, those without one first; rows of equal ids
    are all kept, in an order given by their frames. A null text counts as an
    empty one. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    highest = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)
    dtype = np.uint16 if highest < 1 << 16 else np.uint32
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    short = (rows.where(F.octet_length("text").between(1, SAMPLE_BYTES))
             .orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_DOCS).select("text"))
    dictionary = train_dictionary([r.ids for r in short.mapInArrow(released(_samples(shared, end_id, dtype)), "ids binary").collect()])
    sha256 = hashlib.sha256(dictionary).hexdigest()
    # Tables made from Arrow; those made from Python rows start more Python processes on the executors.
    spark.createDataFrame(pa.table({"sha256": [sha256], "data": pa.array([dictionary], pa.binary())})).write.parquet(f"{path}/dictionary")

    # Kept once, so that finding the ranges does not encode the texts again.
    frames = scratch_path(spark, "frames")
    rows.mapInArrow(released(_compress(shared, dictionary, end_id, dtype)), "doc_id long, n_tokens long, frame binary").write.parquet(frames)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("frame")]
    (spark.read.parquet(frames).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(released(_pack(sha256, np.dtype(dtype).itemsize)), _SEGMENTS).write.parquet(f"{path}/segments"))

    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    sums = segments.groupBy("part").agg(F.max(F.element_at("starts", -1)).alias("n")).orderBy("part").collect()
    starts = np.concatenate([[0], np.cumsum([r.n for r in sums])]).tolist()
    parts = pa.table({"part": pa.array([r.part for r in sums], pa.int32()), "start": pa.array(starts[:-1], pa.int64())})
    spark.createDataFrame(parts).write.parquet(f"{path}/parts")


def _unpack(sha256: str, dictionary: bytes, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(**_dictionary(dictionary))
        for batch in batches:
            for row in range(len(batch)):
                r = {name: batch.column(name)[row] for name in batch.schema.names}
                if r["dictionary_sha256"].as_py() != sha256:
                    raise ValueError("a segment was compressed with another dictionary")
                dtype = np.uint16 if r["id_bytes"].as_py() == 2 else np.uint32
                at, starts = r["offsets"].values.to_numpy(), r["starts"].values.to_numpy()
                data = memoryview(r["frames"].as_buffer())
                for low in range(0, len(at) - 1, 1000):
                    high = min(low + 1000, len(at) - 1)
                    ids = [np.frombuffer(unpacker.decompress(data[at[i] : at[i + 1]]), dtype).astype("<u4") for i in range(low, high)]
                    bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                    yield pa.RecordBatch.from_arrays(
                        [r["doc_ids"].values[low:high], pa.array(starts[low:high] + r["start"].as_py()),
                         pa.array(np.diff(bounds)), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                         pa.array([x.tobytes() if with_ids else None for x in ids], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start`` (the
    ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``,
    as little-endian unsigned 32-bit integers, null if not wanted."""
    sha256, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    placed = segments.join(spark.read.schema("part int, start long").parquet(f"{path}/parts"), "part")
    return placed.mapInArrow(released(_unpack(sha256, bytes(dictionary), with_ids)),
                             "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def document_token_files(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents as token files with end id 2; describe what they hold."""
    path = scratch_path(spark, "token_files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, read back: where each one starts, its
    number of tokens and a checksum of its ids."""
    return document_token_files(spark, read_table(spark, data_dir, "documents"))
