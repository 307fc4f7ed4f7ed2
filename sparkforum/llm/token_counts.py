"""Tokens per document without tokenizing most words.

Many vocabulary entries are whole words that the tokenizer always encodes as
one token. That is proven once for the vocabulary; in the texts such words
count as one, and only the rest goes through the tokenizer's merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.llm.word_encoder import read_definition, whole_tokens, word_encoder
from sparkforum.llm.words import word_blocks
from sparkforum.sources.tables import read_table

_SET_BITS = 20


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, proven = shared.value
        encoder = word_encoder(definition)
        whole = np.zeros(1 << _SET_BITS, np.uint64)
        whole[(proven >> np.uint64(64 - _SET_BITS)).astype(np.int64)] = proven
        for batch in batches:
            tokens = np.zeros(len(batch), np.int64)
            for rows, words in word_blocks(batch.column(1), fold=False):
                slots = (words.hashes >> np.uint64(64 - _SET_BITS)).astype(np.int64)
                rest = np.flatnonzero(whole[slots] != words.hashes)
                counts = np.ones(len(slots), np.int64)
                counts[rest] = encoder.lengths(encoder.number(words, rest))
                sums = np.concatenate([[0], np.cumsum(counts)])
                tokens[rows] = np.diff(sums[words.bounds])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count each text's tokens, without begin, end or other added ones.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``, whether it has more than ``limit``. A null
    text counts as an empty one. Other columns are ignored.
    """
    definition = read_definition(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(_count(shared), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds 2,048
    tokens. The tokenizer lies in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
