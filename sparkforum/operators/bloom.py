"""A distributed Bloom filter kept as a small table.

The ``m`` bits of the filter lie in equal blocks of at most 1024 bits, and all
``k`` bits of a key in one of them. A block is a row: its number and its bits
as 64-bit words. Building ORs the bits of all members per word, a partially
aggregated group-by. Probing is one semi join on the block's number, which
tests the bits. The filter is stored, so Spark knows its size and sends it to
the probed rows or moves both, whichever is cheaper.

With blocks this large, more than the average number of members in some of
them raises the false-positive rate by a few percent of itself.

A key's bits are ``(h1 + i * h2) mod block size`` for ``i < k`` (Kirsch and
Mitzenmacher). They and the block come from seeded 64-bit hashes of the key
as text, so build and probe agree whatever the key's type.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkforum.session import scratch_path

BLOCK_BITS, WORD_BITS = 1024, 64
DEFAULT_SEED = 17


@dataclass
class BloomFilter:
    """The filter's bits with its parameters."""

    bits: DataFrame
    members: int
    num_bits: int
    num_hashes: int
    seed: int = DEFAULT_SEED


def bloom_size(n: int, fpp: float) -> tuple[int, int]:
    """Bits and hash count for ``n`` members at false-positive rate ``fpp``:
    m = trunc(-n ln p / (ln 2)^2), k = round(m / n * ln 2), each at least 1."""
    if not 0.0 < fpp < 1.0:
        raise ValueError("false-positive rate must lie in (0, 1)")
    m = max(1, int(-n * math.log(fpp) / (math.log(2) ** 2)))
    k = max(1, int(math.floor(m / n * math.log(2) + 0.5))) if n > 0 else 1
    return m, k


def _blocks(num_bits: int) -> tuple[int, int]:
    """The number of blocks and the bits that each has."""
    blocks = -(-num_bits // BLOCK_BITS)
    return blocks, -(-num_bits // blocks)


def _hashed(key: Column, num_bits: int, seed: int) -> list[Column]:
    """The block of a key, and the two numbers that its bits follow from."""
    text, (blocks, size) = key.cast("string"), _blocks(num_bits)
    return [F.pmod(F.xxhash64(F.lit(seed + i), text), F.lit(n)).alias(name) for i, (name, n) in enumerate((("_block", blocks), ("_h1", size), ("_h2", size)))]


def _places(num_bits: int, num_hashes: int) -> list[Column]:
    """The places of a key's bits in its block."""
    return [F.pmod(F.col("_h1") + F.lit(i) * F.col("_h2"), F.lit(_blocks(num_bits)[1])) for i in range(num_hashes)]


def bloom_build(df: DataFrame, col: str, fpp: float = 0.1, n: int | None = None,
                seed: int = DEFAULT_SEED) -> BloomFilter:
    """Train a filter on the non-null values of ``col``.

    ``n`` is the number of members the filter is sized for; by default the
    distinct non-null values are counted (one small aggregate).
    """
    members = df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull())
    if n is None:
        n = members.distinct().count()
    m, k = bloom_size(n, fpp)
    places = members.select(*_hashed(F.col("_k"), m, seed)).select("_block", F.explode(F.array(*_places(m, k))).alias("place"))
    words = places.groupBy("_block", F.floor(F.col("place") / WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(place % {WORD_BITS} as int))")).alias("bits"))
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    whole = words.groupBy("_block").agg(by_word.alias("words")).select(
        F.col("_block").alias("block"), F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BITS // WORD_BITS - 1)), lambda w: F.coalesce(F.col("words")[w], F.lit(0))).alias("bits"))
    path = scratch_path(df.sparkSession, "bloom")
    whole.write.parquet(path)
    return BloomFilter(bits=df.sparkSession.read.parquet(path), members=n, num_bits=m, num_hashes=k, seed=seed)


def bloom_probe(df: DataFrame, col: str, bloom: BloomFilter) -> DataFrame:
    """Rows whose ``col`` the filter reports as a possible member. Members are
    never missed; rows with a null key never pass; duplicates are kept."""
    probes = df.where(F.col(col).isNotNull()).select("*", *_hashed(F.col(col), bloom.num_bits, bloom.seed))
    word = lambda place: F.get(bloom.bits["bits"], F.floor(place / WORD_BITS).cast("int"))
    is_set = [F.call_function("getbit", word(p), F.pmod(p, F.lit(WORD_BITS)).cast("int")) == 1 for p in _places(bloom.num_bits, bloom.num_hashes)]
    return probes.join(bloom.bits, reduce(Column.__and__, is_set, F.col("_block") == bloom.bits["block"]), "left_semi").drop("_block", "_h1", "_h2")


def bloom_save(bloom: BloomFilter, path: str) -> None:
    """Save bits and parameters under ``path`` (replacing earlier output)."""
    bloom.bits.write.mode("overwrite").parquet(f"{path}/bits")
    spark = bloom.bits.sparkSession
    meta = spark.createDataFrame(
        [(bloom.members, bloom.num_bits, bloom.num_hashes, bloom.seed)],
        "members BIGINT, num_bits BIGINT, num_hashes INT, seed INT")
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def bloom_load(spark: SparkSession, path: str) -> BloomFilter:
    """Load a filter saved by ``bloom_save``; only its one-row header is read
    on the driver."""
    meta = spark.read.parquet(f"{path}/meta").first()
    return BloomFilter(bits=spark.read.parquet(f"{path}/bits"), members=int(meta["members"]),
                       num_bits=int(meta["num_bits"]), num_hashes=int(meta["num_hashes"]),
                       seed=int(meta["seed"]))
