"""Stores and filters built from the tables: the member reputation
key/value store, the month-partitioned reputation store, the watch-list
Bloom filter and synthetic comments from the word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.operators import bloom, generate
from sparkforum.session import scratch_path
from sparkforum.sources.keyed import kv_scan, kv_sink_sharded, scan_months_pruned, sink_by_month
from sparkforum.sources.files import sink_text
from sparkforum.sources.tables import read_table, table_path

HASH_NAME = "user_reputation"
SHARDS = 4
SNAPSHOT_ORDER = ["batch_no", "taken_at", "snapshot_id"]
CHOSEN_MONTHS = (1, 7, 12)


# ---- key/value store --------------------------------------------------------

def snapshot_batches(snapshots: DataFrame) -> list[int]:
    """The batch numbers present, ascending (a handful of values)."""
    return [r["batch_no"] for r in snapshots.select("batch_no").distinct().orderBy("batch_no").collect()]


def upsert_snapshot_batch(snapshots: DataFrame, batch_no: int, store: str, hash_name: str = HASH_NAME,
                          shards: int = SHARDS) -> None:
    """Apply one snapshot batch: rows with a reputation, last per user by
    time taken then snapshot id, overwrite that user's field."""
    rows = snapshots.where((F.col("batch_no") == batch_no) & F.col("reputation").isNotNull())
    kv_sink_sharded(rows, store, hash_name, batch_no, "user_id", "reputation", ["taken_at", "snapshot_id"], shards)


def member_reputation_kv_upsert_job(spark: SparkSession, input_path: str, store: str,
                                    hash_name: str = HASH_NAME) -> DataFrame:
    """Upsert the snapshot batches in ascending batch order and return the
    store's pairs for the hash."""
    snaps = spark.read.parquet(input_path)
    for b in snapshot_batches(snaps):
        upsert_snapshot_batch(snaps, b, store, hash_name)
    return kv_scan(spark, store, hash_name)


MEMBER_REPUTATION_KV_SQL = """
SELECT 'user_reputation' AS hash_name, user_id::VARCHAR AS field, reputation::VARCHAR AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_no DESC, taken_at DESC, snapshot_id DESC) rn
  FROM profile_snapshots WHERE reputation IS NOT NULL) WHERE rn = 1
"""


MEMBER_REPUTATION_PAIRS_SQL = f"SELECT field, value FROM ({MEMBER_REPUTATION_KV_SQL})"

MEMBER_REPUTATION_STORE_SQL = f"""
SELECT hash_name, field, value, (('0x' || substr(md5('shard:' || field), 1, 8))::BIGINT % 4)::INT AS shard
FROM ({MEMBER_REPUTATION_KV_SQL})
"""


def member_reputation_kv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reputation store after applying every snapshot batch in order:
    hash name, field (user id), value (reputation) and shard."""
    store = scratch_path(spark, "kv_store")
    out = member_reputation_kv_upsert_job(spark, table_path(data_dir, "profile_snapshots"), store)
    return out.select("hash_name", "field", "value", "shard")


def member_reputation_kv_scan(spark: SparkSession, data_dir: str, hash_name: str = HASH_NAME) -> DataFrame:
    """All field/value pairs of the hash, read from every shard of a store
    built from the snapshots."""
    store = scratch_path(spark, "kv_store")
    member_reputation_kv_upsert_job(spark, table_path(data_dir, "profile_snapshots"), store, hash_name)
    return kv_scan(spark, store, hash_name).select("field", "value")


def member_reputation_kv_scan_job(spark: SparkSession, output_path: str, store: str,
                                  hash_name: str = HASH_NAME) -> None:
    """Write every field/value pair of the hash as ``field TAB value`` lines."""
    sink_text(kv_scan(spark, store, hash_name).select("field", "value"), output_path)


# ---- month store ------------------------------------------------------------

REPUTATION_BY_MONTH_SQL = """
SELECT month, field, value FROM (
  SELECT month(last_access_at)::INT AS month, user_id::VARCHAR AS field, reputation::VARCHAR AS value,
         row_number() OVER (PARTITION BY month(last_access_at), user_id
                            ORDER BY batch_no DESC, taken_at DESC, snapshot_id DESC) AS rn
  FROM profile_snapshots WHERE last_access_at IS NOT NULL AND reputation IS NOT NULL) WHERE rn = 1
"""

REPUTATION_CHOSEN_MONTHS_SQL = f"SELECT * FROM ({REPUTATION_BY_MONTH_SQL}) WHERE month IN (1, 7, 12)"


def reputation_by_access_month_job(spark: SparkSession, input_path: str, store: str) -> DataFrame:
    """Store reputations under the month of last access and read them back."""
    sink_by_month(spark.read.parquet(input_path), store, "last_access_at", "user_id", "reputation", SNAPSHOT_ORDER)
    return scan_months_pruned(spark, store, range(1, 13))


def reputation_by_access_month_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (month of last access, user): the latest reputation as text."""
    return reputation_by_access_month_job(spark, table_path(data_dir, "profile_snapshots"),
                                          scratch_path(spark, "month_store"))


def reputation_months_pruned_scan(spark: SparkSession, data_dir: str, months=CHOSEN_MONTHS) -> DataFrame:
    """Only the chosen months of a month store built from the snapshots."""
    store = scratch_path(spark, "month_store")
    sink_by_month(read_table(spark, data_dir, "profile_snapshots"), store, "last_access_at", "user_id",
                  "reputation", SNAPSHOT_ORDER)
    return scan_months_pruned(spark, store, months)


def reputation_months_pruned_scan_job(spark: SparkSession, output_path: str, store: str, months: list[str]) -> None:
    """Write the chosen months' rows as ``month TAB field TAB value`` lines."""
    sink_text(scan_months_pruned(spark, store, months), output_path)


# ---- watch-list Bloom filter ------------------------------------------------

def watch_terms_bloom_build_job(spark: SparkSession, input_path: str, members: int | None, fpp: float,
                                filter_path: str) -> bloom.BloomFilter:
    """Train a filter on the watch-list terms (exact, case-sensitive) sized
    for ``members`` terms (default: the distinct terms) at rate ``fpp``,
    and save it with its parameters."""
    terms = spark.read.parquet(input_path).select("term")
    f = bloom.bloom_build(terms, "term", fpp=fpp, n=members)
    bloom.bloom_save(f, filter_path)
    return f


WATCH_TERMS_BLOOM_SIZE_SQL = """
SELECT n::BIGINT AS members, m::BIGINT AS num_bits,
       CASE WHEN n = 0 THEN 1 ELSE greatest(1, floor(m / n * ln(2) + 0.5)) END::INT AS num_hashes
FROM (SELECT n, greatest(1, trunc(-n * ln(0.1) / (ln(2) * ln(2)))) AS m
      FROM (SELECT count(DISTINCT term) AS n FROM watch_terms))
"""


def watch_terms_bloom_build(spark: SparkSession, data_dir: str, fpp: float = 0.1) -> DataFrame:
    """Build and save a watch-list filter; returns the saved filter's
    header: members, bits and hash count."""
    path = scratch_path(spark, "watch_bloom")
    watch_terms_bloom_build_job(spark, table_path(data_dir, "watch_terms"), None, fpp, path)
    return spark.read.parquet(f"{path}/meta").select("members", "num_bits", "num_hashes")


def members_watchlist_probe_job(spark: SparkSession, input_path: str, filter_path: str,
                                output_path: str) -> DataFrame:
    """Members whose name the saved filter reports as a possible watch-list
    term (loaded, not rebuilt), written as Parquet and returned."""
    f = bloom.bloom_load(spark, filter_path)
    hits = bloom.bloom_probe(spark.read.parquet(input_path).select("user_id", "user_name"), "user_name", f)
    hits.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def members_watchlist_probe(spark: SparkSession, data_dir: str, fpp: float = 0.1) -> DataFrame:
    """Members whose name may be on the watch list: every exact match, plus
    the filter's false positives."""
    path = scratch_path(spark, "watch_bloom")
    watch_terms_bloom_build_job(spark, table_path(data_dir, "watch_terms"), None, fpp, path)
    f = bloom.bloom_load(spark, path)
    return bloom.bloom_probe(read_table(spark, data_dir, "members").select("user_id", "user_name"), "user_name", f)


# ---- synthetic comments -----------------------------------------------------

def generated_random_comments_job(spark: SparkSession, tasks: int, rows_per_task: int, word_list_path: str,
                                  output_path: str, seed: int = 0) -> DataFrame:
    """Generate ``tasks * rows_per_task`` comments, each task writing its own
    share as JSON lines, and return the written rows."""
    words = spark.read.parquet(word_list_path).select("word")
    rows = generate.generate_comments(spark, words, "word", tasks, rows_per_task, seed)
    rows.write.mode("overwrite").json(output_path)
    return spark.read.schema(rows.schema).json(output_path)


def generated_random_comments(spark: SparkSession, data_dir: str, tasks: int = 10, rows_per_task: int = 10,
                              seed: int = 7) -> DataFrame:
    """Synthetic comments drawn from the vocabulary table."""
    words = read_table(spark, data_dir, "vocabulary").select("word")
    return generate.generate_comments(spark, words, "word", tasks, rows_per_task, seed)
