"""Applying profile snapshot batches to the key/value store as they arrive.

A micro-batch may hold several snapshot batches, and a snapshot batch may
arrive over several micro-batches. Each piece is stored under the number of its
micro-batch, so pieces do not replace each other and a replay after a restart
leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkforum.sources.keyed import kv_sink_sharded
from sparkforum.streaming.running import read_table_stream


def upsert_arrivals(df: DataFrame, store: str, hash_name: str, shards: int, arrival: int) -> None:
    rows = df.where(F.col("reputation").isNotNull()).persist()
    try:
        batches = [r["batch_no"] for r in rows.select("batch_no").distinct().orderBy("batch_no").collect()]
        for b in batches:
            kv_sink_sharded(rows.where(F.col("batch_no") == b), store, hash_name, b, "user_id", "reputation",
                            ["taken_at", "snapshot_id"], shards, arrival)
    finally:
        rows.unpersist()


def start_reputation_upserts(spark: SparkSession, inbox: str, schema: StructType, store: str, checkpoint: str,
                             hash_name: str = "user_reputation", shards: int = 4,
                             files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = read_table_stream(spark, inbox, schema, files_per_batch)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: upsert_arrivals(df, store, hash_name, shards, bid))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
