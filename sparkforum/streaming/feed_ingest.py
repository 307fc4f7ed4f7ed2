"""Continuous ingestion of the JSON comment feed.

Feed files (rows of file_name, line_no, line) are read as they arrive.
Each micro-batch is parsed, its invalid lines are written to the
quarantine table with their reason, and its valid comments whose id has not
been ingested by an earlier batch are appended to the typed table. Both
tables are partitioned by batch id and each batch overwrites only its own
partition, so a batch replayed after a failure rewrites exactly what it
wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sparkforum.sources.feed import already_ingested, first_delivery, ingested_ids, parse_feed

FEED_SCHEMA = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("line", StringType(), True),
])

INGESTED_COLUMNS = ["comment_id", "post_id", "user_id", "text", "created_at", "file_name", "line_no"]


def read_feed_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """Feed rows from Parquet files arriving in ``inbox``, oldest first."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(inbox))


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def ingest_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """Process one micro-batch of feed rows (see the module description)."""
    spark = batch.sparkSession
    parsed = parse_feed(batch).persist()
    try:
        bad = parsed.where(~F.col("valid")).select("file_name", "line_no", "line", "reason")
        _write_partition(bad, quarantine, batch_id)
        firsts = first_delivery(parsed).persist()
        earlier = ingested_ids(spark, table, before_batch=batch_id)
        new = firsts if earlier is None else firsts.join(already_ingested(earlier, firsts), "comment_id", "left_anti")
        _write_partition(new.select(*INGESTED_COLUMNS), table, batch_id)
        firsts.unpersist()
    finally:
        parsed.unpersist()


def start_feed_ingest(spark: SparkSession, inbox: str, table: str, quarantine: str, checkpoint: str,
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start ingesting ``inbox`` into ``table`` (typed comments) and
    ``quarantine`` (rejected lines). With ``available_now`` the query
    processes what has arrived and stops; otherwise it keeps running."""
    stream = read_feed_stream(spark, inbox, files_per_batch)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, table, quarantine))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed comments ingested so far."""
    return spark.read.parquet(table).select(*INGESTED_COLUMNS)
