"""A sharded key/value store and a month-partitioned store, kept as
partitioned Parquet data sets.

Key/value store layout:
``<store>/hash_name=<h>/batch=<b>/arrival=<a>/shard=<s>/`` with columns
``field``, ``value`` and ``version`` (strings). A batch may arrive in several
pieces, each with a number of its own. An upsert writes only its piece's
partitions, replacing them if the piece is applied again, so a replay leaves
the store unchanged and earlier fields stay. A read takes, per field, the value
of the latest batch and in it of the latest version; since a field always
lands in the same shard, this never merges across shards. The design is an
append-only log with last-writer-wins on read; rewriting the whole store
per batch is never needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from sparkforum.functions.hashing import shard_of

STORE_SCHEMA = StructType([
    StructField("field", StringType(), True),
    StructField("value", StringType(), True),
    StructField("version", StringType(), True),
    StructField("hash_name", StringType(), True),
    StructField("batch", IntegerType(), True),
    StructField("arrival", LongType(), True),
    StructField("shard", IntegerType(), True),
])


def _check_name(hash_name: str) -> None:
    if hash_name is None or not str(hash_name).strip():
        raise ValueError("the hash name must not be blank")


def kv_sink_sharded(df: DataFrame, store: str, hash_name: str, batch: int, field: str, value: str,
                    order_by: Sequence[str], shards: int = 4, arrival: int = 0) -> None:
    """Upsert one batch of field/value pairs, or a piece of it, into a named hash.

    Within the batch the last row per field by ``order_by`` wins, in whichever
    piece it arrives. These columns hold times or numbers from 0 up.
    """
    _check_name(hash_name)
    # As text that sorts like the columns: a blank comes before all that continues a time.
    version = F.concat_ws(" ", *[F.lpad(F.coalesce(F.col(c).cast("string"), F.lit("")), 20, "0")
                                 if df.schema[c].dataType.typeName() in ("integer", "long") else
                                 F.coalesce(F.col(c).cast("string"), F.lit("")) for c in order_by])
    pairs = (df.select(F.col(field).cast("string").alias("field"), F.col(value).cast("string").alias("_v"), version.alias("_o"))
               .groupBy("field").agg(F.max_by("_v", "_o").alias("value"), F.max("_o").alias("version")))
    out = pairs.select("field", "value", "version", F.lit(hash_name).alias("hash_name"),
                       F.lit(int(batch)).alias("batch"), F.lit(int(arrival)).cast("long").alias("arrival"), shard_of(F.col("field"), shards).alias("shard"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("hash_name", "batch", "arrival", "shard").parquet(store))


def kv_scan(spark: SparkSession, store: str, hash_name: str) -> DataFrame:
    """All field/value pairs of one hash from every shard, each field once
    with its latest value. Only the hash's partitions are read."""
    _check_name(hash_name)
    rows = spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("hash_name") == hash_name)
    latest = F.max_by(F.struct("value", "shard"), F.struct("batch", "version", "arrival")).alias("_r")
    return rows.groupBy("field").agg(latest).select(
        F.lit(hash_name).alias("hash_name"), "field", F.col("_r.value").alias("value"),
        F.col("_r.shard").alias("shard"))


def kv_compact(spark: SparkSession, store: str, hash_name: str, target: str) -> None:
    """Fold a hash's history into one batch in a new store at ``target``.

    Reads then touch one batch per field instead of every batch ever
    applied. The new batch number is the latest one, so further upserts
    into ``target`` keep their order. The old store is left as it is.
    """
    current = kv_scan(spark, store, hash_name)
    rows = spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("hash_name") == hash_name)
    latest = rows.agg(F.max("batch").alias("batch"))
    (current.crossJoin(F.broadcast(latest)).select(
        "field", "value", F.lit("").alias("version"), "hash_name", "batch", F.lit(0).cast("long").alias("arrival"), "shard")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("hash_name", "batch", "arrival", "shard").parquet(target))


MONTH_SCHEMA = StructType([
    StructField("field", StringType(), True),
    StructField("value", StringType(), True),
    StructField("month", IntegerType(), True),
])


def sink_by_month(df: DataFrame, path: str, ts: str, field: str, value: str, order_by: Sequence[str]) -> None:
    """Store field/value pairs under the month (1-12, any year) of ``ts``,
    one partition per month, keeping the last row per (month, field) by
    ``order_by``; rows with a null time or value are skipped."""
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
    pick = F.max_by(F.col(value).cast("string"), F.struct(*order_by)).alias("value")
    out = (rows.groupBy(F.month(ts).alias("month"), F.col(field).cast("string").alias("field")).agg(pick)
               .select("field", "value", "month"))
    out.write.mode("overwrite").partitionBy("month").parquet(path)


def scan_months_pruned(spark: SparkSession, path: str, months: Sequence[int]) -> DataFrame:
    """Read only the chosen months' partitions (planned as partition
    filters). An empty list is an error; an absent month gives nothing."""
    months = [int(m) for m in months]
    if not months:
        raise ValueError("choose at least one month")
    rows = spark.read.schema(MONTH_SCHEMA).parquet(path).where(F.col("month").isin(months))
    return rows.select("month", "field", "value")
