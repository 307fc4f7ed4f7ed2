"""Queries over the access log: year partitions, a total-order sort with
positions, an anonymised copy and monthly active members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from sparkforum.operators import filters, ordering, summaries
from sparkforum.session import ensure_checkpoint_dir, scratch_path
from sparkforum.sources.files import sink_json_lines, stage_key_value
from sparkforum.sources.tables import read_table, table_path

ACCESS_COLUMNS = ["access_id", "user_id", "accessed_at", "client_ip", "user_agent"]


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


# ---- one partition per year -------------------------------------------------

ACCESS_LOG_BY_YEAR_SQL = "SELECT *, year(accessed_at)::INT AS year FROM access_log"


def partition_by_year(df: DataFrame, path: str, ts: str, years: tuple[int, int] | None = None) -> None:
    """Write rows unchanged into one folder per calendar year of ``ts`` (a
    null time gets the null-year folder), replacing earlier output.

    ``years=(first, last)`` keeps only those years. Rows are rebalanced on
    the year before writing so that one busy year is spread over several
    tasks instead of one.
    """
    out = df.withColumn("year", F.year(ts))
    if years is not None:
        out = out.where(F.col("year").between(*years))
    out.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)


def access_log_by_year_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the access log by year and return the written data set."""
    src = spark.read.parquet(input_path)
    partition_by_year(src, output_path, "accessed_at")
    schema = StructType(src.schema.fields + [StructField("year", IntegerType(), True)])
    return spark.read.schema(schema).parquet(output_path).select(*ACCESS_COLUMNS, "year")


def access_log_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log written one folder per year and read back."""
    return access_log_by_year_job(spark, table_path(data_dir, "access_log"), scratch_path(spark, "access_by_year"))


# ---- total order ------------------------------------------------------------

def access_total_order_sort_job(spark: SparkSession, input_path: str, output_path: str,
                                partitions: int = 10) -> DataFrame:
    """Sort the access log ascending by access time (nulls last).

    The rows are first staged as (access time, row) pairs under
    ``output_path/staged`` and sorted from that staged copy. The sort
    samples the keys to pick ``partitions`` non-overlapping ranges, so
    ``output_path/sorted`` gets that many files whose ranges ascend, each
    sorted. The sorted data is checkpointed once, and positions 1..N come
    from per-partition counts, never from one partition holding every row.
    """
    src = spark.read.parquet(input_path)
    staged = stage_key_value(src, f"{output_path}/staged", "accessed_at")
    rows = staged.select("value.*")
    ensure_checkpoint_dir(spark)
    ranged = ordering.total_order_sort(rows, "accessed_at", partitions).checkpoint()
    ranged.write.mode("overwrite").parquet(f"{output_path}/sorted")
    return ordering.with_row_index(ranged, "position").select(*ACCESS_COLUMNS, "position")


def access_total_order_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access row with its position in ascending access-time order."""
    return access_total_order_sort_job(spark, table_path(data_dir, "access_log"), scratch_path(spark, "access_sorted"))


# ---- anonymised copy --------------------------------------------------------

ANONYMIZED_ACCESS_LOG_SQL = "SELECT CAST(accessed_at AS DATE) AS access_date, user_agent FROM access_log"

ANONYMIZED_SCHEMA = StructType([StructField("access_date", DateType(), True),
                                StructField("user_agent", StringType(), True)])


def anonymized_access(df: DataFrame, seed: int | None = None) -> DataFrame:
    """Drop the ids and address, cut times to dates, and shuffle the rows."""
    anon = filters.anonymize(df, drop=["access_id", "user_id", "client_ip"], to_date={"accessed_at": "access_date"})
    return ordering.shuffle_rows(anon.select("access_date", "user_agent"), seed=seed)


def anonymized_access_log_job(spark: SparkSession, input_path: str, output_path: str,
                              seed: int | None = None) -> DataFrame:
    """Write the anonymised rows in random order as JSON lines, replacing
    earlier output, and return them read back."""
    sink_json_lines(anonymized_access(spark.read.parquet(input_path), seed), output_path)
    return spark.read.schema(ANONYMIZED_SCHEMA).json(output_path)


def anonymized_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log without identifying fields, dated, in random order."""
    return anonymized_access_log_job(spark, table_path(data_dir, "access_log"), scratch_path(spark, "access_anon"))


# ---- monthly activity -------------------------------------------------------

MONTHLY_ACTIVE_MEMBERS_SQL = """
SELECT date_trunc('month', accessed_at)::DATE AS month, count(DISTINCT user_id)::BIGINT AS active_users,
       count(*)::BIGINT AS accesses
FROM access_log WHERE user_id IS NOT NULL AND accessed_at IS NOT NULL GROUP BY 1
"""


def monthly_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and accesses per calendar month (first day as date)."""
    a = _access(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("accessed_at").isNotNull())
    return (a.groupBy(F.trunc(F.to_date("accessed_at"), "month").alias("month"))
             .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("accesses")))


# ---- sessions -----------------------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60

MEMBER_SESSION_COUNTS_SQL = """
WITH a AS (SELECT user_id, accessed_at,
                  lag(accessed_at) OVER (PARTITION BY user_id ORDER BY accessed_at) AS prev
           FROM access_log WHERE user_id IS NOT NULL AND accessed_at IS NOT NULL)
SELECT user_id, count(*)::BIGINT AS accesses,
       count(*) FILTER (WHERE prev IS NULL OR date_diff('microsecond', prev, accessed_at) > 1800000000)::BIGINT
         AS sessions
FROM a GROUP BY user_id
"""


def member_session_counts(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user in the access log: accesses, and sessions, a new session
    starting when an access comes more than ``gap_seconds`` after the
    user's previous one (see ``session_counts``)."""
    a = _access(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("accessed_at").isNotNull())
    return summaries.session_counts(a, "user_id", "accessed_at", gap_seconds)
