"""The raw JSON comment feed: validated ingestion with quarantine,
per-file quality, merging into the comments table and per-author times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, functions as F

from sparkforum.sources.feed import already_ingested, existing_table, first_delivery, ingested_ids, parse_feed
from sparkforum.functions.time import format_iso_millis
from sparkforum.session import scratch_path
from sparkforum.sources.files import number_lines, scan_placed_lines, sink_text
from sparkforum.sources.tables import read_table

INGESTED_COLUMNS = ["comment_id", "post_id", "user_id", "text", "created_at", "file_name", "line_no"]


_FEED_PARSED_SQL = r"""
WITH raw AS (
  SELECT file_name, line_no, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l
  FROM comment_feed),
obj AS (SELECT file_name, line_no, l,
               coalesce(CASE WHEN json_valid(l) THEN json_type(l) = 'OBJECT' END, false) AS is_obj FROM raw),
typed AS (SELECT file_name, line_no, is_obj,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(l, '$.commentId') IN ('UBIGINT', 'BIGINT') THEN json_extract(l, '$.commentId')::BIGINT
       WHEN json_type(l, '$.commentId') = 'VARCHAR' AND regexp_full_match(json_extract_string(l, '$.commentId'), '[0-9]+')
         THEN try_cast(json_extract_string(l, '$.commentId') AS BIGINT) END AS comment_id,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(l, '$.postId') IN ('UBIGINT', 'BIGINT') THEN json_extract(l, '$.postId')::BIGINT
       WHEN json_type(l, '$.postId') = 'VARCHAR' AND regexp_full_match(json_extract_string(l, '$.postId'), '[0-9]+')
         THEN try_cast(json_extract_string(l, '$.postId') AS BIGINT) END AS post_id,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(l, '$.userId') IN ('UBIGINT', 'BIGINT') THEN json_extract(l, '$.userId')::BIGINT
       WHEN json_type(l, '$.userId') = 'VARCHAR' AND regexp_full_match(json_extract_string(l, '$.userId'), '[0-9]+')
         THEN try_cast(json_extract_string(l, '$.userId') AS BIGINT) END AS user_id,
  CASE WHEN is_obj AND json_type(l, '$.text') = 'VARCHAR' THEN json_extract_string(l, '$.text') END AS text,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(l, '$.userId') IN ('UBIGINT', 'BIGINT') THEN json_extract(l, '$.userId')::VARCHAR
       WHEN json_type(l, '$.userId') = 'VARCHAR' AND regexp_matches(json_extract_string(l, '$.userId'), '\S')
         THEN json_extract_string(l, '$.userId') END AS user_key,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(l, '$.createDate') IN ('UBIGINT', 'BIGINT') THEN json_extract(l, '$.createDate')::BIGINT
       WHEN json_type(l, '$.createDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(l, '$.createDate'), '[0-9]+')
         THEN try_cast(json_extract_string(l, '$.createDate') AS BIGINT) END AS ms,
  CASE WHEN is_obj AND json_type(l, '$.creationDate') = 'VARCHAR' THEN json_extract_string(l, '$.creationDate') END AS iso
  FROM obj),
parsed AS (SELECT file_name, line_no, is_obj, comment_id, post_id, user_id, text, user_key,
  coalesce(CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ms * 1000) END,
           CASE WHEN regexp_full_match(iso, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
                  THEN try_strptime(iso, '%Y-%m-%dT%H:%M:%S.%g')
                WHEN regexp_full_match(iso, '\d{4}-\d{2}-\d{2}') THEN try_strptime(iso, '%Y-%m-%d') END) AS created_at
  FROM typed),
valid AS (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY file_name, line_no) AS rn
          FROM parsed WHERE comment_id IS NOT NULL AND created_at IS NOT NULL)
"""

FEED_INGEST_SQL = _FEED_PARSED_SQL + """
SELECT comment_id, post_id, user_id, text, created_at, file_name, line_no FROM valid WHERE rn = 1
"""

FEED_AUTHOR_TIMES_SQL = _FEED_PARSED_SQL + """
SELECT user_key AS user_id, min(created_at) AS min_time, max(created_at) AS max_time, count(*)::BIGINT AS comments
FROM parsed WHERE user_key IS NOT NULL AND created_at IS NOT NULL GROUP BY user_key
"""

FEED_FILE_QUALITY_SQL = _FEED_PARSED_SQL + """
SELECT p.file_name, count(*)::BIGINT AS lines, count(v.line_no)::BIGINT AS valid,
       (count(*) - count(v.line_no))::BIGINT AS rejected, count(*) FILTER (WHERE v.rn > 1)::BIGINT AS repeated
FROM parsed p LEFT JOIN valid v ON p.file_name = v.file_name AND p.line_no = v.line_no
GROUP BY p.file_name
"""

COMMENTS_UPSERT_SQL = _FEED_PARSED_SQL + """,
f AS (SELECT comment_id, post_id, user_id, text, created_at FROM valid WHERE rn = 1)
SELECT * FROM f
UNION ALL
SELECT DISTINCT comment_id, post_id, user_id, text, created_at FROM comments
WHERE comment_id NOT IN (SELECT comment_id FROM f)
"""


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_feed")


def validated_feed(feed: DataFrame) -> DataFrame:
    """Typed comments from the valid feed lines, one per comment id, taken
    from its first delivery by (file name, line number)."""
    return first_delivery(parse_feed(feed))


def comment_feed_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed comments, typed, each comment id once."""
    return validated_feed(_feed(spark, data_dir))


@dataclass
class IngestReport:
    valid: int
    quarantined: int
    duplicates: int
    appended: int


def ingest_feed(spark: SparkSession, feed: DataFrame, table_path: str, quarantine_path: str) -> IngestReport:
    """Parse feed lines, append invalid ones with their reason to the
    quarantine table, and append valid comments whose id is not yet in the
    typed comments table at ``table_path``.

    Re-running with the same lines appends nothing new: ids already in the
    table are skipped, and so are lines already in quarantine. Counts are gathered while the data is written.
    """
    parsed = parse_feed(feed).persist()
    try:
        counts = parsed.agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("quarantined"),
                            F.count_distinct(F.when(F.col("valid"), F.col("comment_id"))).alias("ids")).first()
        bad = parsed.where(~F.col("valid")).select("file_name", "line_no", "line", "reason")
        held = existing_table(spark, quarantine_path)
        if held is not None:
            bad = bad.join(held.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        bad.write.mode("append").parquet(quarantine_path)
        firsts = first_delivery(parsed)
        existing = ingested_ids(spark, table_path)
        new = firsts if existing is None else firsts.join(already_ingested(existing, firsts), "comment_id", "left_anti")
        appended = Observation("appended")
        new.observe(appended, F.count(F.lit(1)).alias("n")).select(*INGESTED_COLUMNS) \
           .write.mode("append").parquet(table_path)
        return IngestReport(valid=counts["valid"], quarantined=counts["quarantined"],
                            duplicates=counts["valid"] - counts["ids"], appended=int(appended.get["n"]))
    finally:
        parsed.unpersist()


def comment_json_folder_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read all JSON comment files below a folder and write the tables
    ``comments`` (typed, each comment id once) and ``quarantine`` (invalid
    lines with their file, line number and reason), replacing earlier output.

    Every line is parsed once, while it is read; files of any size are read by
    several tasks. Line numbers are worked out on the parsed rows.
    """
    staged = scratch_path(spark, "json_folder")
    lines = scan_placed_lines(spark, input_path).withColumnRenamed("place", "line_no")
    parse_feed(lines).withColumn("line", F.when(~F.col("valid"), F.col("line"))).write.parquet(staged)
    rows = number_lines(spark.read.parquet(staged), "line_no")
    rows.where(~F.col("valid")).select("file_name", "line_no", "line", "reason").write.mode("overwrite").parquet(f"{output_path}/quarantine")
    first_delivery(rows).select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(f"{output_path}/comments")


FEED_FILE_QUALITY_COLUMNS = ["file_name", "lines", "valid", "rejected", "repeated"]


def feed_file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, valid lines, rejected lines, and valid lines
    whose comment id already appeared on an earlier valid line (by file
    name, then line number) in this or any file.

    Valid lines are ranked within their comment id, valid ones first, by a
    window; lines without an id get a key of their own so they never form
    one large window partition. Everything is then counted per file, with
    no filter before the window that could re-run the parse.
    """
    parsed = parse_feed(_feed(spark, data_dir)).select("file_name", "line_no", "comment_id", "valid")
    key = F.struct(F.col("comment_id").isNull().alias("_none"),
                   F.coalesce(F.col("comment_id"), F.xxhash64("file_name", "line_no")).alias("_id"))
    first = Window.partitionBy(key).orderBy(F.col("valid").desc(), "file_name", "line_no")
    ranked = parsed.withColumn("_rank", F.row_number().over(first))
    is_repeat = F.col("valid") & F.col("comment_id").isNotNull() & (F.col("_rank") > 1)
    return (ranked.groupBy("file_name")
                  .agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid"),
                       F.count_if(is_repeat).alias("repeated"))
                  .select("file_name", "lines", "valid", (F.col("lines") - F.col("valid")).alias("rejected"),
                          "repeated"))


# ---- merge into comments ----------------------------------------------------

MERGED_COLUMNS = ["comment_id", "post_id", "user_id", "text", "created_at"]


def merge_comments(comments: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per comment id of either input; a feed row wins over the
    table's row, and the table's repeated copies collapse to one.

    A single aggregate over the union: each row carries its priority and
    the greatest (priority, fields) struct per id is kept, so the merge is
    one shuffle and re-running it with the same feed gives the same table.
    """
    old = comments.select(F.lit(0).alias("_p"), *MERGED_COLUMNS)
    new = feed_rows.select(F.lit(1).alias("_p"), *MERGED_COLUMNS)
    pick = F.max(F.struct("_p", *MERGED_COLUMNS[1:])).alias("_r")
    return (old.unionByName(new).groupBy("comment_id").agg(pick)
               .select("comment_id", *[F.col(f"_r.{c}").alias(c) for c in MERGED_COLUMNS[1:]]))


def comments_upsert_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments table merged with the validated feed by comment id."""
    return merge_comments(read_table(spark, data_dir, "comments"), validated_feed(_feed(spark, data_dir)))


def comments_upsert_job(spark: SparkSession, table_path: str, feed_path: str, output_path: str) -> DataFrame:
    """Merge the validated feed at ``feed_path`` into the comments table at
    ``table_path`` and write the merged table to ``output_path``, a new
    location (a table is never overwritten while it is being read)."""
    merged = merge_comments(spark.read.parquet(table_path), validated_feed(spark.read.parquet(feed_path)))
    merged.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---- per-author times from the raw lines ------------------------------------

def feed_author_times(feed: DataFrame) -> DataFrame:
    """Per author (as text): earliest and latest comment time and lines.
    A line counts when it is a JSON object with a non-blank author and a
    valid time; its comment id does not matter, and repeated lines count.

    Lines that do not count are masked inside the aggregate and authors
    without counted lines dropped after it, so the parse runs once per line.
    """
    parsed = parse_feed(feed)
    ok = F.col("user_key").isNotNull() & F.col("created_at").isNotNull()
    t = F.when(ok, F.col("created_at"))
    stats = parsed.groupBy(F.col("user_key").alias("user_id")).agg(
        F.min(t).alias("min_time"), F.max(t).alias("max_time"), F.count_if(ok).alias("comments"))
    return stats.where(F.col("comments") > 0)


def feed_user_min_max_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest time and comment count per author, from raw lines."""
    return feed_author_times(_feed(spark, data_dir))


def feed_user_min_max_count_job(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Write ``user TAB min TAB max TAB count`` lines and report how many
    lines were counted and skipped."""
    parsed = parse_feed(spark.read.parquet(input_path))
    obs = Observation("author_lines")
    ok = F.col("user_key").isNotNull() & F.col("created_at").isNotNull()
    parsed = parsed.observe(obs, F.count_if(ok).alias("counted"), F.count_if(~ok).alias("skipped"))
    t = F.when(ok, F.col("created_at"))
    stats = (parsed.groupBy(F.col("user_key").alias("user_id"))
                   .agg(F.min(t).alias("min_time"), F.max(t).alias("max_time"), F.count_if(ok).alias("comments"))
                   .where(F.col("comments") > 0))
    sink_text(stats.select("user_id", format_iso_millis(F.col("min_time")).alias("min_time"),
                           format_iso_millis(F.col("max_time")).alias("max_time"), "comments"), output_path)
    return {k: int(v) for k, v in obs.get.items()}


# ---- late deliveries --------------------------------------------------------

FEED_LATE_ARRIVALS_SQL = _FEED_PARSED_SQL + r""",
files AS (SELECT DISTINCT file_name,
                 try_cast(regexp_extract(file_name, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' ||
                          regexp_extract(file_name, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' ||
                          regexp_extract(file_name, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3) AS DATE) AS arrival_date
          FROM parsed)
SELECT f.file_name, f.arrival_date, count(v.line_no)::BIGINT AS valid,
       count(*) FILTER (WHERE date_diff('day', CAST(v.created_at AS DATE), f.arrival_date) > 1)::BIGINT AS late,
       max(date_diff('day', CAST(v.created_at AS DATE), f.arrival_date))::INT AS max_lag_days
FROM files f LEFT JOIN valid v ON v.file_name = f.file_name
GROUP BY f.file_name, f.arrival_date
"""


def arrival_date_of(file_name: Column) -> Column:
    """The delivery day named by the ``yyyy/MM/dd`` folders just above a
    feed file, or null when the path has none."""
    pattern = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"
    text = F.concat_ws("-", *[F.regexp_extract(file_name, pattern, i) for i in (1, 2, 3)])
    return F.when(file_name.rlike(pattern), text.try_cast("date"))


def feed_late_arrivals_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered feed file: its arrival day, valid lines, valid lines
    whose comment was created more than a day before that day, and the
    largest such lag in days."""
    parsed = parse_feed(_feed(spark, data_dir))
    lag = F.datediff(arrival_date_of(F.col("file_name")), F.to_date("created_at"))
    rows = parsed.select("file_name", arrival_date_of(F.col("file_name")).alias("arrival_date"), "valid",
                         F.when(F.col("valid"), lag).alias("_lag"))
    return (rows.groupBy("file_name", "arrival_date")
                .agg(F.count_if("valid").alias("valid"), F.count_if(F.col("_lag") > 1).alias("late"),
                     F.max("_lag").alias("max_lag_days")))
