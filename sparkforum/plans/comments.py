"""Queries over the comments table: counts per author, hourly statistics,
word counts, text lines, samples, de-duplication and arrival lag."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.functions.text import code_points, text_lines, whitespace_tokens
from sparkforum.functions.time import seconds_between
from sparkforum.operators import filters, sets, sketches, summaries
from sparkforum.session import scratch_path
from sparkforum.sources.files import scan_key_value_text, sink_text
from sparkforum.sources.tables import read_table, table_path

COMMENT_COLUMNS = ["comment_id", "post_id", "user_id", "text", "created_at", "ingested_at"]


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


# ---- counts per author ------------------------------------------------------

COMMENTS_PER_MEMBER_SQL = """
SELECT user_id, count(*)::BIGINT AS comments
FROM comments WHERE user_id IS NOT NULL GROUP BY user_id
"""


def comments_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment rows per author id (repeats count again, unknown ids too)."""
    return summaries.count_per_key(_comments(spark, data_dir).select("user_id"), "user_id", "comments")


MEAN_COMMENTS_PER_COMMENTER_SQL = """
SELECT count(*)::BIGINT AS total_comments, count(DISTINCT user_id)::BIGINT AS commenters,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(*)::DOUBLE / count(DISTINCT user_id) END AS mean_per_commenter
FROM comments WHERE user_id IS NOT NULL
"""


def mean_comments_per_commenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: comment rows with an author, distinct authors, their ratio."""
    return summaries.mean_rows_per_key(_comments(spark, data_dir).select("user_id"), "user_id",
                                       ("total_comments", "commenters", "mean_per_commenter"))


DISTINCT_COMMENTERS_SQL = "SELECT DISTINCT user_id FROM comments WHERE user_id IS NOT NULL"


def distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null comment author id once."""
    c = _comments(spark, data_dir)
    return sets.distinct_rows(c.where(F.col("user_id").isNotNull()), ["user_id"])


# ---- hourly statistics ------------------------------------------------------

HOURLY_COUNT_AVG_LENGTH_SQL = """
SELECT hour(created_at)::INT AS hour, count(*)::BIGINT AS comments, avg(length(text))::DOUBLE AS avg_length
FROM comments WHERE text IS NOT NULL GROUP BY 1
"""


def comment_hourly_count_avg_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and mean length in code points per hour of day 0-23."""
    return summaries.count_avg_by_hour(_comments(spark, data_dir), "created_at", "text")


def comment_hourly_count_avg_length_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``hour TAB comments TAB avg_length`` lines for a comments table."""
    sink_text(summaries.count_avg_by_hour(spark.read.parquet(input_path), "created_at", "text"), output_path)


HOURLY_MEDIAN_STDDEV_LENGTH_SQL = """
SELECT hour(created_at)::INT AS hour,
       quantile_cont(length(text), 0.5)::DOUBLE AS median_length,
       coalesce(stddev_samp(length(text)), 0.0)::DOUBLE AS stddev_length
FROM comments WHERE text IS NOT NULL GROUP BY 1
"""


def comment_hourly_median_stddev_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and sample standard deviation of length per hour of day."""
    return summaries.median_stddev_by_hour(_comments(spark, data_dir), "created_at", "text")


def comment_hourly_median_stddev_length_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    sink_text(summaries.median_stddev_by_hour(spark.read.parquet(input_path), "created_at", "text"), output_path)


def comment_hourly_length_histogram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly median and deviation through a (hour, length) histogram, so
    an hour with more rows than one task can hold stays exact."""
    return summaries.hourly_length_histogram_stats(_comments(spark, data_dir), "created_at", "text")


def comment_hourly_length_histogram_stats_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    sink_text(summaries.hourly_length_histogram_stats(spark.read.parquet(input_path), "created_at", "text"),
              output_path)


HOURLY_LENGTH_HISTOGRAM_SQL = """
SELECT hour(created_at)::INT AS hour, length(text)::INT AS length, count(*)::BIGINT AS comments
FROM comments WHERE text IS NOT NULL GROUP BY 1, 2
"""


def comment_hourly_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per (hour of day, length in code points): the histogram the
    exact hourly median is computed from."""
    c = _comments(spark, data_dir).where(F.col("text").isNotNull())
    return (c.groupBy(F.hour("created_at").alias("hour"), code_points(F.col("text")).alias("length"))
             .agg(F.count(F.lit(1)).alias("comments")))


def approx_median_comment_length_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median length per hour from a quantile sketch (rank error
    at most 0.01% of the hour's rows)."""
    c = _comments(spark, data_dir).where(F.col("text").isNotNull())
    return sketches.approx_median_per_group(
        c, F.hour("created_at").alias("hour"), code_points(F.col("text")), 10_000, "approx_median_length")


# ---- words and lines --------------------------------------------------------

COMMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(string_split_regex(regexp_replace(text, '[^A-Za-z\s]', '', 'g'), '\s+')) AS word
  FROM comments WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def comment_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each ASCII-letter word over all comment text, case kept."""
    return summaries.word_count(_comments(spark, data_dir).select("text"), "text")


def comment_word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``word TAB count`` lines for a comments table, replacing earlier
    output, and return the written counts read back."""
    counts = summaries.word_count(spark.read.parquet(input_path).select("text"), "text")
    sink_text(counts, output_path)
    back = scan_key_value_text(spark, output_path, "\t")
    return back.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


_LINES_SQL = r"""
  SELECT regexp_replace(line, '\r$', '') AS line
  FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM comments WHERE text IS NOT NULL)
"""

DISTINCT_COMMENT_LINES_SQL = f"SELECT DISTINCT line FROM ({_LINES_SQL})"

LETTERS_ONLY_COMMENT_LINES_SQL = f"SELECT line FROM ({_LINES_SQL}) WHERE regexp_full_match(line, '^[a-zA-Z]+$')"


def comment_lines(comments: DataFrame) -> DataFrame:
    """Every line of every non-null comment text, repeats kept."""
    return comments.where(F.col("text").isNotNull()).select(F.explode(text_lines(F.col("text"))).alias("line"))


def distinct_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line of comment text once, compared exactly."""
    return sets.distinct_rows(comment_lines(_comments(spark, data_dir)))


def distinct_comment_lines_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    sink_text(sets.distinct_rows(comment_lines(spark.read.parquet(input_path))), output_path)


def comment_lines_full_match(spark: SparkSession, data_dir: str,
                             pattern: str = filters.DEFAULT_GREP_PATTERN) -> DataFrame:
    """Comment lines matched whole by ``pattern`` (letters only by default),
    with multiplicity."""
    return filters.grep_full_match(comment_lines(_comments(spark, data_dir)), "line", pattern)


def sampled_matching_lines(comments: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Letters-only lines, each kept with probability ``fraction``.

    A line is known by its comment, its place in it and, for comments that were
    delivered more than once, the number of the copy. A seeded hash of these
    decides, so files and partitions make no difference.
    """
    lines = comments.select("comment_id", F.posexplode(text_lines(F.col("text"))).alias("at", "line"))
    copies = filters.grep_full_match(lines, "line").groupBy("comment_id", "at", "line").agg(F.count("*").alias("n"))
    each = copies.select("comment_id", "at", "line", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    return filters.sample_bernoulli(each, fraction, seed, ["comment_id", "at", "line", "copy"]).select("line")


def grep_sampled_comment_lines(spark: SparkSession, data_dir: str, fraction: float = 0.5,
                               seed: int = 42) -> DataFrame:
    """Letters-only comment lines, each kept independently with probability
    ``fraction``; sampled once, so the rate is ``fraction`` itself."""
    return sampled_matching_lines(_comments(spark, data_dir), fraction, seed)


def grep_sampled_comment_lines_job(spark: SparkSession, input_path: str, output_path: str,
                                   fraction: float = 0.5, seed: int = 42) -> None:
    sink_text(sampled_matching_lines(spark.read.parquet(input_path), fraction, seed), output_path)


# ---- samples, de-duplication, anonymisation ---------------------------------

BERNOULLI_SAMPLE_SQL = """
SELECT * FROM comments
WHERE ('0x' || substr(md5('42:' || comment_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.5
"""


def comments_bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5,
                              seed: int = 42) -> DataFrame:
    """A repeatable random half of the comment rows, decided per comment id,
    so copies of a row go together and any partitioning gives the same rows."""
    return filters.sample_bernoulli(_comments(spark, data_dir), fraction, seed, key="comment_id")


COMMENTS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM comments"


def comments_deduplicated_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the comments with repeated rows reduced to one copy as a Parquet
    table, replacing earlier output, and return the table."""
    sets.distinct_rows(spark.read.parquet(input_path)).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def comments_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with exact repeated rows (all six columns equal) kept once."""
    out = scratch_path(spark, "comments_deduplicated")
    return comments_deduplicated_job(spark, table_path(data_dir, "comments"), out)


ANONYMIZED_AND_DISTINCT_USERS_SQL = """
SELECT 'anonymize' AS output, comment_id, post_id, text, created_at, ingested_at, NULL::BIGINT AS user_id FROM comments
UNION ALL
SELECT DISTINCT 'distinct', NULL::BIGINT, NULL::BIGINT, NULL, NULL::TIMESTAMP, NULL::TIMESTAMP, user_id
FROM comments WHERE user_id IS NOT NULL
"""


def comment_anonymize_and_distinct_job(spark: SparkSession, input_path: str, output_path: str,
                                       seed: int | None = None) -> DataFrame:
    """From one read of the comments, write the rows without ``user_id`` in
    random order to ``output_path/anonymize`` and the distinct author ids to
    ``output_path/distinct``. The input is persisted once and both outputs are
    written from it. Returns both outputs read back, told apart by
    ``output``."""
    # Persisted on local disks only: the input is read once for both outputs
    # without pushing everything else out of executor memory.
    src = spark.read.parquet(input_path).persist(StorageLevel.DISK_ONLY)
    try:
        anon, ids = filters.anonymize_and_distinct(src, "user_id", seed)
        anon.write.mode("overwrite").parquet(f"{output_path}/anonymize")
        ids.write.mode("overwrite").parquet(f"{output_path}/distinct")
    finally:
        src.unpersist()
    a = spark.read.parquet(f"{output_path}/anonymize")
    d = spark.read.parquet(f"{output_path}/distinct")
    return sets.union_tagged({"anonymize": a, "distinct": d}, "output").select(
        "output", "comment_id", "post_id", "text", "created_at", "ingested_at", "user_id")


def comment_anonymize_and_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymised comments in random order and distinct author ids, tagged."""
    out = scratch_path(spark, "comment_anonymize_and_distinct")
    return comment_anonymize_and_distinct_job(spark, table_path(data_dir, "comments"), out)


# ---- arrival ----------------------------------------------------------------

ARRIVAL_LAG_PROFILE_SQL = """
SELECT CAST(ingested_at AS DATE) AS arrival_date, count(*)::BIGINT AS comments,
       count(*) FILTER (WHERE floor(date_diff('microsecond', created_at, ingested_at) / 1e6) > 86400)::BIGINT AS late,
       max(floor(date_diff('microsecond', created_at, ingested_at) / 1e6))::BIGINT AS max_lag_seconds
FROM comments GROUP BY 1
"""


def comment_arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: comments received, those over a day late, largest lag."""
    c = _comments(spark, data_dir)
    prof = summaries.lag_profile(c, F.to_date("ingested_at"), seconds_between(F.col("created_at"), F.col("ingested_at")))
    return prof.select(F.col("day").alias("arrival_date"), F.col("rows").alias("comments"), "late",
                       F.col("max_lag").alias("max_lag_seconds"))


def approx_distinct_commenters_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per day of writing (HyperLogLog, 0.8% standard error)."""
    c = _comments(spark, data_dir)
    return sketches.approx_distinct_per_group(c, F.to_date("created_at").alias("day"), "user_id", out="est_users")


# ---- watch-list words -------------------------------------------------------

WATCH_TERM_COMMENT_HITS_SQL = r"""
WITH terms AS (SELECT term_id, term FROM watch_terms WHERE kind = 'word'),
tokens AS (SELECT DISTINCT comment_id, unnest(string_split_regex(text, '\s+')) AS tok
           FROM comments WHERE text IS NOT NULL)
SELECT t.term_id, t.term, count(DISTINCT k.comment_id)::BIGINT AS comments
FROM terms t LEFT JOIN tokens k ON k.tok = t.term
GROUP BY t.term_id, t.term
"""


def watch_term_comment_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watch-list word: distinct comments with a token equal to it
    (case-sensitive, punctuation attached), zero hits included.

    The watch list is a small file, so Spark broadcasts it and only the hits
    are shuffled.
    """
    terms = read_table(spark, data_dir, "watch_terms").where(F.col("kind") == "word").select("term_id", "term")
    c = _comments(spark, data_dir).where(F.col("text").isNotNull())
    toks = c.select("comment_id", F.explode(F.array_distinct(whitespace_tokens(F.col("text")))).alias("tok"))
    small = terms.select(F.col("term").alias("tok"), F.col("term_id").alias("_tid"))
    hits = toks.join(small, "tok").select("_tid", "comment_id").distinct()
    per_term = hits.groupBy("_tid").agg(F.count(F.lit(1)).alias("comments"))
    return (terms.join(per_term, terms["term_id"] == per_term["_tid"], "left")
                 .select("term_id", "term", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments")))
