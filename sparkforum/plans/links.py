"""Queries over the links found in posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkforum.functions.text import ascii_lower, is_blank
from sparkforum.operators import sketches, summaries
from sparkforum.sources.files import sink_text
from sparkforum.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_links")


LINK_INVERTED_INDEX_SQL = r"""
SELECT url, string_agg(post_id::VARCHAR, ',' ORDER BY post_id) AS post_ids
FROM post_links WHERE url IS NOT NULL AND regexp_matches(url, '\S') AND post_id IS NOT NULL GROUP BY url
"""


def _usable_links(df: DataFrame) -> DataFrame:
    return df.where(~is_blank(F.col("url")) & F.col("post_id").isNotNull())


def link_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact url, the ids of the posts holding it, ascending, joined by
    commas; a post holding the link twice is listed twice."""
    idx = summaries.inverted_index(_usable_links(_links(spark, data_dir)), "url", "post_id")
    return idx.select("url", F.col("ids").alias("post_ids"))


def link_inverted_index_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``url TAB post_ids`` lines."""
    idx = summaries.inverted_index(_usable_links(spark.read.parquet(input_path)), "url", "post_id")
    sink_text(idx, output_path)


LINK_HOST_COUNTS_SQL = r"""
WITH u AS (SELECT post_id, regexp_replace(url, '^\s+|\s+$', '', 'g') AS u FROM post_links WHERE url IS NOT NULL),
h AS (SELECT post_id, lower(split_part(substr(u, strpos(u, '://') + 3), '/', 1)) AS host
      FROM u WHERE strpos(u, '://') > 0)
SELECT host, count(*)::BIGINT AS links, count(DISTINCT post_id)::BIGINT AS posts FROM h WHERE host <> '' GROUP BY host
"""


def url_host(url: Column) -> Column:
    """The text after the first ``://`` of the trimmed url up to the next
    ``/``, lower-cased (ASCII); null without ``://`` or with an empty host."""
    u = F.regexp_replace(url, r"^\s+|\s+$", "")
    at = F.instr(u, "://")
    after = F.substring(u, at + F.lit(3), F.lit(1 << 30))
    host = ascii_lower(F.substring_index(after, "/", 1))
    return F.when((at > 0) & (host != ""), host)


def link_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked host: link rows and distinct posts."""
    links = _links(spark, data_dir).where(F.col("url").isNotNull()).select("post_id", url_host(F.col("url")).alias("host"))
    return (links.where(F.col("host").isNotNull())
                 .groupBy("host").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("post_id").alias("posts")))


def approx_top_links(spark: SparkSession, data_dir: str, k: int = 10, max_rows: int = 20) -> DataFrame:
    """The most posted links (exact url): those posted at least as often as
    the ``k``-th most posted one, at most ``max_rows``, with their counts."""
    links = _links(spark, data_dir).where(~is_blank(F.col("url")))
    return sketches.top_values(links.select("url"), "url", k, max_rows, "est_count")


LINK_INVERTED_INDEX_PAIRS_SQL = r"""
SELECT url, post_id, count(*)::BIGINT AS occurrences
FROM post_links WHERE url IS NOT NULL AND regexp_matches(url, '\S') AND post_id IS NOT NULL GROUP BY url, post_id
"""


def link_inverted_index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link index in exploded form: one (url, post_id, occurrences) row
    per pair, for links too frequent to hold their post list in one row."""
    return summaries.inverted_index_pairs(_usable_links(_links(spark, data_dir)), "url", "post_id")
