"""Loading the forum tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORUM_TABLES = (
    "members",
    "posts",
    "comments",
    "comment_feed",
    "access_log",
    "profile_snapshots",
    "post_links",
    "vocabulary",
    "watch_terms",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, read lazily so that filters and column
    selections reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
