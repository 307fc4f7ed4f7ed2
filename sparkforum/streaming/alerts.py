"""Moderation alerts on arriving comments.

A comment is reported once for each watch-list word that it uses and for its
author's name, if that is on the list. Matching comes first, so the state that
keeps an alert from being repeated holds alerts only, however many comments
arrive. Each batch writes its own partition of the result and replaces it when
it is run again, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkforum.functions.text import whitespace_tokens
from sparkforum.session import scratch_path
from sparkforum.streaming.running import batch_partition, read_table_stream

ALERT_COLUMNS = ["comment_id", "term_id", "term", "kind", "post_id", "user_id", "created_at"]

ALERTS_SQL = r"""
WITH c AS (SELECT DISTINCT comment_id, post_id, user_id, text, created_at FROM comments),
w AS (SELECT comment_id, unnest(string_split_regex(text, '\s+')) AS token FROM c),
hits AS (SELECT DISTINCT comment_id, term_id FROM w JOIN watch_terms ON kind = 'word' AND term = token AND token <> ''
         UNION
         SELECT comment_id, term_id FROM c JOIN members USING (user_id) JOIN watch_terms ON kind = 'user_name' AND term = user_name)
SELECT comment_id, term_id, term, kind, post_id, user_id, created_at FROM hits JOIN watch_terms USING (term_id) JOIN c USING (comment_id)
"""


def alerts(comments: DataFrame, terms: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per comment and matching term. ``listed`` has the ids and names
    of the members on the watch list."""
    named = comments.join(listed, "user_id", "left")
    words = F.transform(F.array_distinct(whitespace_tokens(F.coalesce("text", F.lit("")))), lambda w: F.struct(F.lit("word").alias("kind"), w.alias("term")))
    name = F.array_compact(F.array(F.when(F.col("user_name").isNotNull(), F.struct(F.lit("user_name").alias("kind"), F.col("user_name").alias("term")))))
    said = named.select("comment_id", "post_id", "user_id", "created_at", F.explode(F.concat(words, name)).alias("said"))
    hits = said.select("comment_id", "post_id", "user_id", "created_at", "said.*").join(terms.select("term_id", "term", "kind"), ["kind", "term"])
    return hits.dropDuplicates(["comment_id", "term_id"]).select(*ALERT_COLUMNS)


def start_alerts(spark: SparkSession, inbox: str, schema: StructType, terms: DataFrame, members: DataFrame, result: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start reporting the comments that arrive in ``inbox``.

    The few listed members are stored first: Spark then knows the table's size
    and sends it to the comments, instead of shuffling every batch to all
    members. Changes to the lists count from the next start.
    """
    path = scratch_path(spark, "listed_members")
    names = terms.where("kind = 'user_name'").select(F.col("term").alias("user_name"))
    members.select("user_id", "user_name").join(names, "user_name", "left_semi").write.parquet(path)
    found = alerts(read_table_stream(spark, inbox, schema, files_per_batch), terms, spark.read.parquet(path))
    writer = found.writeStream.outputMode("append").foreachBatch(batch_partition(result)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_alerts(spark: SparkSession, result: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.parquet(result).select(*ALERT_COLUMNS)
