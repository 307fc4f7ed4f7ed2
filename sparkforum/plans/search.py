"""Finding posts: a weighted full-text index, and questions asked more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkforum.functions.text import ascii_lower, whitespace_tokens
from sparkforum.operators.similar_sets import connected_groups, similar_pairs
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table, table_path


def _words(text: Column) -> Column:
    return F.transform(whitespace_tokens(F.coalesce(text, F.lit(""))), ascii_lower)


POST_SEARCH_INDEX_SQL = r"""
WITH w AS (
  SELECT post_id, true AS in_title, unnest(string_split_regex(title, '\s+')) AS word FROM posts
  UNION ALL
  SELECT post_id, false, unnest(string_split_regex(body, '\s+')) FROM posts),
i AS (SELECT translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, post_id,
             count(*)::BIGINT AS occurrences, bool_or(in_title) AS in_title
      FROM w WHERE word <> '' GROUP BY 1, 2)
SELECT word, post_id, occurrences, in_title,
       occurrences * ln((SELECT count(DISTINCT post_id) FROM i)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM i
"""


def post_search_index_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the search index of a posts table, replacing earlier output: one row
    per word and post, with how often the post has the word and whether its title
    does. A word weighs more the fewer posts have it; one that all have weighs 0.

    Common words are many rows and never one large one. Their posts are counted
    before the shuffle, and Spark splits them where the counts are joined.
    """
    posts = spark.read.parquet(input_path)
    pairs = [posts.select("post_id", F.lit(title).alias("in_title"), F.explode(_words(F.col(c))).alias("word")) for c, title in (("title", True), ("body", False))]
    found = pairs[0].unionAll(pairs[1]).groupBy("word", "post_id").agg(F.count(F.lit(1)).alias("occurrences"), F.max("in_title").alias("in_title"))
    counted = scratch_path(spark, "search_index")
    found.write.parquet(counted)
    found = spark.read.parquet(counted)
    posts_with_words = found.agg(F.count_distinct("post_id").alias("all_posts"))
    having = found.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    weight = F.col("occurrences") * F.log(F.col("all_posts") / F.col("posts"))
    index = found.join(having, "word").crossJoin(posts_with_words).select("word", "post_id", "occurrences", "in_title", weight.alias("weight"))
    index.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def post_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every post, with its occurrences and weight."""
    return post_search_index_job(spark, table_path(data_dir, "posts"), scratch_path(spark, "search_index"))


def duplicate_questions(questions: DataFrame, share: float = 0.5) -> DataFrame:
    """Questions (post_id, title) whose titles have at least ``share`` of their
    distinct words in common with another's, directly or through others:
    ``post_id``, ``group_id`` (the smallest id of the group) and ``questions``.

    Case of ASCII letters, order and repeats of words don't matter. Titles with
    the same words are one set, however many questions have them.
    """
    words = F.array_sort(F.array_distinct(_words(F.col("title"))))
    asked = questions.select("post_id", words.alias("words")).where(F.size("words") > 0)
    sets = asked.groupBy("words").agg(F.min("post_id").alias("first"), F.count(F.lit(1)).alias("same"))
    path = scratch_path(questions.sparkSession, "duplicate_questions")
    sets.write.parquet(path)
    sets = questions.sparkSession.read.parquet(path)
    groups = connected_groups(similar_pairs(sets, "first", "words", share))
    named = sets.join(groups, F.col("first") == F.col("node"), "left").select("words", "same", F.coalesce("group_id", "first").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.sum("same").alias("questions")).where("questions > 1")
    return asked.join(named.join(sizes, "group_id"), "words").select("post_id", "group_id", "questions")


def duplicate_question_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of questions with nearly equal titles."""
    return duplicate_questions(read_table(spark, data_dir, "posts").where("parent_id is null").select("post_id", "title"))
