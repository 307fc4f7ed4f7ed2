"""Synthetic comment records drawn from a word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkforum.functions.hashing import uniform_int
from sparkforum.functions.time import format_iso_millis

# Bounds of the generated fields.
MAX_SCORE = 15_000
MAX_ID = 1_000_000_000
MAX_POST_ID = 10_000_000
MAX_USER_ID = 1_000_000
MAX_WORDS = 30
FIRST_TIME = "2010-01-01 00:00:00"
LAST_TIME_EXCLUSIVE = "2020-01-01 00:00:00"
WORD_GROUPS = 256


def number_words(words: DataFrame, word_col: str) -> DataFrame:
    """The words as (number, word), numbered from 0 without gaps. They are
    numbered within groups by hash, so no task sorts the whole list."""
    grouped = words.select(F.col(word_col).alias("word"), F.pmod(F.xxhash64(word_col), F.lit(WORD_GROUPS)).alias("g"))
    sizes = grouped.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("g", (F.sum("n").over(Window.orderBy("g")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("g").orderBy("word")) - 1
    return grouped.withColumn("place", place).join(starts, "g").select((F.col("start") + F.col("place")).alias("number"), "word")


def generate_comments(spark: SparkSession, words: DataFrame, word_col: str = "word", tasks: int = 10,
                      rows_per_task: int = 10, seed: int = 0) -> DataFrame:
    """``tasks * rows_per_task`` random comments in ``tasks`` partitions.

    Every value is a seeded hash of the row number, so the same seed and
    parameters give the same rows. Text is 1 to 30 words of the word list
    joined by single spaces: each row draws word numbers, which are looked up
    in the numbered list, whatever its length. Columns: id, post_id, score,
    text, user_id, create_date (``yyyy-MM-ddTHH:mm:ss.SSS`` between 2010-01-01
    and 2019-12-31).
    """
    n_words = words.count()
    if n_words == 0:
        raise ValueError("the word list is empty")
    r = F.col("_row")
    span_ms = 10 * 365 * 86_400_000 + 2 * 86_400_000  # 2010-2019 holds two leap days
    n_text = uniform_int(seed, MAX_WORDS, r, F.lit("len")) + 1
    draw = lambda i: F.pmod(F.xxhash64(F.lit(seed), r, F.lit("word"), i), F.lit(n_words))
    drawn = (spark.range(0, tasks * rows_per_task, numPartitions=tasks).withColumnRenamed("id", "_row")
             .select("_row", F.posexplode(F.transform(F.sequence(F.lit(1), n_text), draw)).alias("pos", "number")))
    in_order = F.array_sort(F.collect_list(F.struct("pos", "word")))
    texts = (drawn.join(number_words(words, word_col), "number").groupBy("_row")
             .agg(F.array_join(in_order["word"], " ").alias("text")).repartitionByRange(tasks, "_row"))
    start = F.lit(FIRST_TIME).cast("timestamp_ntz")
    when = F.timestamp_add("MILLISECOND", F.pmod(F.xxhash64(F.lit(seed), r, F.lit("time")), F.lit(span_ms)), start)
    return texts.select(
        uniform_int(seed, MAX_ID, r, F.lit("id")).alias("id"),
        uniform_int(seed, MAX_POST_ID, r, F.lit("post")).alias("post_id"),
        uniform_int(seed, MAX_SCORE, r, F.lit("score")).alias("score"),
        "text",
        uniform_int(seed, MAX_USER_ID, r, F.lit("user")).alias("user_id"),
        format_iso_millis(when).alias("create_date"),
    )
