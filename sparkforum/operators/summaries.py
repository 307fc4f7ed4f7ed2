"""Grouped statistics: counts, extremes, means, medians, deviations,
word counts and inverted indexes.

All aggregates here are combinable, so Spark aggregates partially before the
shuffle and a hot key (a bot writing a tenth of all rows) costs one partial
row per task rather than a tenth of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from sparkforum.functions.text import ascii_words, code_points, is_blank

NULL_OR_EMPTY = "Null or Empty"
UNKNOWN = "Unknown"


def word_count(df: DataFrame, text: str, mode: str = "words") -> DataFrame:
    """Case-sensitive counts of ASCII-letter words in a text column.

    ``mode="words"`` deletes every character that is neither an ASCII letter
    nor white space, then splits at white space. ``mode="line"`` also deletes
    the white space, so each text is one word, as a letters-only line count.
    Null text contributes nothing. Output: word, count.
    """
    if mode == "words":
        words = ascii_words(F.col(text))
    elif mode == "line":
        cleaned = F.regexp_replace(F.col(text), "[^A-Za-z]", "")
        words = F.filter(F.array(cleaned), lambda w: w != "")
    else:
        raise ValueError(f"mode must be 'words' or 'line', not {mode!r}")
    return (df.select(F.explode(words).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def min_max_count(df: DataFrame, key: str, ts: str, names: Sequence[str] = ("min_time", "max_time", "count")) -> DataFrame:
    """Earliest time, latest time and number of rows per key."""
    lo, hi, n = names
    return df.groupBy(key).agg(F.min(ts).alias(lo), F.max(ts).alias(hi), F.count(F.lit(1)).alias(n))


def _hour_lengths(df: DataFrame, ts: str, text: str) -> DataFrame:
    return (df.where(F.col(text).isNotNull())
              .select(F.hour(ts).alias("hour"), code_points(F.col(text)).alias("length")))


def count_avg_by_hour(df: DataFrame, ts: str, text: str) -> DataFrame:
    """Rows and mean text length (code points) per hour of day 0-23, over all
    dates; rows with null text are not counted. Output: hour, comments,
    avg_length."""
    return (_hour_lengths(df, ts, text).groupBy("hour")
              .agg(F.count(F.lit(1)).alias("comments"), F.avg("length").alias("avg_length")))


def median_stddev_by_hour(df: DataFrame, ts: str, text: str) -> DataFrame:
    """Exact median and sample standard deviation (0.0 for one row) of text
    length per hour of day. Output: hour, median_length, stddev_length.

    Spark's exact ``median`` keeps a value-to-count map per group, so memory
    grows with the distinct lengths of an hour, not with its rows. The
    deviation comes from exact integer sums (see ``exact_sample_stddev``), so
    it is the same whatever the partitioning and equal to the histogram
    variant's.
    """
    big = "decimal(38,0)"
    length = F.col("length").cast(big)
    sums = _hour_lengths(df, ts, text).groupBy("hour").agg(
        F.median("length").cast("double").alias("median_length"),
        F.count(F.lit(1)).cast(big).alias("_n"), F.sum(length).alias("_s1"), F.sum(length * length).alias("_s2"))
    return sums.select("hour", "median_length",
                       exact_sample_stddev(F.col("_n"), F.col("_s1"), F.col("_s2")).alias("stddev_length"))


def exact_sample_stddev(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from a count, a sum and a sum of squares of
    integers held as exact decimals: sqrt((n s2 - s1^2) / (n (n - 1))), and
    0.0 for a single value."""
    spread = (n * s2 - s1 * s1).cast("double")
    pairs = (n * (n - 1)).cast("double")
    return F.when(n > 1, F.sqrt(spread / pairs)).otherwise(F.lit(0.0))


def median_stddev_histogram(df: DataFrame, key: str, value: str,
                            names: Sequence[str] = ("median", "stddev")) -> DataFrame:
    """Exact median and sample standard deviation per key of an integer
    column, computed from value counts rather than from the values.

    Step one counts (key, value) pairs, a combinable aggregate that handles a
    key with any number of rows. Step two works on the much smaller
    histogram: the weighted median (an even total averages the two middle
    values) and the sample deviation from integer sums,
    sqrt((N * sum(n v^2) - (sum(n v))^2) / (N (N - 1))), or 0.0 when N = 1.
    The sums are exact decimals, so the result does not depend on the order
    in which partitions are added up.
    """
    med_name, sd_name = names
    big = "decimal(38,0)"
    hist = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_cnt"))
    v = F.col(value).cast(big)
    n = F.col("_cnt").cast(big)
    totals = hist.groupBy(key).agg(
        F.sum(n).alias("_total"),
        F.sum(n * v).alias("_s1"),
        F.sum(n * v * v).alias("_s2"),
        F.percentile(F.col(value), F.lit(0.5), F.col("_cnt")).alias(med_name),
    )
    sd = exact_sample_stddev(F.col("_total"), F.col("_s1"), F.col("_s2"))
    return totals.select(key, F.col(med_name).cast("double").alias(med_name), sd.alias(sd_name))


def hourly_length_histogram_stats(df: DataFrame, ts: str, text: str) -> DataFrame:
    """``median_stddev_by_hour`` computed through a length histogram, so it
    stays exact for hours with more rows than one task can hold."""
    return median_stddev_histogram(_hour_lengths(df, ts, text), "hour", "length",
                                   ("median_length", "stddev_length"))


def inverted_index(df: DataFrame, term: str, id_col: str, distinct: bool = False, sep: str = ",") -> DataFrame:
    """For each term, its ids in ascending numeric order joined by ``sep``.

    Repeats are kept unless ``distinct``. Ids are first counted per
    (term, id), so a hot term ships one row per distinct id through the
    shuffle instead of one per occurrence; the count is expanded again when
    the list is built. Output: term, ids.
    """
    pairs = df.groupBy(term, id_col).agg(F.count(F.lit(1)).alias("_n"))
    rep = F.lit(1) if distinct else F.col("_n")
    agg = pairs.groupBy(term).agg(F.sort_array(F.collect_list(F.struct(id_col, rep.alias("_n")))).alias("_ids"))
    expanded = F.flatten(F.transform(F.col("_ids"), lambda s: F.array_repeat(s[id_col].cast("string"), s["_n"].cast("int"))))
    return agg.select(term, F.array_join(expanded, sep).alias("ids"))


def inverted_index_pairs(df: DataFrame, term: str, id_col: str) -> DataFrame:
    """The exploded form of the index, one (term, id, occurrences) row per
    pair, for terms too hot to hold their id list in one row."""
    return df.groupBy(term, id_col).agg(F.count(F.lit(1)).alias("occurrences"))


def count_by_category(df: DataFrame, col: str, known: Sequence[str], out: str = "category",
                      count_name: str = "count") -> DataFrame:
    """Counts per known value (exact match, case and spaces included); blank
    or null values count as ``Null or Empty``, everything else as ``Unknown``.
    Categories without rows give no row."""
    return df.groupBy(category(F.col(col), known).alias(out)).agg(F.count(F.lit(1)).alias(count_name))


def category(c: Column, known: Sequence[str]) -> Column:
    """A known value, ``Null or Empty`` or ``Unknown``."""
    return F.when(is_blank(c), F.lit(NULL_OR_EMPTY)).when(c.isin(list(known)), c).otherwise(F.lit(UNKNOWN))


def count_per_key(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def mean_rows_per_key(df: DataFrame, key: str,
                      names: Sequence[str] = ("total", "keys", "mean")) -> DataFrame:
    """One row: rows with a non-null key, distinct keys, and rows per key
    (null when there are no keys). Keys without rows do not count.

    Counts per key first, then totals the small per-key table, so the
    distinct count needs no second pass over the rows.
    """
    total, keys, mean = names
    per_key = count_per_key(df, key, "_n")
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(total),
        F.count(F.lit(1)).alias(keys),
    ).withColumn(mean, F.try_divide(F.col(total).cast("double"), F.col(keys).cast("double")))


def global_average(df: DataFrame, col: str, out: str = "average") -> DataFrame:
    """The mean of a column over the whole input; no row when every value is
    null or the input is empty."""
    return df.agg(F.avg(col).alias(out)).where(F.col(out).isNotNull())


def parallel_averages(frames: dict[str, DataFrame], col: str, tag: str = "source",
                      out: str = "average") -> DataFrame:
    """Independent means of several inputs in one job: the inputs are tagged,
    unioned and averaged per tag. Inputs with no non-null value give no row."""
    tagged = [f.select(F.lit(name).alias(tag), F.col(col).cast("double").alias(col)) for name, f in frames.items()]
    union = tagged[0]
    for f in tagged[1:]:
        union = union.unionByName(f)
    return union.where(F.col(col).isNotNull()).groupBy(tag).agg(F.avg(col).alias(out))


def lag_profile(df: DataFrame, day_of: Column, lag_seconds: Column, late_after: int = 86400) -> DataFrame:
    """Per day: rows, rows later than ``late_after`` seconds, largest lag."""
    return (df.select(day_of.alias("day"), lag_seconds.alias("lag"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(F.col("lag") > late_after).alias("late"),
                                  F.max("lag").alias("max_lag")))


def session_counts(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Per key: rows, and sessions, a new session starting when a row comes
    more than ``gap_seconds`` after the key's previous row (equal times
    belong to one session). Rows with a null key or time are ignored.

    A per-key window would put a very active key's whole history in one
    task. Instead rows are grouped by (key, time bucket of one gap): the
    previous row within a gap is either in the same bucket (found by a
    window over that bucket) or the latest row of the bucket before (found
    by a join with per-bucket maxima). Each window then holds one key's
    rows of one gap-length period. Output: key, accesses, sessions.
    """
    from pyspark.sql import Window

    gap_us = int(gap_seconds) * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    ev = (rows.select(F.col(key).alias("_k"), F.timestamp_diff("MICROSECOND", epoch, F.col(ts)).alias("_t"))
              .withColumn("_b", F.floor(F.col("_t") / F.lit(gap_us))))
    last_in_bucket = (ev.groupBy("_k", "_b").agg(F.max("_t").alias("_prev_max"))
                        .select(F.col("_k").alias("_pk"), (F.col("_b") + 1).alias("_pb"), "_prev_max"))
    w = Window.partitionBy("_k", "_b").orderBy("_t")
    with_lag = ev.withColumn("_lag", F.lag("_t").over(w))
    on = (F.col("_k") == F.col("_pk")) & (F.col("_b") == F.col("_pb"))
    joined = with_lag.join(last_in_bucket, on, "left")
    prev = F.coalesce(F.col("_lag"), F.col("_prev_max"))
    starts = prev.isNull() | ((F.col("_t") - prev) > F.lit(gap_us))
    return (joined.groupBy(F.col("_k").alias(key))
                  .agg(F.count(F.lit(1)).alias("accesses"), F.count_if(starts).alias("sessions")))
