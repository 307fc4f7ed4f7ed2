"""Operators on small rows built here, covering the odd cases: blanks,
tabs, repeats, ties, even and single-row groups, missing children."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkforum.functions.text import text_lines
from sparkforum.operators import bloom, filters, joins, nesting, sets, summaries


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_modes(spark):
    # Made-up texts for the test, with accents, digits, tabs and blanks.
    df = spark.createDataFrame([("Ren ren  x1!\tré",), (None,), ("  ",), ("Ren",)], "text string")
    assert dict(rows(summaries.word_count(df, "text"))) == {"Ren": 2, "ren": 1, "x": 1, "r": 1}
    assert dict(rows(summaries.word_count(df, "text", mode="line"))) == {"Renrenxr": 1, "Ren": 1}
    with pytest.raises(ValueError):
        summaries.word_count(df, "text", mode="other")


def test_text_lines_keep_empty_and_drop_one_carriage_return(spark):
    df = spark.createDataFrame([("a\r\nb\r\r\n\n",)], "text string")
    got = df.select(F.explode(text_lines(F.col("text")))).collect()
    assert [r[0] for r in got] == ["a", "b\r", "", ""]


def test_grep_full_match_rejects_trailing_characters(spark):
    df = spark.createDataFrame([("abc",), ("abc ",), ("abc\n",), ("ab1",), ("",), ("Été",)], "line string")
    assert rows(filters.grep_full_match(df, "line")) == [("abc",)]


def test_keyed_sample_is_repeatable_and_keeps_copies_together(spark):
    df = spark.range(0, 4000).select((F.col("id") % 2000).alias("k"))
    a = rows(filters.sample_bernoulli(df, 0.5, seed=42, key="k"))
    b = rows(filters.sample_bernoulli(df.repartition(7), 0.5, seed=42, key="k"))
    assert a == b
    counts = Counter(k for (k,) in a)
    assert set(counts.values()) == {2}
    assert abs(len(counts) - 1000) < 3 * math.sqrt(2000)


def test_count_by_category_blanks(spark):
    df = spark.createDataFrame([("BeiJing",), ("beijing",), (" BeiJing",), ("",), (" ",), ("\t",), (None,),
                                ("Paris",)], "city string")
    got = dict(rows(summaries.count_by_category(df, "city", ["BeiJing", "ShangHai"])))
    assert got == {"BeiJing": 1, "Unknown": 3, "Null or Empty": 4}


def test_medians_direct_and_from_histogram(spark):
    base = dt.datetime(2020, 1, 1)
    texts = {17: ["a" * 9] * 3, 18: ["a" * 7, "a" * 7, "a" * 10], 19: ["a" * 4, "a" * 6], 20: ["abc"]}
    data = [(base.replace(hour=h), t) for h, ts in texts.items() for t in ts]
    df = spark.createDataFrame(data, "ts timestamp_ntz, text string")
    want = {17: (9.0, 0.0), 18: (7.0, math.sqrt(3.0)), 19: (5.0, math.sqrt(2.0)), 20: (3.0, 0.0)}
    for out in (summaries.median_stddev_by_hour(df, "ts", "text"),
                summaries.hourly_length_histogram_stats(df, "ts", "text")):
        got = {r["hour"]: (r["median_length"], round(r["stddev_length"], 9)) for r in out.collect()}
        assert got == {h: (m, round(s, 9)) for h, (m, s) in want.items()}
    avg = {r["hour"]: (r["comments"], r["avg_length"]) for r in summaries.count_avg_by_hour(df, "ts", "text").collect()}
    assert avg == {17: (3, 9.0), 18: (3, 8.0), 19: (2, 5.0), 20: (1, 3.0)}


def test_code_point_lengths(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1), "😺"), (dt.datetime(2020, 1, 1), "ré"),
                                (dt.datetime(2020, 1, 1), "ré")], "ts timestamp_ntz, text string")
    out = summaries.count_avg_by_hour(df, "ts", "text").collect()[0]
    assert out["avg_length"] == pytest.approx((1 + 2 + 3) / 3)


def test_inverted_index_keeps_repeats_in_numeric_order(spark):
    df = spark.createDataFrame([("u", 10), ("u", 9), ("u", 10), ("v", 2)], "url string, pid bigint")
    assert dict(rows(summaries.inverted_index(df, "url", "pid"))) == {"u": "9,10,10", "v": "2"}
    assert dict(rows(summaries.inverted_index(df, "url", "pid", distinct=True))) == {"u": "9,10", "v": "2"}


def test_mean_rows_per_key_on_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert rows(summaries.mean_rows_per_key(df, "k")) == [(0, 0, None)]
    assert summaries.global_average(spark.createDataFrame([(None,)], "v double"), "v").count() == 0


def test_nesting_orders_children_and_gives_empty_arrays(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b")], "pid bigint, title string")
    kids = spark.createDataFrame([(1, 30, "x"), (1, 10, "y"), (1, 10, "y"), (3, 5, "orphan"), (None, 1, "n")],
                                 "pid bigint, cid bigint, body string")
    got = {r["pid"]: [tuple(c) for c in r["kids"]] for r in
           nesting.nest_children(parents, kids, "pid", "pid", ["cid", "body"], ["cid"], "kids").collect()}
    assert got == {1: [(10, "y"), (10, "y"), (30, "x")], 2: []}


def test_nest_self_one_level(spark):
    posts = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, None)], "id bigint, parent bigint")
    got = {r["id"]: [c["id"] for c in r["answers"]] for r in
           nesting.nest_self(posts, "id", "parent", ["id"], ["id"], "answers").collect()}
    assert got == {1: [2], 5: []}


def test_union_tagged_matches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 2)], "other string, id int")
    got = sets.union_tagged({"A": a, "B": b}).collect()
    assert sorted(tuple(r) for r in got) == [("A", 1, "x", None), ("B", 2, None, "y")]


def test_bloom_has_no_false_negatives_and_join_equals_plain(spark):
    members = spark.range(0, 5000).select((F.col("id") * 7).alias("k"))
    f = bloom.bloom_build(members, "k", fpp=0.05)
    assert (f.num_bits, f.num_hashes) == bloom.bloom_size(5000, 0.05)
    probes = spark.range(0, 35000).select(F.col("id").alias("k"))
    hits = {r[0] for r in bloom.bloom_probe(probes, "k", f).collect()}
    assert set(range(0, 35000, 7)) <= hits
    false_pos = len(hits) - 5000
    assert false_pos <= 0.06 * 30000
    plan = bloom.bloom_probe(probes, "k", f)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 1
    left = members.select(F.col("k").alias("lk"))
    right = spark.range(0, 20000).select(F.col("id").alias("rk"), (F.col("id") % 3).alias("v"))
    assert rows(joins.join_bloom_prefiltered(left, right, "lk", "rk")) == rows(joins.join_inner(left, right, "lk", "rk"))
    with pytest.raises(ValueError):
        joins.join_bloom_prefiltered(left, right, "lk", "rk", how="full")


def test_lookup_keeps_last_row_per_key_and_misses(spark):
    big = spark.createDataFrame([(1,), (2,), (3,), (None,)], "u bigint")
    small = spark.createDataFrame([(1, 5, 100), (1, 6, 50), (2, 1, 7)], "u bigint, seq int, rep int")
    inner = rows(joins.join_broadcast_inner(big, small, "u", ["seq"]))
    assert inner == [(1, 6, 50), (2, 1, 7)]
    left = rows(joins.join_broadcast_left(big, small, "u", ["seq"]).fillna(-1))
    assert left == [(-1, -1, -1), (1, 6, 50), (2, 1, 7), (3, -1, -1)]
    joined = joins.join_broadcast_left(big, small, "u", ["seq"])
    joined.collect()
    final = joined._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final


def test_shared_word_pairs_equal_brute_force(spark):
    # Made-up titles, including repeats, equal titles and repeated words.
    titles = ["a b c d", "a b c e", "a b c d", "x y z", "a a b b c", "c b a", "d e f g", "a b", "x y z w"]
    df = spark.createDataFrame(list(enumerate(titles)), "id int, t string")
    got = {(r["left_id"], r["right_id"]): tuple(r["shared_words"]) for r in
           joins.shared_word_pairs(df, "id", "t", 3).collect()}
    want = {}
    for i, a in enumerate(titles):
        for j, b in enumerate(titles):
            shared = set(a.split()) & set(b.split())
            if i != j and a != b and len(shared) >= 3:
                want[(i, j)] = tuple(sorted(shared))
    assert got == want
    plan = joins.shared_word_pairs(df, "id", "t")._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def _joined_rows(plan):
    """Rows that the joins of a finished query made."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _joined_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _joined_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if kind.endswith("JoinExec") else 0
    return own + sum(_joined_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_copies_of_a_text_are_not_compared_with_each_other(spark):
    texts = ["how to sort rows"] * 400 + ["how to sort columns"]
    pairs = joins.shared_word_pairs(spark.createDataFrame(list(enumerate(texts)), "id int, t string"), "id", "t")
    assert len(pairs.collect()) == 800
    assert _joined_rows(pairs._jdf.queryExecution().executedPlan()) < 10 * len(texts)


@pytest.mark.parametrize("least", [1, 2, 3, 4])
def test_texts_with_common_words_equal_brute_force(spark, least):
    # Made-up texts of few different words, so that many meet under one, two and three of them.
    texts = [" ".join(f"w{(i * i + i * j * 7 + j * j * 3) % 23}" for j in range(2 + i % 6)) for i in range(150)]
    got = [(r.left_id, r.right_id, *r.shared_words) for r in
           joins.shared_word_pairs(spark.createDataFrame(list(enumerate(texts)), "id int, t string"), "id", "t", least).collect()]
    words = [set(t.split()) for t in texts]
    want = [(i, j, *sorted(a & b)) for i, a in enumerate(words) for j, b in enumerate(words)
            if texts[i] != texts[j] and len(a & b) >= least]
    assert sorted(got) == sorted(want) and len(want) > 100


def test_cross_join(spark):
    a = spark.range(3)
    assert joins.join_cross(a, spark.range(4).withColumnRenamed("id", "j")).count() == 12


def test_anonymize_cuts_dates_and_drops_ids(spark):
    df = spark.createDataFrame([(1, dt.datetime(2019, 5, 6, 7, 8), "ua")], "id int, ts timestamp_ntz, ua string")
    out = filters.anonymize(df, drop=["id"], to_date={"ts": "day"}).collect()
    assert [tuple(r) for r in out] == [("ua", dt.date(2019, 5, 6))]


def test_bin_by_tag_is_exact_but_case_blind(spark):
    df = spark.createDataFrame([(t,) for t in ["Hive", " pig", "hive\t", "hadoop,hive", "HBASE", None, "", "spark"]],
                               "tags string")
    assert rows(filters.bin_by_tag(df, "tags")) == [("HBASE", "hbase-tag"), ("Hive", "hive-tag")]


def test_plain_and_histogram_hourly_stats_are_identical(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/comments.parquet")
    a = sorted(map(tuple, summaries.median_stddev_by_hour(df, "created_at", "text").collect()))
    b = sorted(map(tuple, summaries.hourly_length_histogram_stats(df, "created_at", "text").collect()))
    assert a == b


def test_session_boundaries(spark):
    base = dt.datetime(2015, 1, 1, 0, 10)
    # Made-up visits: gaps of exactly 30 minutes stay in one session, a gap of
    # 30 minutes and 1 ms starts a new one, equal times are one session, and
    # a bucket edge (00:30) falls inside a session.
    visits = [(1, base), (1, base + dt.timedelta(minutes=30)), (1, base + dt.timedelta(minutes=30)),
              (1, base + dt.timedelta(minutes=60, milliseconds=1)), (2, base), (2, None), (None, base),
              (3, base + dt.timedelta(minutes=25)), (3, base + dt.timedelta(minutes=35)),
              (3, base + dt.timedelta(hours=5))]
    df = spark.createDataFrame(visits, "u bigint, ts timestamp_ntz")
    got = {r["u"]: (r["accesses"], r["sessions"]) for r in summaries.session_counts(df, "u", "ts", 1800).collect()}
    assert got == {1: (4, 2), 2: (1, 1), 3: (3, 2)}
