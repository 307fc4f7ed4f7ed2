"""Join queries against their SQL statements, the join-kind laws, and the
shuffle-free plan of the bucketed join."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkforum.operators.joins import join_by_type, normalize_join_type
from sparkforum.plans import joined as q
from tests.conftest import assert_same_rows

CASES = [
    (q.reputable_member_comments_inner, q.REPUTABLE_INNER_SQL),
    (q.reputable_member_comments_left, q.REPUTABLE_LEFT_SQL),
    (q.reputable_member_comments_right, q.REPUTABLE_RIGHT_SQL),
    (q.reputable_member_comments_full, q.REPUTABLE_FULL_SQL),
    (q.reputable_member_comments_anti, q.REPUTABLE_ANTI_SQL),
    (q.reputable_member_comments_bloom_inner, q.REPUTABLE_INNER_SQL),
    (q.comment_author_latest_reputation_inner, q.LATEST_REPUTATION_INNER_SQL),
    (q.comment_author_latest_reputation_left, q.LATEST_REPUTATION_LEFT_SQL),
    (q.members_comments_bucketed_full_join, q.MEMBERS_COMMENTS_FULL_SQL),
    (q.watch_term_pairs_cross, q.WATCH_TERM_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_join_kinds_on_small_rows(spark):
    # Made-up rows for the test: users 1-7 with reputation 1000 * id; comments
    # by users 1-4 and 8-10, plus a null author and a second comment by user 2.
    users = spark.createDataFrame([(i, f"u{i}", 1000 * i) for i in range(1, 8)], "uid BIGINT, name STRING, rep INT")
    comments = spark.createDataFrame(
        [(100 + i, u, f"c{i}") for i, u in enumerate([1, 2, 3, 4, 8, 9, 10, None, 2])],
        "cid BIGINT, cuid BIGINT, txt STRING")
    counts = {h: join_by_type(users, comments, "uid", "cuid", h).count() for h in ("inner", "left", "right", "full", "anti")}
    assert counts == {"inner": 5, "left": 8, "right": 9, "full": 12, "anti": 7}
    rich = users.where("rep > 2000")
    counts = {h: join_by_type(rich, comments, "uid", "cuid", h).count() for h in ("INNER", "Left", "right", "FULL", "anti")}
    assert counts == {"INNER": 2, "Left": 5, "right": 9, "FULL": 12, "anti": 10}


def test_unknown_join_type_is_an_error():
    with pytest.raises(ValueError):
        normalize_join_type("sideways")


def test_bucketed_join_has_no_exchange(spark, small_dir):
    df = q.members_comments_bucketed_full_join(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_bucketed_join_splits_busy_users(spark, tmp_path):
    # Made-up rows for the test: user 1 and null write most comments, user 3 none, user 9 is no member.
    members, comments, out = (str(tmp_path / p) for p in ("m", "c", "out"))
    authors = [1] * 400 + [None] * 400 + [2, 9]
    spark.createDataFrame([(i, f"u{i}") for i in (1, 2, 3)], "user_id long, user_name string").write.parquet(members)
    spark.createDataFrame([(i, a, "x") for i, a in enumerate(authors)], "comment_id long, user_id long, text string") \
         .write.parquet(comments)
    rows = q.members_comments_bucketed_full_job(spark, members, comments, out, bucket_rows=50).collect()
    want = [(a if a in (1, 2) else None, f"u{a}" if a in (1, 2) else None, i, a, "x") for i, a in enumerate(authors)]
    assert Counter(map(tuple, rows)) == Counter([*want, (3, "u3", None, None, None)])
    stored = spark.read.parquet(f"{out}/comments").where("user_id = 1").groupBy("piece").count().collect()
    assert len(stored) == 8 and max(r["count"] for r in stored) < 100
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_outer_joins_never_plan_a_full_outer_shuffle_join(spark):
    # One key holds a third of the right side.
    left = spark.range(0, 300).select(F.col("id").alias("k"), F.lit("x").alias("l"))
    right = spark.range(0, 900).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("rk"),
                                       F.col("id").alias("r"))
    for how in ("left", "full", "anti"):
        plan = join_by_type(left, right, "k", "rk", how)._jdf.queryExecution().executedPlan().toString()
        assert "FullOuter" not in plan
    full = join_by_type(left, right, "k", "rk", "full")
    inner = join_by_type(left, right, "k", "rk", "inner")
    anti = join_by_type(left, right, "k", "rk", "anti")
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, inner.unionByName(anti).collect()))
    assert full.where("rk = 7").count() == 301


def test_many_to_many_and_null_keys(spark):
    # Made-up rows for the test: key 1 repeats on both sides, nulls on both.
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "lk bigint, lv string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "w")], "rk bigint, rv string")
    counts = {h: join_by_type(left, right, "lk", "rk", h).count() for h in ("inner", "left", "right", "full", "anti")}
    assert counts == {"inner": 4, "left": 6, "right": 6, "full": 8, "anti": 4}
