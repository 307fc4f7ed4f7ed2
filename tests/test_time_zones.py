"""Queries over wall-clock times give the same rows whatever the session
time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from sparkforum.plans import access, comments, feed, posts, stores

QUERIES = [
    feed.comment_feed_ingest_validated,
    feed.feed_user_min_max_count,
    comments.comment_hourly_count_avg_length,
    comments.comment_arrival_lag_profile,
    comments.approx_distinct_commenters_per_day,
    access.monthly_active_members,
    access.member_session_counts,
    access.access_log_by_year,
    posts.tag_usage_by_year,
    posts.question_response_times,
    stores.reputation_by_access_month_store,
    stores.generated_random_comments,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_every_zone(spark, small_dir, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(Counter(tuple(r) for r in query(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
