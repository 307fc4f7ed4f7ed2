"""Query results do not depend on the number of shuffle partitions or on
adaptive execution."""

from __future__ import annotations

from collections import Counter

import pytest

from sparkforum.plans import access, comments, feed, joined, links, members, posts

QUERIES = [
    comments.comments_bernoulli_sample,
    comments.comment_hourly_length_histogram_stats,
    feed.feed_file_quality_summary,
    joined.reputable_member_comments_full,
    joined.reputable_member_comments_anti,
    joined.comment_author_latest_reputation_left,
    links.link_inverted_index,
    members.member_activity_summary,
    posts.question_title_shared_word_pairs,
    posts.thread_root_resolution,
    posts.posts_with_comments_nested,
    access.member_session_counts,
]


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_for_any_partitioning(spark, small_dir, query):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    results = []
    try:
        for parts, adaptive in (("8", "true"), ("3", "false"), ("17", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            results.append(_rows(query(spark, small_dir)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1] == results[2]


def test_positions_cover_every_row_for_any_partitioning(spark, small_dir, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            out = access.access_total_order_sort_job(spark, f"{small_dir}/access_log.parquet", str(tmp_path / parts))
            positions = sorted(r["position"] for r in out.select("position").collect())
            assert positions == list(range(1, len(positions) + 1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
