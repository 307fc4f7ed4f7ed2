"""Approximate and random queries against exact answers computed in SQL:
error bounds, sub-multisets and repeatability."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from sparkforum.plans import comments, links
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_commenters_per_day_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, exact = duck(data_dir, "SELECT CAST(created_at AS DATE), count(DISTINCT user_id) FROM comments "
                              "WHERE user_id IS NOT NULL GROUP BY 1")
    exact = dict(exact)
    got = {r["day"]: r["est_users"] for r in comments.approx_distinct_commenters_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_median_rank_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck(data_dir, "SELECT hour(created_at), length(text) FROM comments WHERE text IS NOT NULL")
    by_hour = {}
    for h, n in rows:
        by_hour.setdefault(h, []).append(n)
    got = {r["hour"]: r["approx_median_length"] for r in
           comments.approx_median_comment_length_per_hour(spark, data_dir).collect()}
    assert set(got) == set(by_hour)
    for h, lengths in by_hour.items():
        m, n = got[h], len(lengths)
        assert m in lengths
        assert sum(x < m for x in lengths) <= n / 2 + 0.01 * n
        assert sum(x > m for x in lengths) <= n / 2 + 0.01 * n


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_top_links_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck(data_dir, r"SELECT url, count(*) FROM post_links WHERE url IS NOT NULL "
                             r"AND regexp_matches(url, '\S') GROUP BY url")
    f = dict(rows)
    total = sum(f.values())
    top = sorted(f.values(), reverse=True)
    cut = top[9] if len(top) >= 10 else 0
    got = {r["url"]: r["est_count"] for r in links.approx_top_links(spark, data_dir).collect()}
    assert len(got) <= 20
    for u, c in f.items():
        if c >= cut + 0.001 * total:
            assert u in got
    for u, est in got.items():
        assert f[u] >= cut - 0.001 * total and abs(est - f[u]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_bernoulli_sample_keeps_copies_together(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, (( n,),) = duck(data_dir, "SELECT count(*) FROM comments")
    a = comments.comments_bernoulli_sample(spark, data_dir).collect()
    assert abs(len(a) - n / 2) <= 3 * math.sqrt(n) + 1
    b = comments.comments_bernoulli_sample(spark, data_dir).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    _, copies = duck(data_dir, "SELECT comment_id, count(*) FROM comments GROUP BY 1")
    copies = dict(copies)
    kept = Counter(r["comment_id"] for r in a)
    assert all(kept[c] == copies[c] for c in kept)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_grep_sample_is_a_sub_multiset(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, lines = duck(data_dir, comments.LETTERS_ONLY_COMMENT_LINES_SQL)
    pool = Counter(line for (line,) in lines)
    n = sum(pool.values())
    got = Counter(r["line"] for r in comments.grep_sampled_comment_lines(spark, data_dir).collect())
    assert not (got - pool)
    assert abs(sum(got.values()) - n / 2) <= 3 * math.sqrt(n) / 2 + 1
    again = Counter(r["line"] for r in comments.grep_sampled_comment_lines(spark, data_dir).collect())
    assert got == again


def test_anonymize_and_distinct_outputs(spark, small_dir):
    out = comments.comment_anonymize_and_distinct_users(spark, small_dir)
    _, src = duck(small_dir, "SELECT comment_id, post_id, text, created_at, ingested_at FROM comments")
    anon = [tuple(r)[1:6] for r in out.where("output = 'anonymize'").collect()]
    assert Counter(anon) == Counter(src)
    assert out.where("output = 'anonymize' AND user_id IS NOT NULL").count() == 0
    _, ids = duck(small_dir, "SELECT DISTINCT user_id FROM comments WHERE user_id IS NOT NULL")
    got = sorted(r["user_id"] for r in out.where("output = 'distinct'").collect())
    assert got == sorted(i for (i,) in ids)
