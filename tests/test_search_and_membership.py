"""The search index, repeated questions, threads in order, members over time and
what is checked before data is shared."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from sparkforum.plans import membership, posts, search
from sparkforum.plans.search import duplicate_questions
from sparkforum.sources.tables import read_table
from sparkforum.streaming import alerts
from tests.conftest import assert_same_rows


def _groups(titles, share):
    """Every pair of titles compared, then links followed one by one."""
    sets = {i: {w.lower() for w in re.split(r"\s+", t) if w} for i, t in titles.items() if t}
    parent = {i: i for i, s in sets.items() if s}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(parent), 2):
        if len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
            a, b = sorted((top(a), top(b)))
            parent[b] = a
    sizes = Counter(map(top, parent))
    return sorted((i, top(i), sizes[top(i)]) for i in parent if sizes[top(i)] > 1)


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_repeated_questions_equal_all_pairs(spark, small_dir, share):
    asked = read_table(spark, small_dir, "posts").where("parent_id is null").select("post_id", "title")
    # Made-up titles: a chain, the same words in another order, none, and one that all share.
    extra = [(-i, " ".join(f"w{j}" for j in range(i, i + 4))) for i in range(1, 9)] + [(-20, "B a A"), (-21, "a b"), (-22, " "), (-23, None), (-24, "solo")]
    asked = asked.union(spark.createDataFrame(extra, "post_id long, title string"))
    want = _groups({r.post_id: r.title for r in asked.collect()}, share)
    assert sorted(map(tuple, duplicate_questions(asked, share).collect())) == want and len(want) >= 2


@pytest.mark.parametrize("share", [0.3, 0.5, 0.8])
def test_questions_of_common_words_equal_all_pairs(spark, share):
    # Made-up titles of few different words, so that many that aren't alike meet.
    titles = {i: " ".join(f"w{(i * i + i * j * 7 + j * j * 3) % 61}" for j in range(1 + i % 7)) for i in range(400)}
    asked = spark.createDataFrame(list(titles.items()), "post_id long, title string")
    assert sorted(map(tuple, duplicate_questions(asked, share).collect())) == _groups(titles, share)


def test_reputation_periods_join_up_in_any_order(spark, small_dir):
    snapshots = read_table(spark, small_dir, "profile_snapshots")
    periods = {}
    for r in membership.reputation_periods(snapshots.orderBy(F.rand(1))).orderBy("user_id", "valid_from").collect():
        periods.setdefault(r.user_id, []).append(r)
    assert len(periods) == snapshots.where("reputation is not null").select("user_id").distinct().count()
    for mine in periods.values():
        assert mine[-1].valid_to is None
        assert all(a.valid_to == b.valid_from and a.reputation != b.reputation for a, b in zip(mine, mine[1:]))


def test_alerts_are_not_repeated_after_restarts(spark, small_dir, tmp_path):
    comments, terms, members = (read_table(spark, small_dir, t) for t in ("comments", "watch_terms", "members"))
    inbox, result = str(tmp_path / "in"), str(tmp_path / "out")
    for part in range(3):
        comments.where(F.col("comment_id") % 3 <= part).write.mode("append").parquet(inbox)  # many are delivered again
        alerts.start_alerts(spark, inbox, comments.schema, terms, members, result, str(tmp_path / "checkpoint"), 1000).awaitTermination()
    assert_same_rows(alerts.read_alerts(spark, result), small_dir, alerts.ALERTS_SQL)
