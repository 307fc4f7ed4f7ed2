"""Member, post and link queries against their SQL statements, and reply
threads against a direct walk of the parent pointers."""

from __future__ import annotations

import pytest

from sparkforum.plans import links, members, posts
from tests.conftest import assert_same_rows, duck

CASES = [
    (members.member_city_counts, members.MEMBER_CITY_COUNTS_SQL),
    (members.parallel_reputation_averages, members.PARALLEL_REPUTATION_AVERAGES_SQL),
    (members.dormant_members, members.DORMANT_MEMBERS_SQL),
    (members.member_activity_summary, members.MEMBER_ACTIVITY_SUMMARY_SQL),
    (members.forum_activity_union_tagged, members.FORUM_ACTIVITY_UNION_TAGGED_SQL),
    (links.link_inverted_index, links.LINK_INVERTED_INDEX_SQL),
    (links.link_host_counts, links.LINK_HOST_COUNTS_SQL),
    (links.link_inverted_index_pairs, links.LINK_INVERTED_INDEX_PAIRS_SQL),
    (posts.post_tag_bins, posts.POST_TAG_BINS_SQL),
    (posts.posts_per_member_vs_average, posts.POSTS_PER_MEMBER_VS_AVERAGE_SQL),
    (posts.post_counts_by_reputation_binned, posts.POST_COUNTS_BY_REPUTATION_BINNED_SQL),
    (posts.title_word_inverted_index, posts.TITLE_WORD_INVERTED_INDEX_SQL),
    (posts.tag_usage_by_year, posts.TAG_USAGE_BY_YEAR_SQL),
    (posts.question_title_shared_word_pairs, posts.QUESTION_TITLE_SHARED_WORD_PAIRS_SQL),
    (posts.thread_activity_summary, posts.THREAD_ACTIVITY_SUMMARY_SQL),
    (posts.thread_root_resolution, posts.THREAD_ROOTS_SQL),
    (posts.question_response_times, posts.QUESTION_RESPONSE_TIMES_SQL),
    (posts.posts_with_comments_nested, posts.POSTS_WITH_COMMENTS_SQL),
    (posts.questions_with_answers_nested, posts.QUESTIONS_WITH_ANSWERS_SQL),
    (posts.thread_descendant_counts, posts.THREAD_DESCENDANTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def walk_roots(rows):
    """Follow parent pointers one step at a time; None for broken chains."""
    parent = dict(rows)
    out = {}
    for start in parent:
        seen, node, depth = set(), start, 0
        while True:
            if node in seen:
                out[start] = (None, None)
                break
            seen.add(node)
            p = parent[node]
            if p is None:
                out[start] = (node, depth)
                break
            if p not in parent:
                out[start] = (None, None)
                break
            node, depth = p, depth + 1
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_thread_roots_match_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck(data_dir, "SELECT post_id, parent_id FROM posts")
    want = walk_roots(rows)
    got = {r["post_id"]: (r["root_post_id"], r["depth"]) for r in posts.thread_root_resolution(spark, data_dir).collect()}
    assert got == want
    counts = {r["post_id"]: (r["descendants"], r["max_depth"])
              for r in posts.thread_descendant_counts(spark, data_dir).collect()}
    questions = [p for p, par in rows if par is None]
    assert sorted(counts) == sorted(questions)
    for qid in questions:
        below = [d for node, (root, d) in want.items() if root == qid and node != qid]
        assert counts[qid] == (len(below), max(below, default=0))


def test_thread_cycles_and_missing_parents(spark):
    # Made-up chains: 1 <- 2 <- 3 is fine, 4 <-> 5 is a cycle, 6 -> 7 (missing) -> ?,
    # 8 points to itself, 9 hangs off the cycle.
    rows = [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 7), (8, 8), (9, 4), (10, 3)]
    df = spark.createDataFrame(rows, "post_id BIGINT, parent_id BIGINT")
    from sparkforum.operators.threads import resolve_roots
    got = {r["post_id"]: (r["root_id"], r["depth"]) for r in resolve_roots(df, "post_id", "parent_id").collect()}
    assert got == walk_roots(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_top_reputations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, top = duck(data_dir, members.TOP_TEN_REPUTATIONS_CHECK_SQL)
    got = members.top_ten_reputations(spark, data_dir).collect()
    assert [r["reputation"] for r in got] == sorted(v for (v,) in top)
    _, mem = duck(data_dir, "SELECT user_id, user_name, reputation FROM members")
    real = set(mem)
    assert all(tuple(r) in real for r in got)
    ten = members.top_ten_members_by_reputation(spark, data_dir).collect()
    _, best = duck(data_dir, "SELECT reputation FROM members WHERE reputation IS NOT NULL ORDER BY 1 DESC LIMIT 10")
    assert sorted(r["reputation"] for r in ten) == sorted(v for (v,) in best)
    assert len({r["user_id"] for r in ten}) == len(ten)
    assert all(tuple(r) in real for r in ten)
