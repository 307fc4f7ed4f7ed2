"""Comment queries against their SQL statements on two data folders."""

from __future__ import annotations

import pytest

from sparkforum.plans import comments as q
from tests.conftest import assert_same_rows

CASES = [
    (q.comments_per_member, q.COMMENTS_PER_MEMBER_SQL),
    (q.mean_comments_per_commenter, q.MEAN_COMMENTS_PER_COMMENTER_SQL),
    (q.distinct_commenters, q.DISTINCT_COMMENTERS_SQL),
    (q.comment_hourly_count_avg_length, q.HOURLY_COUNT_AVG_LENGTH_SQL),
    (q.comment_hourly_median_stddev_length, q.HOURLY_MEDIAN_STDDEV_LENGTH_SQL),
    (q.comment_hourly_length_histogram_stats, q.HOURLY_MEDIAN_STDDEV_LENGTH_SQL),
    (q.comment_word_count, q.COMMENT_WORD_COUNT_SQL),
    (q.distinct_comment_lines, q.DISTINCT_COMMENT_LINES_SQL),
    (q.comment_lines_full_match, q.LETTERS_ONLY_COMMENT_LINES_SQL),
    (q.comments_deduplicated, q.COMMENTS_DEDUPLICATED_SQL),
    (q.comment_arrival_lag_profile, q.ARRIVAL_LAG_PROFILE_SQL),
    (q.watch_term_comment_hits, q.WATCH_TERM_COMMENT_HITS_SQL),
    (q.comment_hourly_length_histogram, q.HOURLY_LENGTH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
