"""Queries whose SQL statements are not covered by the per-module suites."""

from __future__ import annotations

import pytest

from sparkforum.plans import comments, stores
from tests.conftest import assert_same_rows

CASES = [
    (comments.comment_anonymize_and_distinct_users, comments.ANONYMIZED_AND_DISTINCT_USERS_SQL),
    (stores.member_reputation_kv_scan, stores.MEMBER_REPUTATION_PAIRS_SQL),
    (stores.watch_terms_bloom_build, stores.WATCH_TERMS_BLOOM_SIZE_SQL),
    (stores.member_reputation_kv_upsert, stores.MEMBER_REPUTATION_STORE_SQL),
    (comments.comments_bernoulli_sample, comments.BERNOULLI_SAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
