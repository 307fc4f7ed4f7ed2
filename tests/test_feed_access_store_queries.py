"""Feed ingestion against a direct Python reading of the same lines; access
log, store, Bloom filter and generator queries against SQL and their laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pytest

from sparkforum.operators.bloom import bloom_size
from sparkforum.plans import access, feed, stores
from tests.conftest import assert_same_rows, duck

_DIGITS = re.compile(r"[0-9]+")
_ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}")
_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and _DIGITS.fullmatch(v):
        return int(v)
    return None


def _time(obj):
    ms = _integer(obj.get("createDate"))
    if ms is not None:
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    s = obj.get("creationDate")
    if isinstance(s, str):
        try:
            if _ISO.fullmatch(s):
                return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f")
            if _DAY.fullmatch(s):
                return dt.datetime.strptime(s, "%Y-%m-%d")
        except ValueError:
            return None
    return None


def read_line(line):
    """The feed rules applied to one raw line with Python's JSON reader."""
    text = line[1:] if line.startswith("﻿") else line
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    user = obj.get("userId")
    if isinstance(user, bool) or not isinstance(user, (int, str)) or (isinstance(user, str) and not user.strip()):
        user_key = None
    else:
        user_key = str(user)
    t = obj.get("text")
    return {"comment_id": _integer(obj.get("commentId")), "post_id": _integer(obj.get("postId")),
            "user_id": _integer(obj.get("userId")), "text": t if isinstance(t, str) else None,
            "created_at": _time(obj), "user_key": user_key}


def python_ingest(rows):
    firsts = {}
    for file_name, line_no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        p = read_line(line)
        if p is None or p["comment_id"] is None or p["created_at"] is None:
            continue
        if p["comment_id"] not in firsts:
            firsts[p["comment_id"]] = (p["comment_id"], p["post_id"], p["user_id"], p["text"], p["created_at"],
                                       file_name, line_no)
    return firsts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feed_ingest_matches_python_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck(data_dir, "SELECT file_name, line_no, line FROM comment_feed")
    want = python_ingest(rows)
    got = feed.comment_feed_ingest_validated(spark, data_dir).collect()
    assert {r["comment_id"]: tuple(r) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feed_author_times_match_python_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck(data_dir, "SELECT line FROM comment_feed")
    acc = {}
    for (line,) in rows:
        p = read_line(line)
        if p is None or p["user_key"] is None or p["created_at"] is None:
            continue
        lo, hi, n = acc.get(p["user_key"], (p["created_at"], p["created_at"], 0))
        acc[p["user_key"]] = (min(lo, p["created_at"]), max(hi, p["created_at"]), n + 1)
    got = {r["user_id"]: (r["min_time"], r["max_time"], r["comments"])
           for r in feed.feed_user_min_max_count(spark, data_dir).collect()}
    assert got == acc


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feed_file_quality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck(data_dir, "SELECT file_name, line_no, line FROM comment_feed")
    seen, want = set(), {}
    for file_name, line_no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        lines, valid, repeated = want.get(file_name, (0, 0, 0))
        p = read_line(line)
        ok = p is not None and p["comment_id"] is not None and p["created_at"] is not None
        rep = ok and p["comment_id"] in seen
        if ok:
            seen.add(p["comment_id"])
        want[file_name] = (lines + 1, valid + ok, repeated + rep)
    got = {r["file_name"]: (r["lines"], r["valid"], r["repeated"]) for r in
           feed.feed_file_quality_summary(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_upsert_from_feed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck(data_dir, "SELECT file_name, line_no, line FROM comment_feed")
    merged = {r[0]: r[1:5] for r in python_ingest(rows).values()}
    _, base = duck(data_dir, "SELECT DISTINCT comment_id, post_id, user_id, text, created_at FROM comments")
    want = {r[0]: tuple(r[1:]) for r in base}
    want.update(merged)
    got = feed.comments_upsert_from_feed(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {r["comment_id"]: tuple(r)[1:] for r in got} == want


def test_ingest_job_appends_once_and_quarantines(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/comment_feed.parquet")
    table, quarantine = str(tmp_path / "comments"), str(tmp_path / "quarantine")
    first = feed.ingest_feed(spark, raw, table, quarantine)
    again = feed.ingest_feed(spark, raw, table, quarantine)
    assert first.appended == spark.read.parquet(table).count() > 0
    assert again.appended == 0
    assert first.quarantined == raw.count() - first.valid
    assert spark.read.parquet(quarantine).count() == first.quarantined
    reasons = {r["reason"] for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert reasons and None not in reasons


FEED_SQL_CASES = [
    (feed.comment_feed_ingest_validated, feed.FEED_INGEST_SQL),
    (feed.feed_user_min_max_count, feed.FEED_AUTHOR_TIMES_SQL),
    (feed.feed_file_quality_summary, feed.FEED_FILE_QUALITY_SQL),
    (feed.comments_upsert_from_feed, feed.COMMENTS_UPSERT_SQL),
    (feed.feed_late_arrivals_by_file, feed.FEED_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("query,sql", FEED_SQL_CASES, ids=[c[0].__name__ for c in FEED_SQL_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feed_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


# ---- access log -------------------------------------------------------------

@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_access_queries_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(access.access_log_by_year(spark, data_dir), data_dir, access.ACCESS_LOG_BY_YEAR_SQL)
    assert_same_rows(access.anonymized_access_log(spark, data_dir), data_dir, access.ANONYMIZED_ACCESS_LOG_SQL)
    assert_same_rows(access.monthly_active_members(spark, data_dir), data_dir, access.MONTHLY_ACTIVE_MEMBERS_SQL)
    assert_same_rows(access.member_session_counts(spark, data_dir), data_dir, access.MEMBER_SESSION_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_total_order_positions(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    out = str(tmp_path / "sorted")
    got = access.access_total_order_sort_job(spark, f"{data_dir}/access_log.parquet", out).collect()
    _, rows = duck(data_dir, "SELECT access_id, user_id, accessed_at, client_ip, user_agent FROM access_log")
    assert Counter(tuple(r)[:5] for r in got) == Counter(rows)
    ordered = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, len(rows) + 1))
    times = [r["accessed_at"] for r in ordered]
    non_null = [t for t in times if t is not None]
    assert times[: len(non_null)] == sorted(non_null)
    files = sorted(f for f in os.listdir(f"{out}/sorted") if f.startswith("part-"))
    assert len(files) == 10
    ranges = []
    for f in files:
        ts = [r[0] for r in duck(data_dir, f"SELECT accessed_at FROM read_parquet('{out}/sorted/{f}')")[1]]
        vals = [t for t in ts if t is not None]
        if vals:
            assert vals == sorted(vals)
            ranges.append((vals[0], vals[-1]))
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


# ---- stores, filters, generator ---------------------------------------------

@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_key_value_store(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    store = str(tmp_path / "kv")
    out = stores.member_reputation_kv_upsert_job(spark, f"{data_dir}/profile_snapshots.parquet", store)
    assert_same_rows(out.select("hash_name", "field", "value"), data_dir, stores.MEMBER_REPUTATION_KV_SQL)
    shards = {r["field"]: r["shard"] for r in out.collect()}
    assert set(shards.values()) <= {0, 1, 2, 3}
    snaps = spark.read.parquet(f"{data_dir}/profile_snapshots.parquet")
    stores.upsert_snapshot_batch(snaps, 2, store)
    again = {tuple(r) for r in stores.kv_scan(spark, store, stores.HASH_NAME).collect()}
    assert again == {tuple(r) for r in out.collect()}
    with pytest.raises(ValueError):
        stores.kv_scan(spark, store, "  ")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_month_store_and_pruned_scan(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(stores.reputation_by_access_month_store(spark, data_dir), data_dir, stores.REPUTATION_BY_MONTH_SQL)
    pruned = stores.reputation_months_pruned_scan(spark, data_dir)
    assert_same_rows(pruned, data_dir, stores.REPUTATION_CHOSEN_MONTHS_SQL)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[month#\d+ IN \(1,7,12\)\]", plan)
    with pytest.raises(ValueError):
        stores.scan_months_pruned(spark, "/nonexistent", [])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_bloom_filter(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    header = stores.watch_terms_bloom_build(spark, data_dir).collect()
    _, (( n,),) = duck(data_dir, "SELECT count(DISTINCT term) FROM watch_terms")
    assert [tuple(r) for r in header] == [(n, *bloom_size(n, 0.1))]
    assert bloom_size(10, 0.1) == (47, 3)
    hits = {r["user_id"] for r in stores.members_watchlist_probe(spark, data_dir).collect()}
    _, exact = duck(data_dir, "SELECT user_id FROM members WHERE user_name IN (SELECT term FROM watch_terms)")
    assert {u for (u,) in exact} <= hits
    _, (( others,),) = duck(data_dir, "SELECT count(*) FROM members WHERE user_name NOT IN (SELECT term FROM watch_terms)")
    assert len(hits) - len(exact) <= 0.15 * others + 5


def test_generated_comments(spark, small_dir):
    a = stores.generated_random_comments(spark, small_dir).collect()
    b = stores.generated_random_comments(spark, small_dir).collect()
    assert len(a) == 100 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    words = {w for (w,) in duck(small_dir, "SELECT word FROM vocabulary")[1]}
    for r in a:
        assert 0 <= r["id"] < 10**9 and 0 <= r["post_id"] < 10**7
        assert 0 <= r["user_id"] < 10**6 and 0 <= r["score"] < 15000
        toks = r["text"].split(" ")
        assert 1 <= len(toks) <= 30 and set(toks) <= words
        t = dt.datetime.strptime(r["create_date"], "%Y-%m-%dT%H:%M:%S.%f")
        assert dt.datetime(2010, 1, 1) <= t <= dt.datetime(2019, 12, 31, 23, 59, 59, 999000)
    assert not math.isnan(len(a))


def test_compacted_store_reads_the_same(spark, small_dir, tmp_path):
    from sparkforum.sources.keyed import kv_compact, kv_scan
    store, compact = str(tmp_path / "kv"), str(tmp_path / "kv2")
    before = stores.member_reputation_kv_upsert_job(spark, f"{small_dir}/profile_snapshots.parquet", store)
    kv_compact(spark, store, stores.HASH_NAME, compact)
    after = kv_scan(spark, compact, stores.HASH_NAME)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before.collect()))
    assert spark.read.parquet(compact).select("batch").distinct().count() == 1
