"""Scans, sinks and write jobs: what is written reads back the same."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from sparkforum.plans import access, comments, feed, joined, members, posts
from sparkforum.sources import files
from sparkforum.sources.keyed import scan_months_pruned, sink_by_month


def test_text_and_key_value_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("k1", "v a l"), ("k2", None), ("k3", "x")], "k string, v string")
    out = str(tmp_path / "kv")
    files.sink_text(df, out, sep=" ")
    back = files.scan_key_value_text(spark, out, " ")
    assert sorted(tuple(r) for r in back.collect()) == [("k1", "v a l"), ("k2", ""), ("k3", "x")]
    assert sorted(r[0] for r in files.scan_text_lines(spark, out).collect()) == ["k1 v a l", "k2 ", "k3 x"]


def test_delimited_scan(spark, tmp_path):
    # Made-up rows for the test; one reputation is deliberately not a number.
    p = tmp_path / "users.tsv"
    p.write_text("1\t100\n2\tabc\n3\t300\n")
    schema = StructType([StructField("id", StringType()), StructField("rep", IntegerType())])
    got = files.scan_delimited(spark, str(p), schema).collect()
    assert [tuple(r) for r in got] == [("1", 100), ("2", None), ("3", 300)]


def test_json_lines_drop_or_fail(spark, tmp_path):
    p = tmp_path / "in.jsonl"
    # Made-up lines for the test; the second is deliberately truncated, the
    # fourth is not an object, and numbers and times come in several forms.
    p.write_text('{"a": 1, "b": "x", "t": "2019-07-14T01:52:54.001"}\n{"a": 2\n'
                 '{"a": "3", "b": "z", "t": "1563069174001"}\n[1, 2]\n{"a": "x", "t": "2019-07-14"}\n')
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType()),
                         StructField("t", TimestampNTZType())])
    got = [tuple(r) for r in files.scan_json_lines(spark, str(p), schema).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "x", dt.datetime(2019, 7, 14, 1, 52, 54, 1000)),
        (3, "z", dt.datetime(2019, 7, 14, 1, 52, 54, 1000)),
        (None, None, dt.datetime(2019, 7, 14)),
    ], key=str)
    with pytest.raises(Exception):
        files.scan_json_lines(spark, str(p), schema, on_bad="fail").collect()
    with pytest.raises(ValueError):
        files.scan_json_lines(spark, str(p), schema, on_bad="maybe")


def test_nested_json_round_trip(spark, tmp_path, small_dir):
    out = str(tmp_path / "nested")
    posts.questions_with_answers_nested_job(spark, f"{small_dir}/posts.parquet", out)
    expected = posts.questions_with_answers_nested(spark, small_dir)
    back = spark.read.schema(expected.schema).json(out)
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0


def test_named_outputs_and_counts(spark, tmp_path, small_dir):
    out = str(tmp_path / "bins")
    counts = posts.post_tag_bins_job(spark, f"{small_dir}/posts.parquet", out)
    written = {r["bin"]: r["count"] for r in spark.read.parquet(out).groupBy("bin").count().collect()}
    assert {k: v for k, v in counts.items() if v} == written
    assert sorted(d for d in os.listdir(out) if d.startswith("bin=")) == sorted(f"bin={b}" for b in written)
    reps = posts.post_counts_by_reputation_binned_job(spark, f"{small_dir}/posts.parquet",
                                                      f"{small_dir}/members.parquet", str(tmp_path / "rep"))
    assert set(reps) == {"below5000", "above5000"} and sum(reps.values()) > 0


def test_staged_key_value_copy(spark):
    df = spark.createDataFrame([(1, dt.datetime(2011, 2, 3, 4, 5, 6, 7000)), (2, None)], "id int, ts timestamp_ntz")
    import tempfile
    staged = files.stage_key_value(df, tempfile.mkdtemp(prefix="stage-", dir="/tmp"), "ts")
    rows = sorted((r["key"] is None, r["key"]) for r in staged.collect())
    assert rows == [(False, dt.datetime(2011, 2, 3, 4, 5, 6, 7000)), (True, None)]


def test_word_count_job_reads_back(spark, tmp_path, small_dir):
    back = comments.comment_word_count_job(spark, f"{small_dir}/comments.parquet", str(tmp_path / "wc"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, comments.comment_word_count(spark, small_dir).collect()))


def test_year_partitions_keep_every_row(spark, tmp_path, odd_dir):
    back = access.access_log_by_year_job(spark, f"{odd_dir}/access_log.parquet", str(tmp_path / "years"))
    src = spark.read.parquet(f"{odd_dir}/access_log.parquet")
    assert back.count() == src.count()
    assert back.where(F.col("accessed_at").isNull()).where(F.col("year").isNotNull()).count() == 0
    kept = str(tmp_path / "decade")
    access.partition_by_year(src, kept, "accessed_at", years=(2010, 2019))
    years = {r[0] for r in spark.read.parquet(kept).select("year").distinct().collect()}
    assert years <= set(range(2010, 2020))


def test_month_store_covers_january_and_december(spark, tmp_path):
    rows = [(1, 10, dt.datetime(2012, 1, 5), 1), (1, 11, dt.datetime(2015, 1, 9), 2),
            (2, 20, dt.datetime(2013, 12, 31), 1), (3, None, dt.datetime(2013, 7, 1), 1), (4, 40, None, 1)]
    df = spark.createDataFrame(rows, "user_id bigint, reputation int, last_access_at timestamp_ntz, batch_no int")
    store = str(tmp_path / "months")
    sink_by_month(df, store, "last_access_at", "user_id", "reputation", ["batch_no"])
    got = sorted(tuple(r) for r in scan_months_pruned(spark, store, [1, 6, 12]).collect())
    assert got == [(1, "1", "11"), (12, "2", "20")]


def test_city_job_reports_counts(spark, small_dir):
    report = members.member_city_counts_job(spark, f"{small_dir}/members.parquet")
    assert sum(report.values()) == spark.read.parquet(f"{small_dir}/members.parquet").count()


def test_join_job_writes_json_pairs(spark, tmp_path, small_dir):
    out = str(tmp_path / "pairs")
    joined.reputable_member_comments_job(spark, "Anti", f"{small_dir}/members.parquet",
                                         f"{small_dir}/comments.parquet", out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert lines and all(("{}" in line.split("\t")) for line in lines)
    with pytest.raises(ValueError):
        joined.reputable_member_comments_job(spark, "sideways", f"{small_dir}/members.parquet",
                                             f"{small_dir}/comments.parquet", out)


def test_feed_author_job_counts_lines(spark, tmp_path, small_dir):
    report = feed.feed_user_min_max_count_job(spark, f"{small_dir}/comment_feed.parquet", str(tmp_path / "mm"))
    assert report["counted"] + report["skipped"] == spark.read.parquet(f"{small_dir}/comment_feed.parquet").count()
    lines = spark.read.text(str(tmp_path / "mm")).collect()
    assert all(len(r[0].split("\t")) == 4 for r in lines)


def test_json_output_keeps_microseconds(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.datetime(2011, 2, 3, 4, 5, 6, 123456))], "id int, ts timestamp_ntz")
    files.sink_json_lines(df, str(tmp_path / "j"))
    assert spark.read.text(str(tmp_path / "j")).first()[0] == '{"id":1,"ts":"2011-02-03T04:05:06.123456"}'
    staged = files.stage_key_value(df, str(tmp_path / "s"), "id")
    assert staged.select("value.*").collect() == df.collect()


def test_only_whole_lines_are_json(spark):
    from sparkforum.functions.text import whole_json
    lines = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1},"end of line"', '{"a":1,"a":2}', '', None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    assert [r.i for r in rows.where(whole_json(F.col("line")).isNotNull()).orderBy("i").collect()] == [0, 1]


def test_store_keeps_all_pieces_of_a_batch(spark, tmp_path):
    from sparkforum.sources.keyed import kv_scan
    from sparkforum.streaming.store_upsert import upsert_arrivals
    at = [dt.datetime(2020, 1, 1, 0, 0, 0, x) for x in (0, 500000)]
    kind = "user_id long, reputation int, taken_at timestamp_ntz, snapshot_id long, batch_no int"
    pieces = [spark.createDataFrame(rows, kind) for rows in (
        [(1, 10, at[1], 9, 1), (2, 20, at[0], 2, 1)], [(1, 11, at[0], 10, 1), (3, 30, at[0], 3, 1)], [(2, 21, at[0], 1, 2)])]
    for arrival in (0, 1, 2, 1):  # the last one is a replay
        upsert_arrivals(pieces[arrival], str(tmp_path / "kv"), "h", 2, arrival)
    assert {(r.field, r.value) for r in kv_scan(spark, str(tmp_path / "kv"), "h").collect()} == {("1", "10"), ("2", "21"), ("3", "30")}


def test_remaining_write_jobs(spark, tmp_path, small_dir):
    from sparkforum.plans import stores
    joined.reputable_member_comments_bloom_job(spark, f"{small_dir}/members.parquet",
                                               f"{small_dir}/comments.parquet", str(tmp_path / "bloom"))
    inner = joined.reputable_member_comments_inner(spark, small_dir)
    assert spark.read.parquet(str(tmp_path / "bloom")).exceptAll(inner).count() == 0
    joined.watch_term_pairs_cross_job(spark, f"{small_dir}/watch_terms.parquet", str(tmp_path / "cross"))
    n = spark.read.parquet(f"{small_dir}/watch_terms.parquet").count()
    assert spark.read.parquet(str(tmp_path / "cross")).count() == n * n
    members.top_ten_reputations_job(spark, f"{small_dir}/members.parquet", str(tmp_path / "top"))
    reps = [int(r[0].split("\t")[0]) for r in spark.read.text(str(tmp_path / "top")).collect()]
    assert reps == sorted(reps) and len(reps) == 10
    store = str(tmp_path / "kv")
    stores.member_reputation_kv_upsert_job(spark, f"{small_dir}/profile_snapshots.parquet", store)
    stores.member_reputation_kv_scan_job(spark, str(tmp_path / "kv_out"), store)
    assert spark.read.text(str(tmp_path / "kv_out")).count() == stores.kv_scan(spark, store, stores.HASH_NAME).count()
    months = str(tmp_path / "months")
    stores.reputation_by_access_month_job(spark, f"{small_dir}/profile_snapshots.parquet", months)
    stores.reputation_months_pruned_scan_job(spark, str(tmp_path / "m_out"), months, [1, 7, 12])
    got = {int(r[0].split("\t")[0]) for r in spark.read.text(str(tmp_path / "m_out")).collect()}
    assert got <= {1, 7, 12}


def test_delimited_text_has_no_quotes(spark, tmp_path):
    (tmp_path / "in.txt").write_text('"a\tb\nc\t"d"\n')
    rows = files.scan_delimited(spark, str(tmp_path / "in.txt"), StructType([StructField("x", StringType()), StructField("y", StringType())])).collect()
    assert [tuple(r) for r in rows] == [('"a', "b"), ("c", '"d"')]
