"""Streaming jobs on feed files written here: the result after a stop and
restart equals the batch result, and a replayed micro-batch is harmless."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from sparkforum.plans import feed as batch_feed
from sparkforum.streaming import feed_ingest

# Made-up feed lines: valid ones in both forms of time, a re-delivery, a
# broken line, an array, a line without time and a byte-order mark.
FILES = {
    "a/feed-1.jsonl": [
        '{"commentId": 1, "postId": "5", "userId": "7", "text": "hi", "createDate": "1268056825726"}',
        '{"commentId": "2", "userId": 8, "text": 3, "creationDate": "2010-03-08"}',
        '{"commentId": 3, "text": "x"',
        "[]",
    ],
    "a/feed-2.jsonl": [
        '\ufeff{"commentId": 4, "userId": "7", "creationDate": "2011-01-02T03:04:05.678"}',
        '{"commentId": 1, "postId": "6", "userId": "7", "text": "again", "createDate": 1268056825726}',
        '{"commentId": 5, "userId": "9"}',
    ],
    "b/feed-3.jsonl": [
        '{"commentId": 6, "userId": " ", "createDate": "0"}',
        '{"commentId": 2, "userId": 8, "creationDate": "2010-03-08"}',
    ],
}


def _write_files(folder):
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(sorted(FILES.items())):
        t = pa.table({"file_name": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)), "line": lines})
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _all_rows(spark):
    rows = [(name, n, line) for name, lines in FILES.items() for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_feed_ingest_stream_restart_equals_batch(spark, tmp_path):
    staged = str(tmp_path / "staged")
    _write_files(staged)
    inbox, table, quarantine, cp = (str(tmp_path / p) for p in ("inbox", "table", "quarantine", "cp"))
    os.makedirs(inbox)
    names = sorted(os.listdir(staged))
    for name in names[:1]:
        os.link(os.path.join(staged, name), os.path.join(inbox, name))
    feed_ingest.start_feed_ingest(spark, inbox, table, quarantine, cp).awaitTermination()
    for name in names[1:]:
        os.link(os.path.join(staged, name), os.path.join(inbox, name))
    feed_ingest.start_feed_ingest(spark, inbox, table, quarantine, cp).awaitTermination()
    got = sorted(tuple(r) for r in feed_ingest.read_ingested(spark, table).collect())
    want = sorted(tuple(r) for r in batch_feed.validated_feed(_all_rows(spark)).collect())
    assert got == want
    assert [r[0] for r in got] == [1, 2, 4, 6]
    reasons = spark.read.parquet(quarantine).count()
    assert reasons == 3


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    rows = _all_rows(spark)
    first = rows.where("file_name < 'b'")
    second = rows.where("file_name >= 'b'")
    feed_ingest.ingest_batch(first, 0, table, quarantine)
    feed_ingest.ingest_batch(second, 1, table, quarantine)
    before = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    feed_ingest.ingest_batch(second, 1, table, quarantine)
    feed_ingest.ingest_batch(first, 0, table, quarantine)
    after = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert before == after
    assert spark.read.parquet(quarantine).count() == 3
