"""Reading folders of raw JSON files, and writing nested documents in pieces."""

from __future__ import annotations

import json

import pytest

from sparkforum.plans import feed, posts
from sparkforum.sources.files import sink_nested_json_lines


def _lines(folder):
    return [line for file in sorted(folder.glob("part-*")) for line in file.read_text("utf-8").split("\n") if line]


def _raw_line(i):
    # Made-up comments, a few of them deliberately broken.
    if i % 11 == 0:
        return ["", "null", '{"commentId": 1', '{"commentId":1},"end of line"] junk'][i // 11 % 4]
    return json.dumps({"commentId": str(i % 300), "userId": i, "text": f"é {i}\r" if i % 2 else "x" * (i % 50), "createDate": 10**12 + i}, ensure_ascii=i % 3 == 0)


@pytest.mark.parametrize("split", ["3000b", "1m"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split):
    files = {"2015/01/a+b c.json": range(400), "2015/01/02/b%20é.json": range(200, 260), "z.json": range(5)}
    rows = []
    for name, numbers in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = [_raw_line(i) for i in numbers]
        path.write_bytes(b"\xef\xbb\xbf" * (name == "z.json") + "\n".join(lines).encode() + b"\n" * (name != "z.json"))
        rows += [(name, i, line) for i, line in enumerate(lines, 1)]
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for c in before:
            spark.conf.set(c, split)
        feed.comment_json_folder_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    finally:
        for c, v in before.items():
            spark.conf.set(c, v)
    want = feed.validated_feed(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = spark.read.parquet(str(tmp_path / "out" / "comments"))
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in bad) == sorted(r for r in rows if not r[2].startswith("{") or "end of" in r[2] or r[2].endswith("1"))
    assert all(r.reason for r in bad)


def test_documents_are_written_in_pieces(spark, tmp_path):
    parents = spark.createDataFrame([(1, 'a "quoted"\nline'), (2, None), (3, "none"), (None, "no key")], "id long, title string")
    kids = spark.range(30_000).selectExpr("if(id < 5, if(id < 3, 2L, null), 1L) as parent", "id % 20000 as number", "concat('é ', id % 20000) as text")
    kids = kids.union(spark.sql("select 99L, 1L, 'unknown parent'"))
    sink_nested_json_lines(parents, kids, "id", "parent", ["text", "number"], ["number"], "kids", str(tmp_path / "out"))
    got = {d["id"]: d for d in map(json.loads, _lines(tmp_path / "out"))}
    assert set(got) == {1, 2, 3} and len(_lines(tmp_path / "out")) == 3
    assert got[1]["title"] == 'a "quoted"\nline' and got[3] == {"id": 3, "title": "none", "kids": []}
    assert got[2] == {"id": 2, "title": None, "kids": [{"text": f"é {i}", "number": i} for i in range(3)]}
    assert [k["number"] for k in got[1]["kids"]] == sorted(i % 20000 for i in range(5, 30_000))


def test_nested_jobs_write_what_the_queries_return(spark, small_dir, tmp_path):
    posts.posts_with_comments_nested_job(spark, f"{small_dir}/posts.parquet", f"{small_dir}/comments.parquet", str(tmp_path / "posts"))
    posts.questions_with_answers_nested_job(spark, f"{small_dir}/posts.parquet", str(tmp_path / "questions"))
    for name, query in (("posts", posts.posts_with_comments_nested), ("questions", posts.questions_with_answers_nested)):
        want = query(spark, small_dir)
        got = spark.read.schema(want.schema).json(str(tmp_path / name))
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0
