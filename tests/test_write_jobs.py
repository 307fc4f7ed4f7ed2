"""Files written by the jobs, against results worked out by hand from a few
rows that are made up for the test."""

from __future__ import annotations

import json

import pytest

from sparkforum.plans import comments, feed, joined, links, members, posts, stores

COMMENTS = [(1, 1, 7, "ab", "2015-01-01 10:00:00"), (2, 1, 8, "abcd", "2016-02-02 10:30:00"), (3, 2, 7, "ab", "2015-01-01 11:00:00")]


@pytest.fixture
def written(spark, tmp_path):
    """Writes rows as a Parquet table and returns its path."""
    def write(name, rows, schema):
        table = spark.createDataFrame(rows, schema)
        for c, kind in table.dtypes:
            if c == "created_at" and kind == "string":
                table = table.withColumn(c, table[c].cast("timestamp_ntz"))
        table.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)
    return write


def lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


def test_comment_jobs(spark, written, tmp_path):
    table = written("comments", COMMENTS, "comment_id long, post_id long, user_id long, text string, created_at string")
    out = str(tmp_path / "out")
    comments.comment_hourly_count_avg_length_job(spark, table, out)
    assert lines(spark, out) == ["10\t2\t3.0", "11\t1\t2.0"]
    for job in (comments.comment_hourly_median_stddev_length_job, comments.comment_hourly_length_histogram_stats_job):
        job(spark, table, f"{out}-{job.__name__}")
        first, second = (line.split("\t") for line in lines(spark, f"{out}-{job.__name__}"))
        assert first[:2] == ["10", "3.0"] and float(first[2]) == pytest.approx(2 ** 0.5)
        assert second[:2] == ["11", "2.0"]
    comments.distinct_comment_lines_job(spark, table, f"{out}-lines")
    assert lines(spark, f"{out}-lines") == ["ab", "abcd"]
    comments.grep_sampled_comment_lines_job(spark, table, f"{out}-all", fraction=1.0)
    assert lines(spark, f"{out}-all") == ["ab", "ab", "abcd"]


def test_link_index_job(spark, written, tmp_path):
    table = written("links", [(2, "http://a"), (1, "http://a"), (3, "http://b"), (4, None)], "post_id long, url string")
    links.link_inverted_index_job(spark, table, str(tmp_path / "out"))
    got = dict(line.split("\t", 1) for line in lines(spark, str(tmp_path / "out")))
    assert got.keys() == {"http://a", "http://b"}
    assert "1" in got["http://a"] and "2" in got["http://a"] and "3" in got["http://b"]


def test_shared_title_words_job(spark, written, tmp_path):
    table = written("posts", [(1, "how to sort rows"), (2, "how to sort columns"), (3, "sort rows")], "post_id long, title string")
    posts.question_title_shared_word_pairs_job(spark, table, str(tmp_path / "out"))
    pairs = [json.loads(line) for line in lines(spark, str(tmp_path / "out"))]
    assert sorted((p["left_id"], p["right_id"], sorted(p["shared_words"])) for p in pairs) == [
        (1, 2, ["how", "sort", "to"]), (2, 1, ["how", "sort", "to"])]


def test_generated_comments_job(spark, written, tmp_path):
    table = written("words", [("red",), ("green",), ("blue",)], "word string")
    rows = stores.generated_random_comments_job(spark, 4, 25, table, str(tmp_path / "out"), seed=3).collect()
    assert len(rows) == len(lines(spark, str(tmp_path / "out"))) == 100
    used = [r["text"].split(" ") for r in rows]
    assert {w for words in used for w in words} == {"red", "green", "blue"}
    assert all(1 <= len(words) <= 30 for words in used)


def test_jobs_on_members_and_posts(spark, written, tmp_path):
    users = written("members", [(7, 10), (8, 30)], "user_id long, reputation int")
    table = written("posts", [(1, None, "t", 7), (2, 1, None, 7), (3, 1, None, 7), (4, 1, None, 8)],
                    "post_id long, parent_id long, title string, owner_user_id long")
    posts.posts_per_member_vs_average_job(spark, users, table, str(tmp_path / "bins"))
    assert lines(spark, str(tmp_path / "bins")) == ["7\t3\t10\tabove", "8\t1\t30\tbelow"]

    said = written("comments", COMMENTS, "comment_id long, post_id long, user_id long, text string, created_at string")
    posts.posts_with_comments_nested_job(spark, table, said, str(tmp_path / "nested"))
    nested = {d["post_id"]: [c["comment_id"] for c in d["comments"]]
              for d in map(json.loads, lines(spark, str(tmp_path / "nested")))}
    assert nested == {1: [1, 2], 2: [3], 3: [], 4: []}


def test_jobs_on_snapshots(spark, written, tmp_path):
    users = written("members", [(7, 10), (8, 30)], "user_id long, reputation int")
    shots = written("snapshots", [(1, 7, 50, 1, "2020-01-02"), (2, 7, 70, 2, "2020-01-01"), (3, 9, None, 1, "2020-01-01")],
                    "snapshot_id long, user_id long, reputation int, batch_no int, taken_at string")
    means = [str(tmp_path / "a"), str(tmp_path / "b")]
    members.parallel_reputation_averages_job(spark, users, shots, *means)
    assert [json.loads(line) for m in means for line in lines(spark, m)] == [{"avg_reputation": 20.0}, {"avg_reputation": 60.0}]

    said = written("comments", COMMENTS, "comment_id long, post_id long, user_id long, text string, created_at string")
    for how, want in (("inner", [(1, 70), (3, 70)]), ("left", [(1, 70), (2, None), (3, 70)])):
        joined.comment_author_latest_reputation_job(spark, how, said, shots, str(tmp_path / how))
        rows = spark.read.parquet(str(tmp_path / how)).collect()
        assert sorted((r["comment_id"], r["reputation"]) for r in rows) == want


def test_upsert_job(spark, written, tmp_path):
    said = written("comments", [(*c, None) for c in COMMENTS],
                   "comment_id long, post_id long, user_id long, text string, created_at string, ingested_at timestamp_ntz")
    new = [(i, "new", "2018-01-01T00:00:00.000") for i in (3, 4)]
    raw = [json.dumps({"commentId": i, "text": t, "creationDate": at}) for i, t, at in new] + ["junk"]
    lines_in = written("feed", [("f", i + 1, line) for i, line in enumerate(raw)], "file_name string, line_no long, line string")
    merged = feed.comments_upsert_job(spark, said, lines_in, str(tmp_path / "merged")).collect()
    assert sorted((r["comment_id"], r["text"]) for r in merged) == [(1, "ab"), (2, "abcd"), (3, "new"), (4, "new")]


def test_watch_list_probe_job(spark, written, tmp_path):
    terms = written("terms", [(1, "mallory", "user_name"), (2, "spam", "word")], "term_id int, term string, kind string")
    users = written("members", [(i, f"user {i}") for i in range(500)] + [(900, "mallory")], "user_id long, user_name string")
    stores.watch_terms_bloom_build_job(spark, terms, None, 0.01, str(tmp_path / "filter"))
    hits = stores.members_watchlist_probe_job(spark, users, str(tmp_path / "filter"), str(tmp_path / "hits")).collect()
    # The filter may let a few others through, but never misses a listed name.
    assert 900 in {r["user_id"] for r in hits} and len(hits) < 50
