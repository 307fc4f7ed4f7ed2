"""The command-line runner lists and runs the named queries."""

from __future__ import annotations

from sparkforum.__main__ import main
from sparkforum.plans.catalog import batch_queries


def test_catalog_has_the_batch_queries():
    names = batch_queries()
    assert {"comment_word_count", "member_activity_summary", "thread_root_resolution"} <= set(names)
    assert not any(n.endswith("_job") or n.startswith("_") for n in names)


def test_run_writes_parquet(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "comments_per_member" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert main(["run", "comments_per_member", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_query", "--data", small_dir]) == 2


def test_jobs_take_paths_and_numbers(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "job comments_deduplicated INPUT_PATH OUTPUT_PATH" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert main(["job", "comments_deduplicated", f"{small_dir}/comments.parquet", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["job", "generated_random_comments", "2", "5", f"{small_dir}/vocabulary.parquet", f"{out}-random"]) == 0
    assert main(["job", "comments_deduplicated", out]) == 2 and main(["job", "none", out]) == 2
