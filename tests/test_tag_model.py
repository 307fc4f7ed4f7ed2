"""The tag-bin model beats always guessing the most common bin on
questions held out from training."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkforum.operators import tag_model
from sparkforum.plans import posts


def test_held_out_accuracy(spark, small_dir):
    p = spark.read.parquet(f"{small_dir}/posts.parquet")
    labelled = tag_model.labelled_questions(p)
    train, test = labelled.randomSplit([0.7, 0.3], seed=11)
    model = tag_model.train_tag_model(train)
    scored = tag_model.predict_bins(model, test).join(test.select("post_id", "bin"), "post_id")
    n = scored.count()
    assert n > 0
    accuracy = scored.where(F.col("predicted_bin") == F.col("bin")).count() / n
    majority = test.groupBy("bin").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy >= majority


def test_predictions_cover_untagged_questions(spark, small_dir):
    out = posts.question_bin_tag_model(spark, small_dir)
    p = spark.read.parquet(f"{small_dir}/posts.parquet")
    untagged = tag_model.unlabelled_questions(p).count()
    assert out.count() == untagged
    assert {r["predicted_bin"] for r in out.select("predicted_bin").distinct().collect()} <= {
        "hadoop-tag", "hive-tag", "hbase-tag", "pig-tag"}
