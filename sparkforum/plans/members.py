"""Queries centred on members: city counts, top reputations, averages,
activity summaries, dormant members and the tagged union of all activity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.operators import ordering, sets, summaries
from sparkforum.sources.files import sink_text
from sparkforum.sources.tables import read_table

log = logging.getLogger(__name__)

# The cities counted by name; any other value is Unknown.
KNOWN_CITIES = ("BeiJing", "ShangHai", "ShenZhen", "GuangZhou")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


MEMBER_CITY_COUNTS_SQL = r"""
SELECT CASE WHEN city IS NULL OR NOT regexp_matches(city, '\S') THEN 'Null or Empty'
            WHEN city IN ('BeiJing', 'ShangHai', 'ShenZhen', 'GuangZhou') THEN city
            ELSE 'Unknown' END AS category, count(*)::BIGINT AS members
FROM members GROUP BY 1
"""


def member_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per known city (exact spelling), else Unknown or Null or Empty."""
    return summaries.count_by_category(_members(spark, data_dir), "city", KNOWN_CITIES, "category", "members")


def member_city_counts_job(spark: SparkSession, input_path: str) -> dict[str, int]:
    """Count members per city category and report the counts when done. The
    result has at most six rows, so it is safe to bring to the driver."""
    counts = summaries.count_by_category(spark.read.parquet(input_path), "city", KNOWN_CITIES, "category", "members")
    report = {r["category"]: int(r["members"]) for r in counts.collect()}
    for category, n in sorted(report.items()):
        log.info("%s\t%d", category, n)
    return report


TOP_TEN_REPUTATIONS_CHECK_SQL = """
SELECT reputation FROM (SELECT DISTINCT reputation FROM members WHERE reputation IS NOT NULL)
ORDER BY reputation DESC LIMIT 10
"""


def top_ten_reputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member for each of the ten highest distinct reputations, emitted
    in ascending reputation (ties keep the greatest user id)."""
    m = _members(spark, data_dir).select("user_id", "user_name", "reputation")
    return ordering.top_k(m, "reputation", "user_id", 10, ties="collapse")


def top_ten_reputations_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``reputation TAB user_id TAB user_name`` lines in ascending
    reputation, as one file (at most ten rows)."""
    m = spark.read.parquet(input_path).select("user_id", "user_name", "reputation")
    top = ordering.top_k(m, "reputation", "user_id", 10, ties="collapse")
    sink_text(top.coalesce(1).select("reputation", "user_id", "user_name"), output_path)


def top_ten_members_by_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten members with the highest reputation; ties at the cut-off go
    to the greatest user ids."""
    m = _members(spark, data_dir).select("user_id", "user_name", "reputation")
    return ordering.top_k(m, "reputation", "user_id", 10, ties="keep")


PARALLEL_REPUTATION_AVERAGES_SQL = """
SELECT 'members' AS source, avg(reputation)::DOUBLE AS avg_reputation FROM members HAVING count(reputation) > 0
UNION ALL
SELECT 'profile_snapshots', avg(reputation)::DOUBLE FROM profile_snapshots HAVING count(reputation) > 0
"""


def parallel_reputation_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reputation of members and of profile snapshots, in one job."""
    return summaries.parallel_averages(
        {"members": _members(spark, data_dir),
         "profile_snapshots": read_table(spark, data_dir, "profile_snapshots")},
        "reputation", "source", "avg_reputation")


def parallel_reputation_averages_job(spark: SparkSession, members_path: str, snapshots_path: str,
                                     members_out: str, snapshots_out: str) -> DataFrame:
    """Compute both means in one job and write each to its own output."""
    avgs = summaries.parallel_averages(
        {"members": spark.read.parquet(members_path), "profile_snapshots": spark.read.parquet(snapshots_path)},
        "reputation", "source", "avg_reputation").persist()
    try:
        for name, out in (("members", members_out), ("profile_snapshots", snapshots_out)):
            avgs.where(F.col("source") == name).select("avg_reputation").write.mode("overwrite").json(out)
        return avgs
    finally:
        avgs.unpersist()


DORMANT_MEMBERS_SQL = """
SELECT user_id, user_name, created_at FROM members m
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.owner_user_id = m.user_id)
  AND NOT EXISTS (SELECT 1 FROM comments c WHERE c.user_id = m.user_id)
  AND NOT EXISTS (SELECT 1 FROM access_log a WHERE a.user_id = m.user_id)
"""


def dormant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who never posted, commented or accessed the site.

    The three id columns are unioned and de-duplicated (partially, so a bot
    with millions of rows ships one id per task) and removed from the
    members with a single anti join.
    """
    seen = (read_table(spark, data_dir, "posts").select(F.col("owner_user_id").alias("_id"))
            .unionByName(read_table(spark, data_dir, "comments").select(F.col("user_id").alias("_id")))
            .unionByName(read_table(spark, data_dir, "access_log").select(F.col("user_id").alias("_id")))
            .where(F.col("_id").isNotNull()).distinct())
    m = _members(spark, data_dir).select("user_id", "user_name", "created_at")
    return m.join(seen, m["user_id"] == seen["_id"], "left_anti")


MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH p AS (SELECT owner_user_id AS user_id, count(*) FILTER (WHERE parent_id IS NULL) AS q,
                  count(*) FILTER (WHERE parent_id IS NOT NULL) AS a, min(created_at) AS lo, max(created_at) AS hi
           FROM posts WHERE owner_user_id IS NOT NULL GROUP BY 1),
c AS (SELECT user_id, count(DISTINCT comment_id) AS n, min(created_at) AS lo, max(created_at) AS hi
      FROM comments WHERE user_id IS NOT NULL GROUP BY 1),
x AS (SELECT user_id, count(*) AS n FROM access_log WHERE user_id IS NOT NULL GROUP BY 1)
SELECT m.user_id, m.user_name, m.reputation,
       coalesce(p.q, 0)::BIGINT AS questions, coalesce(p.a, 0)::BIGINT AS answers,
       coalesce(c.n, 0)::BIGINT AS comments, coalesce(x.n, 0)::BIGINT AS accesses,
       CASE WHEN p.lo IS NULL THEN c.lo WHEN c.lo IS NULL THEN p.lo ELSE least(p.lo, c.lo) END AS first_activity,
       CASE WHEN p.hi IS NULL THEN c.hi WHEN c.hi IS NULL THEN p.hi ELSE greatest(p.hi, c.hi) END AS last_activity
FROM members m LEFT JOIN p USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN x USING (user_id)
"""


def member_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: questions, answers, distinct comments, accesses and the
    first and last time they wrote a post or comment.

    Each source is aggregated per user on its own (partial aggregation keeps
    hot users cheap), the three small per-user tables are unioned into one
    and summed per user, and the members are joined once.
    """
    posts = read_table(spark, data_dir, "posts").where(F.col("owner_user_id").isNotNull())
    p = posts.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.count_if(F.col("parent_id").isNull()).alias("questions"),
        F.count_if(F.col("parent_id").isNotNull()).alias("answers"),
        F.lit(0).cast("bigint").alias("comments"), F.lit(0).cast("bigint").alias("accesses"),
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    comments = read_table(spark, data_dir, "comments").where(F.col("user_id").isNotNull())
    per_comment = comments.groupBy("user_id", "comment_id").agg(
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    c = per_comment.groupBy("user_id").agg(
        F.lit(0).cast("bigint").alias("questions"), F.lit(0).cast("bigint").alias("answers"),
        F.count(F.lit(1)).alias("comments"), F.lit(0).cast("bigint").alias("accesses"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    access = read_table(spark, data_dir, "access_log").where(F.col("user_id").isNotNull())
    a = access.groupBy("user_id").agg(
        F.lit(0).cast("bigint").alias("questions"), F.lit(0).cast("bigint").alias("answers"),
        F.lit(0).cast("bigint").alias("comments"), F.count(F.lit(1)).alias("accesses"),
        F.lit(None).cast("timestamp_ntz").alias("lo"), F.lit(None).cast("timestamp_ntz").alias("hi"))
    per_user = p.unionByName(c).unionByName(a).groupBy("user_id").agg(
        F.sum("questions").alias("questions"), F.sum("answers").alias("answers"),
        F.sum("comments").alias("comments"), F.sum("accesses").alias("accesses"),
        F.min("lo").alias("first_activity"), F.max("hi").alias("last_activity"))
    m = _members(spark, data_dir).select("user_id", "user_name", "reputation")
    j = m.join(per_user, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("user_id", "user_name", "reputation",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in ("questions", "answers", "comments", "accesses")],
                    "first_activity", "last_activity")


FORUM_ACTIVITY_UNION_TAGGED_SQL = """
SELECT 'U' AS type, user_id, user_name, email, city, reputation, created_at, last_access_at, about,
       NULL::BIGINT AS post_id, NULL::BIGINT AS parent_id, NULL::BIGINT AS owner_user_id, NULL AS title,
       NULL AS body, NULL AS tags, NULL::INT AS score, NULL::BIGINT AS comment_id, NULL AS text,
       NULL::TIMESTAMP AS ingested_at FROM members
UNION ALL
SELECT 'P', NULL, NULL, NULL, NULL, NULL, created_at, NULL, NULL, post_id, parent_id, owner_user_id, title, body,
       tags, score, NULL, NULL, NULL FROM posts
UNION ALL
SELECT 'C', user_id, NULL, NULL, NULL, NULL, created_at, NULL, NULL, post_id, NULL, NULL, NULL, NULL, NULL, NULL,
       comment_id, text, ingested_at FROM comments
"""

UNION_COLUMNS = ["type", "user_id", "user_name", "email", "city", "reputation", "created_at", "last_access_at",
                 "about", "post_id", "parent_id", "owner_user_id", "title", "body", "tags", "score", "comment_id",
                 "text", "ingested_at"]


def forum_activity_union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members (U), posts (P) and comments (C) as one table matched by
    column name, a missing column being null."""
    return sets.union_tagged({
        "U": _members(spark, data_dir),
        "P": read_table(spark, data_dir, "posts"),
        "C": read_table(spark, data_dir, "comments"),
    }, "type").select(*UNION_COLUMNS)
