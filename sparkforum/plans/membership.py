"""Members over time: their reputation, how many of them keep visiting, what
they do each month and from which visit they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkforum.operators.summaries import category
from sparkforum.plans.members import KNOWN_CITIES
from sparkforum.sources.tables import read_table

REPUTATION_HISTORY_SQL = """
WITH r AS (SELECT user_id, taken_at, arg_max(reputation, (batch_no, snapshot_id)) AS reputation
           FROM profile_snapshots WHERE reputation IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(reputation) OVER (PARTITION BY user_id ORDER BY taken_at) AS before FROM r)
SELECT user_id, taken_at AS valid_from, lead(taken_at) OVER (PARTITION BY user_id ORDER BY taken_at) AS valid_to, reputation
FROM c WHERE before IS DISTINCT FROM reputation
"""


def reputation_periods(snapshots: DataFrame) -> DataFrame:
    """Each user's reputation as periods without gaps: ``valid_from`` the first
    snapshot that shows it, ``valid_to`` the start of the next period, null for
    the latest. Snapshots without a reputation are left out; of several at one
    time the last by (batch_no, snapshot_id) counts.

    Unchanged values are dropped within each month first, so a user with very
    many snapshots brings only the changes to the pass over all months.
    """
    known = snapshots.where("reputation is not null").groupBy("user_id", "taken_at").agg(
        F.max_by("reputation", F.struct("batch_no", "snapshot_id")).alias("reputation"))

    def changes(df: DataFrame, by: Window) -> DataFrame:
        return df.withColumn("before", F.lag("reputation").over(by.orderBy("taken_at"))).where("before is distinct from reputation").drop("before")

    by_user = Window.partitionBy("user_id")
    changed = changes(changes(known, Window.partitionBy("user_id", F.trunc("taken_at", "month"))), by_user)
    return changed.select("user_id", F.col("taken_at").alias("valid_from"), F.lead("taken_at").over(by_user.orderBy("taken_at")).alias("valid_to"), "reputation")


def member_reputation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's reputation over time, as periods of validity."""
    return reputation_periods(read_table(spark, data_dir, "profile_snapshots"))


RETENTION_COHORTS_SQL = """
WITH m AS (SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month FROM members),
a AS (SELECT DISTINCT cohort_month, user_id, date_diff('month', cohort_month, date_trunc('month', accessed_at)::DATE)::INT AS months_since
      FROM m JOIN access_log USING (user_id) WHERE accessed_at IS NOT NULL),
s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM m GROUP BY 1)
SELECT cohort_month, months_since, cohort_size, count(*)::BIGINT AS active_members, count(*) / cohort_size AS retention
FROM a JOIN s USING (cohort_month) WHERE months_since >= 0 GROUP BY 1, 2, 3
"""


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of joining and months since: how many members visited. Visits
    shrink to one row per user and month before they meet the members."""
    month = lambda c: F.trunc(F.to_date(c), "month")
    members = read_table(spark, data_dir, "members").select("user_id", month("created_at").alias("cohort_month"))
    visits = (read_table(spark, data_dir, "access_log").where("user_id is not null and accessed_at is not null")
              .select("user_id", month("accessed_at").alias("month")).distinct())
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = (visits.join(members, "user_id").select("cohort_month", since.cast("int").alias("months_since")).where("months_since >= 0")
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_members")))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active_members",
                                                     (F.col("active_members") / F.col("cohort_size")).alias("retention"))


ACTIVITY_CUBE_SQL = r"""
WITH m AS (SELECT user_id, CASE WHEN city IS NULL OR NOT regexp_matches(city, '\S') THEN 'Null or Empty'
                                WHEN city IN ('BeiJing', 'ShangHai', 'ShenZhen', 'GuangZhou') THEN city ELSE 'Unknown' END AS city FROM members),
a AS (SELECT owner_user_id AS user_id, created_at AS moment, if(parent_id IS NULL, 'question', 'answer') AS kind FROM posts
      UNION ALL SELECT any_value(user_id), any_value(created_at), 'comment' FROM comments GROUP BY comment_id
      UNION ALL SELECT user_id, accessed_at, 'visit' FROM access_log WHERE accessed_at IS NOT NULL)
SELECT coalesce(strftime(moment, '%Y-%m'), 'all') AS month, coalesce(city, 'all') AS city, coalesce(kind, 'all') AS kind,
       count(*)::BIGINT AS activities, count(DISTINCT user_id)::BIGINT AS active_members
FROM a JOIN m USING (user_id) GROUP BY CUBE (strftime(moment, '%Y-%m'), city, kind)
"""


def forum_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities and active members per month, city and kind of activity, each of
    which may be "all". Activities shrink to one row per user, month and kind
    before the eight combinations are made of them."""
    posts, comments, visits = (read_table(spark, data_dir, t) for t in ("posts", "comments", "access_log"))
    month = lambda c: F.date_format(c, "yyyy-MM").alias("month")
    done = (posts.select(F.col("owner_user_id").alias("user_id"), month("created_at"), F.when(F.col("parent_id").isNull(), "question").otherwise("answer").alias("kind"))
            .unionAll(comments.dropDuplicates(["comment_id"]).select("user_id", month("created_at"), F.lit("comment")))
            .unionAll(visits.where("accessed_at is not null").select("user_id", month("accessed_at"), F.lit("visit"))))
    per_user = done.where("user_id is not null").groupBy("user_id", "month", "kind").agg(F.count(F.lit(1)).alias("n"))
    members = read_table(spark, data_dir, "members").select("user_id", category(F.col("city"), KNOWN_CITIES).alias("city"))
    return per_user.join(members, "user_id").cube("month", "city", "kind").agg(
        F.sum("n").alias("activities"), F.count_distinct("user_id").alias("active_members")).na.fill("all")


COMMENT_LAST_VISIT_SQL = """
WITH c AS (SELECT DISTINCT comment_id, user_id, created_at FROM comments),
v AS (SELECT c.comment_id, max_by(a, (a.accessed_at, a.access_id)) AS a
      FROM c JOIN access_log a ON a.user_id = c.user_id AND a.accessed_at <= c.created_at GROUP BY c.comment_id)
SELECT comment_id, user_id, created_at, a.access_id, a.accessed_at, a.user_agent,
       floor(date_diff('microsecond', a.accessed_at, created_at) / 1000000)::BIGINT AS seconds_since_visit
FROM c LEFT JOIN v USING (comment_id)
"""


def last_visits(comments: DataFrame, visits: DataFrame) -> DataFrame:
    """Each comment (comment_id, user_id, created_at) once, with its author's
    latest visit up to then; its columns are null where there is none.

    Comments and visits are put in order by user and month, so that a very active
    user is spread over many tasks. Where the month has no earlier visit, the last
    one of the months before counts, found among one row per user and month.
    """
    month = lambda c: F.trunc(c, "month").alias("month")
    visit = F.struct("accessed_at", "access_id", "user_agent").alias("visit")
    seen = visits.where("user_id is not null and accessed_at is not null").select("user_id", month("accessed_at"), F.col("accessed_at").alias("at"), visit)
    said = comments.dropDuplicates(["comment_id"]).select("user_id", month("created_at"), F.col("created_at").alias("at"), "comment_id")
    both = seen.unionByName(said, allowMissingColumns=True)
    # Visits before comments of the same time, and smaller ids before larger ones.
    in_month = Window.partitionBy("user_id", "month").orderBy("at", F.col("comment_id").isNotNull(), "visit.access_id")
    found = both.withColumn("visit", F.last("visit", ignorenulls=True).over(in_month)).where("comment_id is not null")
    before = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = both.where("user_id is not null").groupBy("user_id", "month").agg(F.max("visit").alias("last")).select(
        "user_id", "month", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    best = found.join(months, ["user_id", "month"], "left").select("comment_id", "user_id", F.col("at").alias("created_at"), F.coalesce(
        F.when(F.col("user_id").isNotNull(), F.col("visit")), "earlier").alias("visit"))
    since = F.timestamp_diff("SECOND", F.col("visit.accessed_at"), F.col("created_at"))
    return best.select("comment_id", "user_id", "created_at", "visit.access_id", "visit.accessed_at", "visit.user_agent", since.alias("seconds_since_visit"))


def comment_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment with its author's last visit before it."""
    return last_visits(read_table(spark, data_dir, "comments"), read_table(spark, data_dir, "access_log"))
