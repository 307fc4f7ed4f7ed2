"""Joins of members and comments: the five join kinds on reputable members,
a Bloom-screened inner join, latest-snapshot lookups, a bucketed
shuffle-free full join and the watch-list cross product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.operators import joins
from sparkforum.session import scratch_path
from sparkforum.sources.files import sink_text
from sparkforum.sources.tables import read_table, table_path

MEMBER_SIDE = ["member_user_id", "user_name", "reputation"]
COMMENT_SIDE = ["comment_id", "comment_user_id", "text"]
MIN_REPUTATION = 2000


def reputable_members(members: DataFrame, min_reputation: int = MIN_REPUTATION) -> DataFrame:
    """Members with reputation above the bar, filtered before any join (a
    null reputation fails the test)."""
    return (members.where(F.col("reputation") > min_reputation)
                   .select(F.col("user_id").alias("member_user_id"), "user_name", "reputation"))


def comment_side(comments: DataFrame) -> DataFrame:
    return comments.select("comment_id", F.col("user_id").alias("comment_user_id"), "text")


def reputable_member_comments(members: DataFrame, comments: DataFrame, how: str) -> DataFrame:
    """Reputable members joined to every comment row on user id, of kind
    inner, left, right, full or anti (symmetric), any letter case."""
    return joins.join_by_type(reputable_members(members), comment_side(comments),
                              "member_user_id", "comment_user_id", how)


def reputable_member_comments_job(spark: SparkSession, how: str, members_path: str, comments_path: str,
                                  output_path: str) -> None:
    """Write ``member JSON TAB comment JSON`` lines; a missing side is
    written as an empty object."""
    j = reputable_member_comments(spark.read.parquet(members_path), spark.read.parquet(comments_path), how)
    member = F.when(F.col("member_user_id").isNotNull(), F.to_json(F.struct(*MEMBER_SIDE))).otherwise(F.lit("{}"))
    comment = F.when(F.col("comment_id").isNotNull(), F.to_json(F.struct(*COMMENT_SIDE))).otherwise(F.lit("{}"))
    sink_text(j.select(member.alias("member"), comment.alias("comment")), output_path)


def _reputable(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return reputable_member_comments(read_table(spark, data_dir, "members"),
                                     read_table(spark, data_dir, "comments"), how)


_SIDES_SQL = """
WITH m AS (SELECT user_id AS member_user_id, user_name, reputation FROM members WHERE reputation > 2000),
c AS (SELECT comment_id, user_id AS comment_user_id, text FROM comments)
"""
REPUTABLE_INNER_SQL = _SIDES_SQL + "SELECT * FROM m JOIN c ON m.member_user_id = c.comment_user_id"
REPUTABLE_LEFT_SQL = _SIDES_SQL + "SELECT * FROM m LEFT JOIN c ON m.member_user_id = c.comment_user_id"
REPUTABLE_RIGHT_SQL = _SIDES_SQL + "SELECT * FROM m RIGHT JOIN c ON m.member_user_id = c.comment_user_id"
REPUTABLE_FULL_SQL = _SIDES_SQL + "SELECT * FROM m FULL JOIN c ON m.member_user_id = c.comment_user_id"
REPUTABLE_ANTI_SQL = _SIDES_SQL + """SELECT * FROM m FULL JOIN c ON m.member_user_id = c.comment_user_id
WHERE m.member_user_id IS NULL OR c.comment_id IS NULL"""


def reputable_member_comments_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reputable member paired with each of their comment rows."""
    return _reputable(spark, data_dir, "inner")


def reputable_member_comments_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputable members with their comments, keeping those without any."""
    return _reputable(spark, data_dir, "left")


def reputable_member_comments_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row with its author when that author is reputable."""
    return _reputable(spark, data_dir, "right")


def reputable_member_comments_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of reputable members and comment rows."""
    return _reputable(spark, data_dir, "full")


def reputable_member_comments_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows of both sides: reputable members without comments and
    comment rows without a reputable author."""
    return _reputable(spark, data_dir, "anti")


def reputable_member_comments_bloom_inner(spark: SparkSession, data_dir: str, fpp: float = 0.1) -> DataFrame:
    """The inner join with comments first screened by a Bloom filter of the
    reputable member ids; equal to the plain inner join."""
    m = reputable_members(read_table(spark, data_dir, "members"))
    c = comment_side(read_table(spark, data_dir, "comments"))
    return joins.join_bloom_prefiltered(m, c, "member_user_id", "comment_user_id", fpp, "inner")


def reputable_member_comments_bloom_job(spark: SparkSession, members_path: str, comments_path: str,
                                        output_path: str, how: str = "inner", fpp: float = 0.1) -> None:
    """Write the Bloom-screened join (inner or left only) as Parquet."""
    m = reputable_members(spark.read.parquet(members_path))
    c = comment_side(spark.read.parquet(comments_path))
    joins.join_bloom_prefiltered(m, c, "member_user_id", "comment_user_id", fpp, how) \
         .write.mode("overwrite").parquet(output_path)


# ---- latest snapshot lookups ------------------------------------------------

SNAPSHOT_ORDER = ["batch_no", "taken_at", "snapshot_id"]


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per user: the last snapshot by batch, time taken, then id."""
    return joins.latest_per_key(snapshots, "user_id", SNAPSHOT_ORDER, ["reputation", "snapshot_id"])


def comment_author_latest_reputation(comments: DataFrame, snapshots: DataFrame, how: str) -> DataFrame:
    """Comments with their author's latest snapshot reputation; ``inner``
    drops comments without one, ``left`` keeps them with nulls. The lookup
    has one row per user and is broadcast when small enough."""
    look = latest_snapshots(snapshots).withColumnRenamed("user_id", "_lk")
    c = comments.select("comment_id", "post_id", "user_id")
    return (joins.join_lookup(c, look, "user_id", "_lk", how)
                 .select("comment_id", "post_id", "user_id", "reputation", "snapshot_id"))


def comment_author_latest_reputation_job(spark: SparkSession, how: str, comments_path: str, snapshots_path: str,
                                         output_path: str) -> None:
    out = comment_author_latest_reputation(spark.read.parquet(comments_path), spark.read.parquet(snapshots_path), how)
    out.write.mode("overwrite").parquet(output_path)


_LATEST_SQL = """
WITH s AS (SELECT user_id, reputation, snapshot_id FROM (
             SELECT *, row_number() OVER (PARTITION BY user_id
                                          ORDER BY batch_no DESC, taken_at DESC, snapshot_id DESC) AS rn
             FROM profile_snapshots) WHERE rn = 1)
"""
LATEST_REPUTATION_INNER_SQL = _LATEST_SQL + """SELECT c.comment_id, c.post_id, c.user_id, s.reputation, s.snapshot_id
FROM comments c JOIN s ON c.user_id = s.user_id"""
LATEST_REPUTATION_LEFT_SQL = _LATEST_SQL + """SELECT c.comment_id, c.post_id, c.user_id, s.reputation, s.snapshot_id
FROM comments c LEFT JOIN s ON c.user_id = s.user_id"""


def comment_author_latest_reputation_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose author has a snapshot, with its latest reputation."""
    return comment_author_latest_reputation(read_table(spark, data_dir, "comments"),
                                            read_table(spark, data_dir, "profile_snapshots"), "inner")


def comment_author_latest_reputation_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with its author's latest snapshot reputation or null."""
    return comment_author_latest_reputation(read_table(spark, data_dir, "comments"),
                                            read_table(spark, data_dir, "profile_snapshots"), "left")


# ---- bucketed full join -----------------------------------------------------

MEMBERS_COMMENTS_FULL_SQL = """
SELECT m.user_id AS member_user_id, m.user_name, c.comment_id, c.user_id AS comment_user_id, c.text
FROM members m FULL JOIN comments c ON m.user_id = c.user_id
"""

MEMBER_RECORD = "struct<user_name:string>"
COMMENT_RECORD = "struct<comment_id:bigint,text:string>"
MIN_BUCKETS = 8


def members_comments_bucketed_full_job(spark: SparkSession, members_path: str, comments_path: str,
                                       output_path: str, bucket_rows: int = 4_000_000) -> DataFrame:
    """Store each side as (user id, JSON record) pairs bucketed and sorted by
    user id and piece into the same number of buckets under ``output_path``,
    then join them with a sort-merge join that needs no shuffle. Returns the
    joined rows.

    There is a bucket for each ``bucket_rows`` comments. The comments of one
    user, or of none, are dealt over as many pieces as they fill buckets, and the
    member is stored once for each piece, so a very active user is not one task.
    Members without comments are marked when they are stored.
    """
    c = spark.read.parquet(comments_path)
    per_user = c.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / bucket_rows).cast("int").alias("pieces"))
    buckets = max(MIN_BUCKETS, -(-c.count() // bucket_rows))
    # At most one user for each full bucket of comments, so this is small.
    split = per_user.where("pieces > 1").select(F.col("user_id").alias("split_id"), "pieces")
    piece = F.pmod(F.xxhash64("comment_id"), F.coalesce("pieces", F.lit(1))).cast("int")
    comments = (c.join(F.broadcast(split), F.col("user_id").eqNullSafe(F.col("split_id")), "left")
                 .select("user_id", piece.alias("piece"), F.to_json(F.struct("comment_id", "text")).alias("record")))
    members = (spark.read.parquet(members_path).join(per_user, "user_id", "left")
               .select("user_id", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)).alias("piece"),
                       F.col("pieces").isNotNull().alias("has_comments"), F.to_json(F.struct("user_name")).alias("record")))
    keys = ["user_id", "piece"]
    m = joins.save_bucketed(members, keys, buckets, f"{output_path}/members")
    c = joins.save_bucketed(comments, keys, buckets, f"{output_path}/comments")
    user_name = F.from_json(m["record"], MEMBER_RECORD)["user_name"].alias("user_name")
    comment = F.from_json(c["record"], COMMENT_RECORD)
    with_comments = c.join(m.hint("merge"), (c["user_id"] == m["user_id"]) & (c["piece"] == m["piece"]), "left").select(
        m["user_id"].alias("member_user_id"), user_name, comment["comment_id"].alias("comment_id"),
        c["user_id"].alias("comment_user_id"), comment["text"].alias("text"))
    silent = m.where(~F.col("has_comments")).select(F.col("user_id").alias("member_user_id"), user_name)
    return with_comments.unionByName(silent, allowMissingColumns=True)


def members_comments_bucketed_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of all members and all comment rows on user id, from
    both sides stored bucketed and sorted by user id."""
    out = scratch_path(spark, "members_comments_bucketed")
    return members_comments_bucketed_full_job(spark, table_path(data_dir, "members"),
                                              table_path(data_dir, "comments"), out)


# ---- cross product ----------------------------------------------------------

WATCH_TERM_PAIRS_SQL = """
SELECT a.term_id AS left_term_id, a.term AS left_term, b.term_id AS right_term_id, b.term AS right_term
FROM watch_terms a CROSS JOIN watch_terms b
"""


def watch_term_pairs_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of watch-list terms, each term with itself too.
    The watch list has a fixed size, so the product is bounded."""
    t = read_table(spark, data_dir, "watch_terms")
    left = t.select(F.col("term_id").alias("left_term_id"), F.col("term").alias("left_term"))
    right = t.select(F.col("term_id").alias("right_term_id"), F.col("term").alias("right_term"))
    return joins.join_cross(left, right)


def watch_term_pairs_cross_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write every ordered pair of watch-list terms as Parquet."""
    t = spark.read.parquet(input_path)
    left = t.select(F.col("term_id").alias("left_term_id"), F.col("term").alias("left_term"))
    right = t.select(F.col("term_id").alias("right_term_id"), F.col("term").alias("right_term"))
    joins.join_cross(left, right).write.mode("overwrite").parquet(output_path)
