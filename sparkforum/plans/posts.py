"""Queries over posts: tag bins, posts per author, reputation bins, title
words, tag usage, shared-word pairs, nested documents and reply threads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkforum.functions.text import ascii_lower, whitespace_tokens
from sparkforum.operators import filters, joins, nesting, ordering, summaries, threads
from sparkforum.sources.files import sink_json_lines, sink_named_outputs, sink_nested_json_lines, sink_text
from sparkforum.sources.tables import read_table

TAG_BIN_NAMES = tuple(f"{t}-tag" for t in filters.DEFAULT_TAG_BINS)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


# ---- tag bins ---------------------------------------------------------------

POST_TAG_BINS_SQL = """
SELECT post_id, tags, lower(tags) || '-tag' AS bin FROM posts
WHERE lower(tags) IN ('hadoop', 'hive', 'hbase', 'pig')
"""


def post_tag_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose whole tag text is hadoop, hive, hbase or pig in any case,
    labelled with their bin (``hbase-tag`` ...)."""
    return filters.bin_by_tag(_posts(spark, data_dir).select("post_id", "tags"), "tags")


def post_tag_bins_job(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Write each bin to its own named output (``bin=hadoop-tag`` ...) in one
    pass and report the rows written per output."""
    binned = filters.bin_by_tag(spark.read.parquet(input_path).select("post_id", "tags"), "tags")
    return sink_named_outputs(binned, output_path, "bin", TAG_BIN_NAMES)


# ---- posts per author -------------------------------------------------------

POSTS_PER_MEMBER_VS_AVERAGE_SQL = """
WITH c AS (SELECT owner_user_id, count(*) AS posts FROM posts WHERE owner_user_id IS NOT NULL GROUP BY 1),
mean AS (SELECT sum(posts)::DOUBLE / count(*) AS mean FROM c)
SELECT c.owner_user_id, c.posts::BIGINT AS posts, m.reputation,
       CASE WHEN c.posts < mean.mean THEN 'below' ELSE 'above' END AS bin
FROM c CROSS JOIN mean LEFT JOIN members m ON m.user_id = c.owner_user_id
"""


def activity_vs_average(posts: DataFrame, users: DataFrame, key: str, user_key: str, attr: str) -> DataFrame:
    """Posts per author with the author's ``attr`` (null for unknown
    authors), labelled ``below`` when under the mean posts per author and
    ``above`` otherwise. Members without posts do not enter the mean.

    The mean is a one-row aggregate of the per-author counts, attached by
    broadcast; the lookup of ``attr`` is a left join on the author.
    """
    per_key = summaries.count_per_key(posts.select(key), key, "posts")
    mean = per_key.agg((F.sum("posts") / F.count(F.lit(1))).alias("_mean"))
    labelled = per_key.crossJoin(F.broadcast(mean)).withColumn(
        "bin", F.when(F.col("posts") < F.col("_mean"), F.lit("below")).otherwise(F.lit("above"))).drop("_mean")
    look = users.select(F.col(user_key).alias("_uk"), F.col(attr))
    return (labelled.join(look, labelled[key] == look["_uk"], "left")
                    .select(key, "posts", attr, "bin"))


def posts_per_member_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author with reputation and a below/above-mean label."""
    return activity_vs_average(_posts(spark, data_dir), read_table(spark, data_dir, "members"),
                               "owner_user_id", "user_id", "reputation")


def posts_per_member_vs_average_job(spark: SparkSession, members_path: str, posts_path: str, output_path: str) -> None:
    """Write ``owner TAB posts TAB reputation TAB bin`` lines."""
    sink_text(activity_vs_average(spark.read.parquet(posts_path), spark.read.parquet(members_path),
                                  "owner_user_id", "user_id", "reputation"), output_path)


POST_COUNTS_BY_REPUTATION_BINNED_SQL = """
SELECT m.reputation, count(*)::BIGINT AS posts,
       CASE WHEN m.reputation < 5000 THEN 'below5000' ELSE 'above5000' END AS bin
FROM posts p JOIN members m ON p.owner_user_id = m.user_id
WHERE m.reputation IS NOT NULL GROUP BY m.reputation
"""


def count_by_lookup_binned(posts: DataFrame, users: DataFrame, key: str, user_key: str, attr: str,
                           threshold: int = 5000) -> DataFrame:
    """Posts per value of the author's ``attr`` (not per author); posts by
    unknown authors or with a null ``attr`` are dropped. ``bin`` is
    ``below<threshold>`` or ``above<threshold>`` (the threshold is above).

    Posts are counted per author before the lookup, so a prolific author is
    one row in the join rather than a hot key.
    """
    per_author = summaries.count_per_key(posts.select(key), key, "_n")
    look = users.where(F.col(attr).isNotNull()).select(F.col(user_key).alias("_uk"), F.col(attr))
    j = per_author.join(look, per_author[key] == look["_uk"], "inner")
    counts = j.groupBy(attr).agg(F.sum("_n").cast("bigint").alias("posts"))
    return counts.withColumn("bin", F.when(F.col(attr) < threshold, F.lit(f"below{threshold}"))
                                     .otherwise(F.lit(f"above{threshold}")))


def post_counts_by_reputation_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author reputation value, binned at 5000."""
    return count_by_lookup_binned(_posts(spark, data_dir), read_table(spark, data_dir, "members"),
                                  "owner_user_id", "user_id", "reputation")


def post_counts_by_reputation_binned_job(spark: SparkSession, posts_path: str, members_path: str,
                                         output_path: str) -> dict[str, int]:
    """Write the rows to the named outputs ``below5000`` and ``above5000``."""
    counts = count_by_lookup_binned(spark.read.parquet(posts_path), spark.read.parquet(members_path),
                                    "owner_user_id", "user_id", "reputation")
    return sink_named_outputs(counts, output_path, "bin", ("below5000", "above5000"))


# ---- title words and tags ---------------------------------------------------

TITLE_WORD_INVERTED_INDEX_SQL = r"""
WITH w AS (SELECT DISTINCT post_id,
             unnest(string_split_regex(title, '\s+')) AS word FROM posts WHERE title IS NOT NULL),
l AS (SELECT post_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
      FROM w WHERE word <> '')
SELECT word, list_sort(list(DISTINCT post_id)) AS post_ids, count(DISTINCT post_id)::BIGINT AS posts
FROM l GROUP BY word
"""


def title_word_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title word (ASCII lower-cased, punctuation kept), the ascending
    ids of the posts whose title holds it, each post once."""
    p = _posts(spark, data_dir).where(F.col("title").isNotNull())
    words = p.select("post_id", F.explode(F.array_distinct(F.transform(
        whitespace_tokens(F.col("title")), ascii_lower))).alias("word"))
    return (words.groupBy("word").agg(F.sort_array(F.collect_list("post_id")).alias("post_ids"))
                 .withColumn("posts", F.size("post_ids").cast("bigint")))


TAG_USAGE_BY_YEAR_SQL = r"""
WITH t AS (SELECT DISTINCT post_id, year(created_at)::INT AS year,
             translate(trim(unnest(string_split_regex(tags, '[,\s]+'))), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'abcdefghijklmnopqrstuvwxyz') AS tag
           FROM posts WHERE parent_id IS NULL AND tags IS NOT NULL)
SELECT tag, year, count(*)::BIGINT AS questions FROM t WHERE tag <> '' GROUP BY tag, year
"""


def tag_usage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per (normalised tag, year of asking); the raw tag text is
    split at commas and white space, trimmed and ASCII lower-cased."""
    q = _posts(spark, data_dir).where(F.col("parent_id").isNull() & F.col("tags").isNotNull())
    return (q.select(F.year("created_at").alias("year"), F.explode(_tags(F.col("tags"))).alias("tag"))
             .groupBy("tag", "year").agg(F.count(F.lit(1)).alias("questions")))


def _tags(raw: Column) -> Column:
    """The distinct tags in a raw tag text, in lower case."""
    return F.array_distinct(F.filter(F.transform(F.split(raw, r"[,\s]+"), lambda t: ascii_lower(F.trim(t))), lambda t: t != ""))


TAG_EXPERTS_SQL = r"""
WITH t AS (SELECT DISTINCT post_id, translate(unnest(string_split_regex(tags, '[,\s]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag
           FROM posts WHERE parent_id IS NULL),
e AS (SELECT tag, user_id, user_name, count(*)::BIGINT AS answers, sum(score)::BIGINT AS total_score
      FROM t JOIN posts a ON a.parent_id = t.post_id JOIN members ON user_id = a.owner_user_id WHERE tag <> '' GROUP BY ALL),
r AS (SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, user_id)::INT AS position, user_id, user_name, answers, total_score FROM e)
SELECT * FROM r WHERE position <= 10
"""


def tag_experts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every tag, the members whose answers to its questions have the highest
    total score. An answer counts for each tag of its question; scores are added
    up per tag and member before any ranking, and only k of a task's members of a
    tag are shuffled to it."""
    posts = _posts(spark, data_dir)
    tagged = posts.where("parent_id is null and tags is not null").select(F.col("post_id").alias("parent_id"), F.explode(_tags(F.col("tags"))).alias("tag"))
    answers = posts.where("parent_id is not null and owner_user_id is not null").select("parent_id", F.col("owner_user_id").alias("user_id"), "score")
    totals = answers.join(tagged, "parent_id").groupBy("tag", "user_id").agg(F.count(F.lit(1)).alias("answers"), F.sum("score").alias("total_score"))
    named = totals.join(read_table(spark, data_dir, "members").select("user_id", "user_name"), "user_id")
    best = Window.partitionBy("tag").orderBy(F.desc("total_score"), "user_id")
    return named.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "tag", "position", "user_id", "user_name", "answers", "total_score")


QUESTION_TITLE_SHARED_WORD_PAIRS_SQL = r"""
WITH d AS (SELECT post_id, title, list_distinct(list_filter(string_split_regex(title, '\s+'), lambda x: x <> '')) AS w
           FROM posts WHERE title IS NOT NULL)
SELECT a.post_id AS left_post_id, b.post_id AS right_post_id,
       list_sort(list_intersect(a.w, b.w)) AS shared_words, len(list_intersect(a.w, b.w))::INT AS shared_count
FROM d a JOIN d b ON a.post_id <> b.post_id AND a.title <> b.title
WHERE len(list_intersect(a.w, b.w)) >= 3
"""


def question_title_shared_word_pairs(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Ordered pairs of posts with different titles sharing at least three
    distinct words (case and punctuation kept)."""
    pairs = joins.shared_word_pairs(_posts(spark, data_dir), "post_id", "title", min_shared)
    return pairs.select(F.col("left_id").alias("left_post_id"), F.col("right_id").alias("right_post_id"),
                        "shared_words", "shared_count")


def question_title_shared_word_pairs_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    pairs = joins.shared_word_pairs(spark.read.parquet(input_path), "post_id", "title")
    sink_json_lines(pairs, output_path)


# ---- nested documents -------------------------------------------------------

COMMENT_FIELDS = ["comment_id", "user_id", "text", "created_at"]
ANSWER_FIELDS = ["post_id", "owner_user_id", "body", "score", "created_at"]


POSTS_WITH_COMMENTS_SQL = """
SELECT p.post_id, p.parent_id, p.title,
       coalesce(list({'comment_id': c.comment_id, 'user_id': c.user_id, 'text': c.text, 'created_at': c.created_at}
                     ORDER BY c.comment_id, c.created_at) FILTER (WHERE c.comment_id IS NOT NULL), []) AS comments
FROM posts p LEFT JOIN comments c ON c.post_id = p.post_id
GROUP BY p.post_id, p.parent_id, p.title
"""

QUESTIONS_WITH_ANSWERS_SQL = """
SELECT q.post_id, q.owner_user_id, q.title, q.tags,
       coalesce(list({'post_id': a.post_id, 'owner_user_id': a.owner_user_id, 'body': a.body, 'score': a.score,
                      'created_at': a.created_at} ORDER BY a.post_id) FILTER (WHERE a.post_id IS NOT NULL), [])
         AS answers
FROM posts q LEFT JOIN posts a ON a.parent_id = q.post_id
WHERE q.parent_id IS NULL
GROUP BY q.post_id, q.owner_user_id, q.title, q.tags
"""


def posts_with_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    return nesting.nest_children(
        posts.select("post_id", "parent_id", "title"),
        comments.select("post_id", *COMMENT_FIELDS),
        "post_id", "post_id", COMMENT_FIELDS, ["comment_id", "created_at"], "comments")


def posts_with_comments_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with the array of its comments by comment id then time."""
    return posts_with_comments(_posts(spark, data_dir), read_table(spark, data_dir, "comments"))


def posts_with_comments_nested_job(spark: SparkSession, posts_path: str, comments_path: str, output_path: str) -> None:
    """Write one JSON object per post and line, replacing earlier output. A
    post may have any number of comments."""
    sink_nested_json_lines(spark.read.parquet(posts_path).select("post_id", "parent_id", "title"), spark.read.parquet(comments_path),
                           "post_id", "post_id", COMMENT_FIELDS, ["comment_id", "created_at"], "comments", output_path)


def questions_with_answers(posts: DataFrame) -> DataFrame:
    return nesting.nest_self(posts, "post_id", "parent_id", ANSWER_FIELDS, ["post_id"], "answers",
                             ["post_id", "owner_user_id", "title", "tags"])


def questions_with_answers_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with the array of its direct answers by post id."""
    return questions_with_answers(_posts(spark, data_dir))


def questions_with_answers_nested_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write one JSON object per question and line, replacing earlier output. A
    question may have any number of answers."""
    posts = spark.read.parquet(input_path)
    questions = posts.where("parent_id is null").select("post_id", "owner_user_id", "title", "tags")
    sink_nested_json_lines(questions, posts, "post_id", "parent_id", ANSWER_FIELDS, ["post_id"], "answers", output_path)


# ---- threads ----------------------------------------------------------------

THREAD_ACTIVITY_SUMMARY_SQL = """
WITH q AS (SELECT post_id, owner_user_id, created_at FROM posts WHERE parent_id IS NULL),
tp AS (SELECT post_id AS q, post_id, owner_user_id, created_at, 0 AS is_answer FROM q
       UNION ALL
       SELECT p.parent_id, p.post_id, p.owner_user_id, p.created_at, 1 FROM posts p JOIN q ON p.parent_id = q.post_id),
tc AS (SELECT tp.q, c.comment_id, c.user_id, c.created_at FROM comments c JOIN tp ON c.post_id = tp.post_id),
u AS (SELECT q, owner_user_id AS uid FROM tp UNION ALL SELECT q, user_id FROM tc)
SELECT q.post_id,
       (SELECT count(*) FROM tp WHERE tp.q = q.post_id AND is_answer = 1)::BIGINT AS answers,
       (SELECT count(DISTINCT comment_id) FROM tc WHERE tc.q = q.post_id)::BIGINT AS comments,
       (SELECT count(DISTINCT uid) FROM u WHERE u.q = q.post_id)::BIGINT AS participants,
       greatest((SELECT max(created_at) FROM tp WHERE tp.q = q.post_id),
                coalesce((SELECT max(created_at) FROM tc WHERE tc.q = q.post_id), TIMESTAMP '0001-01-01')) AS last_activity
FROM q
"""


def thread_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: direct answers, distinct comments on the question and
    its answers, distinct participants, and the latest post or comment time.

    Thread posts (the question and its direct answers) are mapped to their
    question; comments join them on post id; one aggregate per question
    follows. Adaptive execution splits the comment side of the join when a
    post draws a large share of comments.
    """
    posts = _posts(spark, data_dir)
    q = posts.where(F.col("parent_id").isNull()).select("post_id", "owner_user_id", "created_at")
    qkeys = q.select(F.col("post_id").alias("_qid"))
    answers = posts.where(F.col("parent_id").isNotNull()).join(
        qkeys, F.col("parent_id") == F.col("_qid"), "left_semi")
    thread = (q.select(F.col("post_id").alias("q"), "post_id", "owner_user_id", "created_at",
                       F.lit(False).alias("is_answer"))
              .unionByName(answers.select(F.col("parent_id").alias("q"), "post_id", "owner_user_id", "created_at",
                                          F.lit(True).alias("is_answer"))))
    comments = read_table(spark, data_dir, "comments").where(F.col("post_id").isNotNull())
    tmap = thread.select(F.col("post_id").alias("_tp"), "q")
    tc = comments.join(tmap, comments["post_id"] == tmap["_tp"]).select(
        "q", F.col("comment_id"), F.col("user_id").alias("uid"), "created_at", F.lit(False).alias("is_answer"))
    rows = thread.select("q", F.lit(None).cast("bigint").alias("comment_id"), F.col("owner_user_id").alias("uid"),
                         "created_at", "is_answer").unionByName(tc)
    return rows.groupBy(F.col("q").alias("post_id")).agg(
        F.count_if("is_answer").alias("answers"),
        F.count_distinct("comment_id").alias("comments"),
        F.count_distinct("uid").alias("participants"),
        F.max("created_at").alias("last_activity"))


THREAD_ROOTS_SQL = """
WITH RECURSIVE walk(start, node, depth, path) AS (
  SELECT post_id, post_id, 0, [post_id] FROM posts
  UNION ALL
  SELECT w.start, p.parent_id, w.depth + 1, list_append(w.path, p.parent_id)
  FROM walk w JOIN posts p ON p.post_id = w.node
  WHERE p.parent_id IS NOT NULL AND NOT list_contains(w.path, p.parent_id)
),
last AS (SELECT start, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY start)
SELECT l.start AS post_id,
       CASE WHEN p.post_id IS NOT NULL AND p.parent_id IS NULL THEN l.node END AS root_post_id,
       CASE WHEN p.post_id IS NOT NULL AND p.parent_id IS NULL THEN l.depth END::INT AS depth
FROM last l LEFT JOIN posts p ON p.post_id = l.node
"""

THREAD_DESCENDANTS_SQL = f"""
WITH r AS ({THREAD_ROOTS_SQL})
SELECT root_post_id AS post_id, (count(*) - 1)::BIGINT AS descendants, max(depth)::INT AS max_depth
FROM r WHERE root_post_id IS NOT NULL GROUP BY root_post_id
"""


def thread_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with the question at the top of its reply chain and its
    depth below it; null for chains ending at a missing post or a cycle."""
    roots = threads.resolve_roots(_posts(spark, data_dir).select("post_id", "parent_id"), "post_id", "parent_id")
    return roots.select("post_id", F.col("root_id").alias("root_post_id"), "depth")


def thread_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: posts below it at any depth and the deepest depth."""
    roots = threads.resolve_roots(_posts(spark, data_dir).select("post_id", "parent_id"), "post_id", "parent_id")
    return threads.descendant_counts(roots, "post_id")


THREAD_TRANSCRIPT_SQL = """
WITH RECURSIVE t AS (
  SELECT post_id, post_id AS root_post_id, 0 AS depth FROM posts WHERE parent_id IS NULL
  UNION ALL
  SELECT p.post_id, t.root_post_id, t.depth + 1 FROM posts p JOIN t ON p.parent_id = t.post_id),
r AS (SELECT root_post_id, 'post' AS kind, post_id, NULL::BIGINT AS comment_id, depth, owner_user_id AS user_id, title, body AS text, created_at
      FROM posts JOIN t USING (post_id)
      UNION ALL
      SELECT DISTINCT root_post_id, 'comment', post_id, comment_id, depth, user_id, NULL, text, created_at FROM comments JOIN t USING (post_id))
SELECT root_post_id, row_number() OVER (PARTITION BY root_post_id ORDER BY created_at, kind DESC, post_id, comment_id) AS position,
       kind, post_id, comment_id, depth, user_id, title, text, created_at
FROM r
"""


def thread_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every thread as rows in order of time: its posts of any depth and their
    comments, each comment once. At equal times posts come first, then smaller
    ids. Posts without a root are left out with their comments."""
    posts, comments = _posts(spark, data_dir), read_table(spark, data_dir, "comments")
    roots = thread_root_resolution(spark, data_dir).where("root_post_id is not null")
    said = [posts.select("post_id", F.lit(0).alias("is_comment"), F.lit(None).cast("long").alias("comment_id"), F.col("owner_user_id").alias("user_id"),
                         "title", F.col("body").alias("text"), "created_at"),
            comments.dropDuplicates(["comment_id"]).select("post_id", F.lit(1).alias("is_comment"), "comment_id", "user_id",
                                                           F.lit(None).cast("string").alias("title"), "text", "created_at")]
    rows = said[0].unionByName(said[1]).join(roots, "post_id")
    numbered = ordering.number_within(rows, "root_post_id", ["created_at", "is_comment", "post_id", "comment_id"])
    kind = F.when(F.col("is_comment") == 1, "comment").otherwise("post").alias("kind")
    return numbered.select("root_post_id", "position", kind, "post_id", "comment_id", "depth", "user_id", "title", "text", "created_at")


# ---- tag bin model ----------------------------------------------------------

def question_bin_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions without a usable tag, with the bin (hadoop, hive, hbase or
    pig) a title model trained on the tagged questions predicts for them."""
    from sparkforum.operators import tag_model

    posts = _posts(spark, data_dir)
    model = tag_model.train_tag_model(tag_model.labelled_questions(posts))
    return tag_model.predict_bins(model, tag_model.unlabelled_questions(posts))


# ---- responsiveness ---------------------------------------------------------

QUESTION_RESPONSE_TIMES_SQL = """
WITH q AS (SELECT post_id, created_at FROM posts WHERE parent_id IS NULL),
a AS (SELECT parent_id AS post_id, min(created_at) AS t FROM posts WHERE parent_id IS NOT NULL GROUP BY 1),
c AS (SELECT post_id, min(created_at) AS t FROM comments WHERE post_id IS NOT NULL GROUP BY 1)
SELECT q.post_id, q.created_at, a.t AS first_answer_at, c.t AS first_comment_at,
       floor(date_diff('microsecond', q.created_at, a.t) / 1e6)::BIGINT AS answer_delay_seconds,
       floor(date_diff('microsecond', q.created_at, c.t) / 1e6)::BIGINT AS comment_delay_seconds
FROM q LEFT JOIN a USING (post_id) LEFT JOIN c USING (post_id)
"""


def question_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: when its first direct answer and its first comment
    arrived, and the whole seconds from asking to each (null when there is
    none; negative when the answer predates the question).

    Answers and comments are each reduced to one earliest time per question
    by a partially aggregated group-by before the questions are joined, so
    a question with many replies costs one row per task.
    """
    from sparkforum.functions.time import seconds_between

    p = _posts(spark, data_dir)
    q = p.where(F.col("parent_id").isNull()).select("post_id", "created_at")
    a = (p.where(F.col("parent_id").isNotNull())
          .groupBy(F.col("parent_id").alias("_a")).agg(F.min("created_at").alias("first_answer_at")))
    c = (read_table(spark, data_dir, "comments").where(F.col("post_id").isNotNull())
         .groupBy(F.col("post_id").alias("_c")).agg(F.min("created_at").alias("first_comment_at")))
    j = (q.join(a, q["post_id"] == a["_a"], "left").join(c, q["post_id"] == c["_c"], "left"))
    return j.select("post_id", "created_at", "first_answer_at", "first_comment_at",
                    seconds_between(F.col("created_at"), F.col("first_answer_at")).alias("answer_delay_seconds"),
                    seconds_between(F.col("created_at"), F.col("first_comment_at")).alias("comment_delay_seconds"))
