"""Parsing and validating the raw JSON comment feed.

Each feed row is (file_name, line_no, line). A line is parsed once into a
variant and read against a fixed set of fields; field types are checked
rather than coerced, so ``"12"`` and ``12`` are both a valid id but ``12.0``
or ``"x"`` are not.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkforum.functions.text import is_blank, whole_json
from sparkforum.functions.time import epoch_millis_to_ntz, parse_iso_ntz

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Why a line is quarantined, checked in this order.
REASON_NOT_OBJECT = "not a JSON object"
REASON_BAD_ID = "commentId missing or not an integer"
REASON_BAD_TIME = "no valid createDate or creationDate"


_FIELDS = ("commentId", "postId", "userId", "text", "createDate", "creationDate")


def _integer_field(value: Column, kind: Column) -> Column:
    """An integer given as a JSON integer or as a string of digits."""
    s = F.try_variant_get(value, "$", "string")
    return (F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
             .when((kind == "STRING") & s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint")))


def _string_field(value: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add typed fields, a validity flag and a quarantine reason to feed rows.

    Output columns: file_name, line_no, line, comment_id, post_id, user_id,
    text, created_at, user_key, valid, reason. ``user_key`` is the author as
    text (a string as given, or an integer's digits), used by per-author
    statistics that do not need a valid comment id.

    The line is parsed once; each field is extracted once and its JSON type
    named once, in separate projections, so no step is repeated per use.
    """
    v = whole_json(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    parsed = feed.select("file_name", "line_no", "line", v.alias("_v"))
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    fields = parsed.select(
        "file_name", "line_no", "line", is_object.alias("_obj"),
        *[F.variant_get(F.col("_v"), f"$.{f}", "variant").alias(f"_{f}") for f in _FIELDS])
    kinds = fields.select(
        "*", *[F.schema_of_variant(F.col(f"_{f}")).alias(f"_t_{f}") for f in _FIELDS])

    def val(f: str) -> Column:
        return F.col(f"_{f}")

    def kind(f: str) -> Column:
        return F.col(f"_t_{f}")

    user_str = F.try_variant_get(val("userId"), "$", "string")
    user_key = (F.when(kind("userId").isin(_INTEGER_TYPES), user_str)
                 .when((kind("userId") == "STRING") & ~is_blank(user_str), user_str))
    obj = F.col("_obj")
    typed = kinds.select(
        "file_name", "line_no", "line",
        F.when(obj, _integer_field(val("commentId"), kind("commentId"))).alias("comment_id"),
        F.when(obj, _integer_field(val("postId"), kind("postId"))).alias("post_id"),
        F.when(obj, _integer_field(val("userId"), kind("userId"))).alias("user_id"),
        F.when(obj, _string_field(val("text"), kind("text"))).alias("text"),
        F.when(obj, _integer_field(val("createDate"), kind("createDate"))).alias("_ms"),
        F.when(obj, _string_field(val("creationDate"), kind("creationDate"))).alias("_iso"),
        F.when(obj, user_key).alias("user_key"),
        obj.alias("_is_object"),
    )
    timed = typed.select(
        "file_name", "line_no", "line", "comment_id", "post_id", "user_id", "text",
        F.coalesce(epoch_millis_to_ntz(F.col("_ms")), parse_iso_ntz(F.col("_iso"))).alias("created_at"),
        "user_key", "_is_object")
    reason = (F.when(~F.col("_is_object"), F.lit(REASON_NOT_OBJECT))
               .when(F.col("comment_id").isNull(), F.lit(REASON_BAD_ID))
               .when(F.col("created_at").isNull(), F.lit(REASON_BAD_TIME)))
    return timed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_is_object")


def first_delivery(parsed: DataFrame) -> DataFrame:
    """One row per comment id of the valid lines: its earliest delivery by
    (file_name, line_no).

    A plain aggregate rather than a window, so partial aggregation collapses
    re-deliveries before the shuffle. Invalid lines are masked inside the
    aggregate and empty groups dropped after it: a filter on validity placed
    before it would be pushed below the parsing projections and re-evaluate
    the parse inside the filter.
    """
    fields = F.struct("file_name", "line_no", "post_id", "user_id", "text", "created_at")
    first = F.min(F.when(F.col("valid"), fields)).alias("r")
    return (parsed.groupBy("comment_id").agg(first).where(F.col("r").isNotNull())
                  .select("comment_id", "r.post_id", "r.user_id", "r.text", "r.created_at", "r.file_name",
                          "r.line_no"))


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def ingested_ids(spark: SparkSession, table: str, before_batch: int | None = None) -> DataFrame | None:
    """The comment ids already in a typed comments table, or None when the
    table does not exist yet. With ``before_batch``, only ids written by
    earlier batches (the table is partitioned by ``batch_id``)."""
    done = existing_table(spark, table)
    if done is not None and before_batch is not None:
        done = done.where(F.col("batch_id") < before_batch)
    return None if done is None else done.select("comment_id")


def already_ingested(ids_in_table: DataFrame, batch: DataFrame) -> DataFrame:
    """The ids of ``batch`` already present among ``ids_in_table``.

    A batch's ids are few (a micro-batch is bounded by the files per
    trigger), so Spark broadcasts them at run time; the table is only scanned
    for its id column.
    """
    ids = batch.select("comment_id").distinct()
    return ids_in_table.join(ids, "comment_id", "left_semi")
