"""Line-oriented scans and sinks: text, JSON lines, key/value text,
delimited text, named outputs and key/value staging."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from sparkforum.functions.text import whole_json
from sparkforum.functions.time import epoch_millis_to_ntz, parse_iso_ntz

#: How times are written in JSON: to the microsecond.
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``, as ``value``."""
    return spark.read.text(path)


def scan_placed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of all files at any depth below ``folder``, an absolute path
    or URL: ``file_name`` (the path below the folder), ``place`` and ``line``.

    Only a line feed ends a line. Spark reads a large file in blocks, in several
    tasks, so a line's number is not known yet; ``place`` says in which block it
    lies and orders the lines of a block. Store the rows, then use
    ``number_lines``. Files whose name begins with ``_`` or ``.`` are skipped.
    """
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root = re.sub(scheme, "", folder).rstrip("/")
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    # Spark gives the path as a URL, in which a plus sign stands for itself.
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), scheme, "")
    return lines.select(F.substring(path, len(root) + 2, 1 << 30).alias("file_name"),
                        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
                        F.col("value").alias("line"))


def number_lines(stored: DataFrame, place: str = "place") -> DataFrame:
    """Replace the ``place`` of stored lines by their number in the file, from 1.

    The lines of each block are counted, and a line follows all those of its
    file's earlier blocks. The result doesn't depend on how files were cut.
    """
    block, row = F.col(f"{place}.block"), F.col(f"{place}.row")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (stored.groupBy("file_name", block.alias("block")).agg(F.count(F.lit(1)).alias("lines"), F.min(row).alias("first"))
              .select("file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    placed = stored.withColumn("block", block).join(blocks, ["file_name", "block"])
    return placed.withColumn(place, row + F.col("shift")).select(stored.columns)


def scan_json_lines(spark: SparkSession, path: str, schema: StructType, on_bad: str = "drop") -> DataFrame:
    """Typed rows from JSON lines, read leniently against a fixed schema.

    Every field is first read as text and then cast, so a quoted number
    (``"12"``) fills a numeric field; ``TIMESTAMP_NTZ`` fields accept
    ``yyyy-MM-ddTHH:mm:ss.SSS``, ``yyyy-MM-dd`` or epoch milliseconds (read
    as UTC). A value that does not cast is null. Lines that are not JSON
    objects are dropped (``on_bad="drop"``) or stop the job (``"fail"``).
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    lines = spark.read.text(path)
    if on_bad == "fail":
        parsed = lines.select(F.from_json("value", text_schema, {"mode": "FAILFAST"}).alias("_j"))
    else:
        is_object = F.coalesce(F.schema_of_variant(whole_json(F.col("value"))).startswith("OBJECT"), F.lit(False))
        parsed = (lines.select("value", is_object.alias("_ok")).where("_ok")
                       .select(F.from_json("value", text_schema).alias("_j")))
    return parsed.select(*[_lenient_cast(F.col("_j")[f.name], f.dataType).alias(f.name) for f in schema.fields])


def _lenient_cast(c, data_type):
    if isinstance(data_type, TimestampNTZType):
        millis = F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("bigint"))
        return F.coalesce(epoch_millis_to_ntz(millis), parse_iso_ntz(c))
    if isinstance(data_type, StringType):
        return c
    return c.try_cast(data_type)


def scan_key_value_text(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Lines split at the first separator into ``key`` and ``value``; a line
    without the separator is all key."""
    parts = F.split(F.col("value"), _quote_regex(sep), 2)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value")
    )


def scan_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Typed columns from delimited lines, without header, inference or quotes:
    a quotation mark is a character like any other."""
    return spark.read.schema(schema).option("sep", sep).option("header", "false").option("quote", "").csv(path)


def sink_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write each row as one line of its columns joined by ``sep``, replacing
    earlier output. Nulls are written as empty fields."""
    cols = [F.coalesce(df[f"`{c}`"].cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *cols).alias("value")).write.mode("overwrite").text(path)


def sink_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row and line, nested fields included,
    replacing earlier output. Times have microseconds."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("timestampNTZFormat", NTZ_FORMAT).json(path)


def sink_nested_json_lines(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str, fields: Sequence[str],
                           order_by: Sequence[str], into: str, path: str) -> None:
    """Write one JSON object per parent and line, with the array of its
    children's ``fields`` as ``into``, replacing earlier output.

    A document is never built in memory. Its opening, each child and its end are
    rows of their own, sorted by Spark, which spills to disk, and written one
    after another with a space between them. So a parent may have more children
    than fit a row or a task's memory; its line is still written by one task.

    Children are ordered by ``order_by``, repeated ones stay, and those whose key
    is null or no parent's are left out. Parents without children get ``[]``.
    Of parents with the same key, one counts; those without a key are left out.
    """
    options = {"ignoreNullFields": "false", "timestampNTZFormat": NTZ_FORMAT}
    opening = F.regexp_replace(F.to_json(F.struct(*parents.columns), options), r"\}\z", f',"{into}":[')
    ends = F.explode(F.array(F.struct(F.lit(0).alias("kind"), opening.alias("text")), F.struct(F.lit(2).alias("kind"), F.lit("]}").alias("text"))))
    order = [f"order{i}" for i in range(len(order_by))]
    kids = children.where(F.col(child_key).isNotNull()).select(
        F.col(child_key).alias("key"), F.lit(1).alias("kind"), F.to_json(F.struct(*fields), options).alias("text"),
        *(F.col(c).alias(o) for c, o in zip(order_by, order)))
    unique = parents.dropDuplicates([parent_key]).where(F.col(parent_key).isNotNull())
    pieces = unique.select(F.col(parent_key).alias("key"), ends.alias("end")).select("key", "end.*").unionByName(kids, allowMissingColumns=True)
    by_document = Window.partitionBy("key").orderBy("kind", *order, "text")
    pieces = pieces.withColumn("before", F.lag("kind").over(by_document)).withColumn("known", F.min("kind").over(by_document) == 0).where("known")
    # A line feed before every document but a file's first, whose row is number 0 of its task.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    start = F.when(F.col("kind") == 0, F.when(first, "").otherwise("\n")).when((F.col("kind") == 1) & (F.col("before") == 1), ",").otherwise("")
    (pieces.select(F.concat(start, "text").alias("value")).write.mode("overwrite")
     .option("lineSep", " ").option("maxRecordsPerFile", 0).text(path))


def sink_named_outputs(df: DataFrame, path: str, route: str, names: Iterable[str]) -> dict[str, int]:
    """Write every row into the output named by its ``route`` column, in one
    pass, one folder per name, replacing earlier output.

    Returns the rows written per expected name, counted while writing.
    """
    names = list(names)
    obs = Observation("named_outputs")
    counted = df.observe(
        obs,
        *[F.count_if(F.col(route) == F.lit(n)).alias(n) for n in names],
        F.count(F.lit(1)).alias("__all__"),
    )
    counted.write.mode("overwrite").partitionBy(route).parquet(path)
    got = obs.get
    return {n: int(got[n]) for n in names}


def stage_key_value(df: DataFrame, path: str, key: str) -> DataFrame:
    """Stage rows as (key, value) pairs, the value being the whole row as a
    struct, and read the staged copy back."""
    df.select(F.col(key).alias("key"), F.struct(*df.columns).alias("value")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
