"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparkforum.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node its component's smallest node.

    ``links`` holds two columns of comparable node ids; direction, repeats,
    self-links and nulls do not matter. Returns (node, component) for each
    node with a link to another one, the smallest nodes included. Every round
    points nodes at the smallest node of their neighbourhood (alternating over
    larger and smaller neighbours), which ends after about log(nodes) rounds.
    Each round is a grouped minimum and a join on tables in the shared folder,
    so no neighbourhood is ever gathered in one place.
    """
    spark = links.sparkSession
    a, b = links.columns
    path = scratch_path(spark, "links")
    (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
     .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
     .distinct().write.parquet(f"{path}/0"))
    state, turn = None, 0
    while True:
        edges = spark.read.parquet(f"{path}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state, turn = now, turn + 1
        _smaller(_larger(edges)).write.parquet(f"{path}/{turn}")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())


def _larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its neighbourhood's minimum."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
