"""Reply chains: the root of every post and its depth, by pointer jumping.

Each round joins every unresolved post with the current target of its
pointer and jumps to that target's pointer, so a chain of length d resolves
in about log2(d) rounds rather than d. A post resolves when its pointer
reaches a root, and breaks when it reaches a missing parent. When a round
resolves nothing, every post still open lies on or leads into a cycle, and
is broken too. Rounds are checkpointed to the shared checkpoint folder so
the plan does not grow with the number of rounds and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparkforum.session import ensure_checkpoint_dir

OPEN, ROOT, BROKEN = 0, 1, 2


def resolve_roots(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, root_id, depth): the post with null parent at the top of each
    chain and the number of steps to it; both null for chains that reach a
    missing parent or a cycle.

    Only the open frontier is checkpointed each round; posts that resolve
    stay in the checkpoint of the round that resolved them, so the data
    written is about the posts once plus the shrinking frontiers, not the
    whole state every round.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = df.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    start = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.when(F.col("parent").isNull(), ROOT).otherwise(OPEN).alias("status"),
    ).checkpoint()
    done_parts = [start.where(F.col("status") != OPEN)]
    frontier = start.where(F.col("status") == OPEN)
    open_count = frontier.count()
    while open_count:
        known = _union(done_parts + [frontier])
        target = known.select(F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("status").alias("t_status"))
        todo = frontier.alias("a")
        stepped = todo.join(target, F.col("a.ptr") == F.col("t_node"), "left").select(
            F.col("a.node").alias("node"),
            F.coalesce(F.col("t_ptr"), F.col("a.ptr")).alias("ptr"),
            (F.col("a.dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
            F.when(F.col("t_node").isNull(), F.lit(BROKEN)).otherwise(F.col("t_status")).alias("status"),
        ).checkpoint()
        done_parts.append(stepped.where(F.col("status") != OPEN))
        frontier = stepped.where(F.col("status") == OPEN)
        still_open = frontier.count()
        if still_open == open_count:
            frontier = frontier.withColumn("status", F.lit(BROKEN))
            break
        open_count = still_open
    state = _union(done_parts + [frontier])
    resolved = F.col("status") == ROOT
    return state.select(
        F.col("node").alias(id_col),
        F.when(resolved, F.col("ptr")).alias("root_id"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def descendant_counts(roots: DataFrame, id_col: str) -> DataFrame:
    """Per root: posts below it at any depth (itself excluded) and the depth
    of the deepest one (0 when none), from ``resolve_roots`` output."""
    return (roots.where(F.col("root_id").isNotNull())
                 .groupBy(F.col("root_id").alias(id_col))
                 .agg((F.count(F.lit(1)) - 1).alias("descendants"),
                      F.max("depth").cast("int").alias("max_depth")))
