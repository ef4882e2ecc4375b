"""Resolve parent chains of any length by pointer jumping.

Each round joins every unresolved node with the state of the node its chain
has reached so far, which doubles the resolved length of every chain. A chain
of length L therefore needs about log2(L) rounds, each one a distributed
join; lineage is cut with ``checkpoint()`` after every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.lake import ensure_checkpoint_dir


def resolve_roots(nodes: DataFrame, node: str, parent: str, label: str, sep: str = " > ") -> DataFrame:
    """Root, depth and root-to-node path of every node.

    ``nodes`` has one row per node with its parent id (NULL at a root) and a
    label. Output columns: node, root_id, depth (parent steps taken, 0 at a
    root) and path (labels from root to node joined by ``sep``). A chain that
    reaches a missing parent id, or runs into a cycle, gives NULL root, depth
    and path.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    state = nodes.select(
        F.col(node).alias("node"),
        F.col(node).alias("top"),
        F.col(parent).alias("up"),
        F.lit(0).alias("depth"),
        F.col(label).cast("string").alias("path"),
        F.lit(False).alias("broken"),
    ).checkpoint()
    n = state.count()
    # Acyclic chains have at most n nodes, so after this many doublings every
    # chain is resolved; anything still pending is caught in a cycle.
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        pending = state.filter(F.col("up").isNotNull() & ~F.col("broken"))
        if pending.limit(1).count() == 0:
            break
        w = state.select(
            F.col("node").alias("w_node"), F.col("top").alias("w_top"), F.col("up").alias("w_up"),
            F.col("depth").alias("w_depth"), F.col("path").alias("w_path"), F.col("broken").alias("w_broken"),
        )
        jumped = pending.join(w, pending["up"] == w["w_node"], "left").select(
            "node",
            F.coalesce("w_top", "top").alias("top"),
            F.when(F.col("w_node").isNull(), F.col("up")).otherwise(F.col("w_up")).alias("up"),
            (F.col("depth") + 1 + F.coalesce("w_depth", F.lit(0))).alias("depth"),
            F.when(F.col("w_node").isNull(), F.col("path"))
            .otherwise(F.concat_ws(sep, F.col("w_path"), F.col("path"))).alias("path"),
            (F.col("w_node").isNull() | F.col("w_broken")).alias("broken"),
        )
        done = state.filter(F.col("up").isNull() | F.col("broken"))
        state = done.unionByName(jumped).checkpoint()
    ok = F.col("up").isNull() & ~F.col("broken")
    return state.select(
        "node",
        F.when(ok, F.col("top")).alias("root_id"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        F.when(ok, F.col("path")).alias("path"),
    )
