"""Connected components of a large graph with DataFrame joins.

Min-label propagation with pointer jumping: every node starts labelled with
the smallest id among itself and its neighbours; each round (1) takes the
smallest label over each node's edges and (2) replaces a node's label by its
label's label. Labels only decrease and stay inside the component, and the
fixpoint gives every node the smallest id of its component. Pointer jumping
makes long chains converge in a logarithmic number of rounds rather than one
round per hop. No round gathers a component or a neighbour list in one place:
each step is a join or a grouped ``min``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.lake import ensure_checkpoint_dir


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Edges that connect each member of a group to the group's smallest member.

    This links every member of a group with a single edge each instead of
    one per pair, so a hot group costs edges linear in its size.
    """
    pairs = memberships.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct()
    hub = pairs.groupBy("g").agg(F.min("m").alias("hub"))
    return pairs.join(hub, "g").where(F.col("m") != F.col("hub")).select(
        F.col("m").alias("src"), F.col("hub").alias("dst")
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per node that appears in an edge: (node, component = smallest node id)."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed(
        "a", "node"
    ).checkpoint()
    while True:
        # (1) smallest label among the node's neighbours
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("label").alias("nbr")
        )
        step = labels.join(seen.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nbr", "label")).alias("label")
        )
        # (2) pointer jumping: a node adopts its label's label
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        nxt = step.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("label2", "label")).alias("label")
        ).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
