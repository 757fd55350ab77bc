"""Connected components by alternating star contraction.

A step links every neighbour of a node to the least node around it, first the
greater neighbours, then the lesser ones. Paths shrink by a constant factor
each time, so a chain of thousands of nodes takes a few rounds, and the loop
runs until nothing changes. Each step is a grouped minimum and a join with one
row per node, so a node with a huge number of links is no obstacle. Every
round is checkpointed in the session's checkpoint folder, which keeps the plan
short and survives executor loss. Few links are gathered in one task
before each shuffle, since every task that writes a few rows leaves files of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import cut_lineage

#: Links up to which one task writes a step's shuffles.
FEW_LINKS = 200_000


def linked_components(links: DataFrame) -> DataFrame:
    """(node, label) for each node of links (a, b) between different nodes; label is the least node reachable."""
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct()
    stars, before = cut_lineage(stars), None
    while (now := stars.agg(F.count("*"), F.sum(F.hash("node", "label").cast("long"))).first()) != before:
        before = now
        gather = (lambda rows: rows.coalesce(1)) if now[0] <= FEW_LINKS else (lambda rows: rows)
        both = gather(stars.union(stars.select(F.col("label"), F.col("node"))))
        least = both.groupBy("node").agg(F.min("label").alias("m")).withColumn("m", F.least("node", "m"))
        large = gather(both.filter("label > node").join(least, "node").select(F.col("label").alias("node"), F.col("m").alias("label"))).distinct()
        least = large.groupBy("node").agg(F.min("label").alias("m"))
        small = large.join(least, "node").filter("label <> m").select(F.col("label").alias("node"), F.col("m").alias("label"))
        stars = cut_lineage(gather(small.union(least)).distinct())
    return stars.union(stars.select("label", "label").distinct())


def min_label_components(node_keys: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, label): label is the least node of the node's connected component.

    `node_keys` holds (node, key) rows; nodes that share a key are connected. A
    NULL key connects nothing, and every node that appears is in the result.
    """
    edges = node_keys.select(F.col(node).alias("node"), F.col(key).alias("key")).filter("node is not null")
    first = edges.filter("key is not null").groupBy("key").agg(F.min("node").alias("first"))
    found = linked_components(edges.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))
    return edges.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
