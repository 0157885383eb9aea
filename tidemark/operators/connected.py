"""Connected components of a bipartite node-link graph, by merging neighbours and shrinking the graph.

Input edges are (node, link) pairs: two nodes are connected when they share a link, directly or through other
nodes. Links are never expanded into node pairs, so a link shared by a huge number of nodes costs one row per
node rather than a quadratic number of pairs. In each round every group of nodes joins its smallest neighbour,
chains of joins are followed to their ends by doubling, and the graph is reduced to the groups that remain. Within
two rounds a group that still has neighbours has joined another or taken one in, so the number of rounds grows with
the logarithm of the graph's size, not with its diameter. Each step is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def _ends(parents: DataFrame) -> DataFrame:
    """(node, parent) with every parent replaced by the last one of its chain. Parents are never larger than nodes."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        further = parents.join(above, "parent").select("node", F.col("next").alias("parent"), (F.col("next") < F.col("parent")).alias("moved")).checkpoint()
        parents = further.select("node", "parent")
        if further.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node; component is the smallest node id of its component.

    Null links connect nothing, and links of one node only neither.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select("node", "link").distinct().checkpoint()
    components = given.select("node", F.col("node").alias("component")).distinct()
    left = given.where("node is not null and link is not null")
    while True:
        shared = left.groupBy("link").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
        left = left.join(shared.select("link", "least"), "link").checkpoint()
        if left.isEmpty():
            return components
        ends = _ends(left.groupBy("node").agg(F.min("least").alias("parent")).checkpoint())
        components = components.join(ends.withColumnRenamed("node", "component"), "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component")).checkpoint()
        left = left.join(ends, "node").select(F.col("parent").alias("node"), "link").distinct()
