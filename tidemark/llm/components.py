"""Connected components of a link table by alternating large-star and small-star steps.

A large-star step hangs every larger neighbour of a node on the node's smallest neighbour, a small-star step does
the same for the node and its smaller neighbours. The links end as stars around each component's smallest node
after a number of rounds that grows with the logarithm of the component's size, not with its diameter. Smallest
neighbours come from aggregates that are combined before the shuffle, and no neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("at"), F.least("high", "least").alias("least"))
    return (both.where("low > high").join(smallest, F.col("high") == F.col("at"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "at")
    moved = links.join(smallest, F.col("high") == F.col("at")).where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select(F.col("at").alias("high"), F.col("least").alias("low"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, which hangs on none itself."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where(
        "hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (high, low) links that is not the smallest of its component.

    `component` is the smallest node reachable. Links of a node to itself and links with a null end are ignored; a
    node that is absent from the result is its own component. An empty table of links gives an empty result.
    """
    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"),
                         F.col("high").isNotNull().alias("a"), F.col("low").isNotNull().alias("b")
                         ).where("a and b and high <> low").select("high", "low").distinct()
    links = stored(links, "links")
    while not _are_stars(links):
        links = stored(_small_star(_large_star(links)), "stars")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
