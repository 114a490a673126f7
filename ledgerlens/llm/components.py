"""Connected components of a graph given by its links, for graphs of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored


def unsettled(links: DataFrame) -> int:
    """Nodes that have several smaller neighbours, or both smaller and larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")).where("smaller > 1 or smaller + larger > 1").count()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), with the least node as component.

    Every round links each node's larger neighbours to its least neighbour, then its smaller ones, until
    all nodes hang on their least one. Only least values are gathered by node, so a node may have any
    number of links.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while unsettled(now):
        ways = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a")
        small = moved.select("a", F.col("least").alias("b")).union(moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        now = stored(small.distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components of ``parts`` (``node, component``) after ``links`` between any nodes are added."""
    for side in ("a", "b"):
        links = links.join(parts.select(F.col("node").alias(side), F.col("component").alias("part")), side, "left").withColumn(side, F.coalesce("part", side)).drop("part")
    joint = components(links)
    moved = parts.join(joint.select(F.col("node").alias("component"), F.col("component").alias("least")), "component", "left").select("node", F.coalesce("least", "component").alias("component"))
    return moved.union(joint.join(parts, "node", "left_anti").select("node", "component"))
