"""Connected components of a large graph, with every step a join or a grouped minimum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them and the node itself.

    Either the neighbours larger than the node move (and keep their own links
    to smaller ones), or the smaller ones and the node.
    """
    around = edges if not larger else edges.union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"), F.col("a").alias("by"))
    if larger:
        moved = moved.where("a > by")
    else:
        moved = moved.unionByName(least.select("a", F.col("m").alias("b"), F.col("a").alias("by")))
    return moved.where("a > b").select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with a smaller neighbour.

    ``edges`` has two long columns ``a`` and ``b``; loops, repeats and null ends
    have no effect. A node that is missing from the result is its own root.
    Each round at least halves long chains, and is checkpointed.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        edges = _towards_minimum(_towards_minimum(edges, larger=True), larger=False).checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
