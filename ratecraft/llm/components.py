"""Connected components of large graphs, without gathering any of them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones. The number of
    rounds grows with the logarithm of the longest path. Loops and repeated
    edges change nothing; no edges give no rows.
    """
    def linked(edges: DataFrame, up: bool) -> DataFrame:
        """New (a, b) with a > b: neighbours of each node, tied to the smallest of them."""
        both = edges.union(edges.select("b", "a")) if up else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        tied = both.join(least, "a")
        if up:
            tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        return tied.filter("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = stored(linked(linked(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
