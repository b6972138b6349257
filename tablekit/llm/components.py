"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of each node of an undirected graph.

    ``edges`` has two long columns; loops, repeats and either direction are fine, rows with
    a null are ignored. Returns ``node, component`` for every node with an edge to another
    node; the component is its smallest node. Stars are drawn alternately towards the
    smallest neighbour until nothing changes, which takes about log(n) steps also for long
    chains; each step is a partial aggregate and a join, and is checkpointed.
    """
    a, b = edges.columns
    now = reliable_checkpoint(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b").distinct())
    seen = None
    while True:
        now = reliable_checkpoint(_small_star(_large_star(now)))
        # The sum of hashes tells whether the set of edges is still the same.
        sign = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen = sign
