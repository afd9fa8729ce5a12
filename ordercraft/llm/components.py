"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge.

    ``edges`` has the columns ``a`` and ``b``.  Each round links all larger neighbours of a node to
    its smallest one, then all smaller neighbours; the graph shrinks to stars in a number of rounds
    that grows with the logarithm of its size.  Every round is written to shared storage.
    """

    def checksum(df: DataFrame) -> tuple:
        mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
        return tuple(df.agg(F.count(F.lit(1)), F.sum(mixed)).first())

    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("low"))

    graph = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    before = None
    while (now := checksum(graph)) != before:
        before = now
        both = graph.union(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(smallest(both), "a")
            .filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        # Every node here points to smaller ones only; it and they now point to the smallest of them.
        low = smallest(large)
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        graph = stored(small.union(low.select("a", F.col("low").alias("b"))).distinct(), "graph")
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        graph.select("b", "b").distinct()
    )
