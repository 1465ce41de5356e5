"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node ``a`` the smallest of it and its neighbours, beside each neighbour ``b``."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(lowest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, both long): the smallest node
    that it can reach.

    Each round links the larger neighbours of every node to its smallest one, then the
    smaller ones; stars remain after a number of rounds that grows with the logarithm of the
    longest path.  The edges never leave the cluster."""
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large)
        edges = stored(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
