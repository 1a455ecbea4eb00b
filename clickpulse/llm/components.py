"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.staging import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with its component's smallest node.

    Returns ``node, component`` for all nodes that have an edge to another node. Alternates
    the large-star and small-star steps of Kiveris et al. (2014): each step links a node's
    neighbours to its smallest neighbour, so the edges shrink to stars in a number of steps
    that grows with the logarithm of the component's size. No step gathers a component.
    """
    def settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        table = saved(pairs.where(F.col("a") != F.col("b")).distinct())
        state = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        return table, tuple(state)

    # Edges always point from the larger node to the smaller one.
    current, state = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current, after = settle(small.unionByName(lowest.select("a", F.col("low").alias("b"))))
        if after == state:
            break
        state = after
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
