"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def _nearest(pairs: DataFrame) -> DataFrame:
    """Each pair ``(u, v)`` with ``m``, the least of u and all its v; minima combine before the shuffle, and a hot u is split by the join."""
    least = pairs.groupBy("u").agg(F.min("v").alias("_v")).select(F.col("u").alias("_u"), F.least("u", "_v").alias("m"))
    return pairs.join(least, F.col("u") == F.col("_u")).select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges (a, b)``; a component is named by its least node.

    Each round links the larger neighbours of a node to its least neighbour, then
    the smaller ones, which keeps the number of edges and needs about as many
    rounds as the logarithm of the longest path. Every round's edges are written
    to the shared folder. Loops and repeated edges are harmless; rows with a
    NULL end are ignored; without edges the result is empty.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Every u now has larger ones than its v only; all its v and u itself go to the least.
        near = _nearest(large)
        small = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(near.select("u", F.col("m").alias("v")))
        after = stored(small.where("u <> v").distinct(), "edges")
        if _same(edges, after):
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                after.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        edges = after


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether two sets of edges are equal, by count and sum of hashes."""
    total = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return total(before) == total(after)
