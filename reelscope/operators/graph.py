"""Connected components of a large graph with DataFrame joins and aggregates.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Edges are kept as (a, b) with
a > b. Each round needs only a per-node minimum (a grouped aggregate, which
absorbs hub nodes by map-side combining) and a join of edges with it; no node
ever gathers its neighbour list. The edge set shrinks to a star per
component, whose centre is the component's smallest node; that is detected by
checking that no edge points at a node that itself points further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import cut_lineage


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(both.where(F.col("v") > F.col("u")).join(least, "u")
                      .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    leaves = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(leaves.unionByName(least.select("a", F.col("m").alias("b"))))


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``(a, b)``; component is its smallest node."""
    current = cut_lineage(_canonical(edges.select("a", "b")))
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current)))
        pointed_on = current.select(F.col("b").alias("a")).distinct()
        if current.join(pointed_on, "a", "left_semi").limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centres)
