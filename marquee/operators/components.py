"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): every round is a grouped minimum and a
join, the number of rounds grows with the logarithm of the component size, and no node's
neighbourhood is ever collected into one row. Each round's edges are checkpointed to the
shared checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = _both_ways(edges).where(F.col("v") <= F.col("u"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.union(centres).where(F.col("a") != F.col("b")).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    return x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the least node reachable from it.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``. Returns
    (node, component). Node values must be orderable and non-NULL.
    """
    e = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    for _ in range(max_rounds):
        large = _large_star(e).checkpoint()
        small = _small_star(large).checkpoint()
        if _same(small, e):
            e = small
            break
        e = small
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    label = _both_ways(e).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.join(label.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
