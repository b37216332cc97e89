"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps turn any graph into stars whose
centre is the component's smallest node, in a number of steps that grows with
the logarithm of its size.  Every step is joins and aggregates over edges; no
component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.join(least, "node").where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    neighbours = (edges.join(least, "node").where(F.col("low") != F.col("least"))
                  .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return neighbours.unionByName(least.select("node", F.col("least").alias("low")))


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node
    that is not itself a root.  ``edges`` has two numeric columns, ``a`` and
    ``b``; self-edges and nulls are ignored."""
    stars = saved(edges.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select("node", F.col("low").alias("root"))
        seen = state
        stars = saved(_small_star(_large_star(stars).distinct()).distinct())
