"""Reachability over an edge list: every (node, ancestor) pair with the fewest hops.

Breadth-first search as a loop of joins: the frontier of pairs found at distance k is joined
with the edges to reach distance k + 1, pairs already known are removed with an anti join,
and each new frontier is checkpointed so the lineage stays short however long the chains
are.  The loop ends when a round finds no new pair; the number of rounds is the longest
shortest path, never a fixed cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_ancestors(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, ancestor, hops) for every ancestor reachable from node by one or more edges.

    A node on a cycle reaches itself.  Repeated edges count once.
    """
    e = edges.select(F.col(src).alias("_e_src"), F.col(dst).alias("_e_dst")).distinct().checkpoint()
    frontier = e.select(
        F.col("_e_src").alias("node"), F.col("_e_dst").alias("ancestor"), F.lit(1).alias("hops")
    ).checkpoint()
    found = frontier
    hops = 1
    while True:
        hops += 1
        step = (
            frontier.join(e, frontier["ancestor"] == e["_e_src"])
            .select("node", F.col("_e_dst").alias("ancestor"))
            .distinct()
        )
        new = step.join(found.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
        new = new.withColumn("hops", F.lit(hops)).checkpoint()
        if new.isEmpty():
            return found
        found = found.unionByName(new).checkpoint()
        frontier = new
