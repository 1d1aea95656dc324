"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two columns of one type that sorts), root being the smallest node it reaches.

    Each pass links all neighbours of a node to the smallest among them, which
    shortens every path by a constant factor, until only stars are left. A pass
    is written to the checkpoint folder, so that a lost executor costs one pass.
    Links of a node to itself and repeated links change nothing; no links, no rows.
    """
    left, right = links.columns
    edges = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    ).where("node != root").distinct().checkpoint()
    state = _digest(edges)
    while state[0]:
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        edges = (
            both.join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest)
            .where("node != root")
            .distinct()
            .checkpoint()
        )
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select("root").distinct()
    return edges.union(roots.select("root", "root"))


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of all rows: equal when a pass changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
