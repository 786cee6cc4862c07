"""Connected components of a graph given as edges, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import WorkTables


def _stars(edges: DataFrame) -> DataFrame:
    """Every node linked to the least node of its neighbourhood, seen from each node in turn."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # A node with very many edges is a hot key of this join only, whose partitions can be split.
    return both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the least node of its component.

    Each round links nodes to the least node two steps away, so the number of
    rounds grows with the logarithm of the longest path.
    """
    tables = WorkTables(edges.sparkSession, "components")
    now = tables.save(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    state = None
    while True:
        marks = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if marks == state:
            break
        state = marks
        following = WorkTables(edges.sparkSession, "components")
        now = following.save(_stars(now), "stars")
        tables.drop()
        tables = following
    # Now every node but the roots points to its root.
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
