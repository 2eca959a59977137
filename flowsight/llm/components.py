"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.storage import stored


def contract(links: DataFrame) -> DataFrame:
    """Fewer steps between linked nodes, with the same components.

    ``links`` has two columns of nodes. A node's larger neighbours are hung on its smallest one, then its smaller
    neighbours too. Returns distinct links from ``a`` to a smaller ``b``.
    """
    x, y = links.columns
    links = links.where(F.col(x) != F.col(y))
    both = links.select(F.col(x).alias("a"), F.col(y).alias("b")).unionByName(links.select(F.col(y).alias("a"), F.col(x).alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
             .where("a != b").distinct())
    large = stored(large, "component-links")
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "component-links")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one other node or has nodes hanging on it."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count("*").alias("ends"))
    return nodes.where("up > 1 or (up = 1 and ends > 1)").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of nodes. They are contracted until only stars are left. Rounds grow with the
    logarithm of the longest chain, and no step gathers the neighbours of a node in one place.

    Returns ``node`` and ``component``, also for the smallest nodes themselves.
    """
    edges = contract(links)
    while not _only_stars(edges):
        edges = contract(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
