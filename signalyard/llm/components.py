"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.tables import save


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges ``(u, v)`` with ``u > v``.

    Every node links its neighbours (the larger ones, or itself and the
    smaller ones) to its smallest neighbour.  Minima are taken by partial
    aggregation, so a node with very many neighbours is no hot group.
    """
    if larger:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        linked = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        linked = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .union(least.select("u", F.col("m").alias("v"))))
    return linked.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    The component is its smallest node.  Nodes without edges, loops and null
    ends are left out.
    """
    after = save(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct(), "edges")
    before = None
    # A forest of stars is unchanged by both steps.
    while before != (before := after.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first()):
        after = save(_star(_star(after, True), False), "edges")
    return after.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        after.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
