"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.scratch import saved


def _all_stars(edges: DataFrame) -> bool:
    """Whether each component is its smallest node with one edge from every other.

    ``edges`` has each edge from its larger node ``a`` to its smaller one ``b``.
    """
    up = edges.where("a > b")
    ends = up.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        up.select("b", F.lit(0), F.lit(1)))
    # A node may have one way up or any number of ways down, not both.
    loose = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return loose.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a long, b long): (node, component).

    A component is named by its smallest node. Large-star and small-star steps alternate
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until all
    components are stars, which takes a number of steps logarithmic in the longest path. Each
    step takes minima, combined before the shuffle, and joins that adaptive execution can
    split, so a node with very many neighbours is no task of its own. No edges give no rows; loops and
    repeated edges change nothing, a loop's node appears.
    """
    edges = saved(edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"),
    ).distinct(), "edges")
    while not _all_stars(edges):
        # Large star: link every larger neighbour to the node's smallest neighbour or itself.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        linked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = linked.union(edges.where("a = b")).distinct()
        # Small star: link every smaller neighbour and the node to the smallest neighbour.
        least = linked.groupBy("a").agg(F.min("b").alias("m"))
        moved = linked.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = saved(moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
    # A loop may have stayed at a node that has a smaller neighbour, which then names its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).groupBy("node").agg(F.min("component").alias("component"))
