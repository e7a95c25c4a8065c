"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` with the smallest node it can reach.

    ``links`` has two columns of one orderable type, the ends of each link.
    Returns ``node`` and ``component``, one row per node, the smallest node of
    each component included.  An empty table gives an empty result; nulls are
    no nodes.

    Each pass hangs every larger neighbour of a node on the node's smallest
    neighbour, then does the same among the smaller ones (alternating "large
    star" and "small star").  The links of a component become a star after a
    number of passes that grows with the logarithm of its size.  All passes
    are aggregates and joins; only a count and a checksum reach the caller's
    process, and each pass is checkpointed so that plans stay short.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    linked = both.where("near > node").join(least, "node")
    return linked.select(F.col("near").alias("u"), F.col("root").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("root"))
    linked = edges.join(least, "u")
    hung = linked.select(F.col("v").alias("u"), F.col("root").alias("v")).where("u != v")
    return hung.union(least.toDF("u", "v")).distinct()
