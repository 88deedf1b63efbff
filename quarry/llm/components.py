"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each row of ``edges`` (``a``, ``b``) with ``least``, the smallest of ``a`` and all its
    partners. The minima are written down, so the join can split a node with very many edges."""
    least = cut_lineage(edges.groupBy("a").agg(F.min("b").alias("b"))
                        .select("a", F.least("a", "b").alias("least")))
    return edges.join(least, "a")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable, ``component``, for every node of ``links``
    (columns ``a`` and ``b`` of one type; nodes that are linked to themselves only may be left
    out). An empty table gives an empty one.

    Alternates two steps until nothing changes: every node hands its larger partners to its
    smallest one, then its smaller partners. The number of edges never grows, and long chains
    shrink to stars in a logarithmic number of rounds.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _to_smallest(cut_lineage(large))
        edges = cut_lineage(small.select("a", F.col("least").alias("b")).union(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct())
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
