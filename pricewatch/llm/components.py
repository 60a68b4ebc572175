"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, its neighbours ``b`` with the smallest node among them and itself."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (columns ``a`` and ``b``, longs): ``node``, ``component``.

    ``component`` is the smallest node that can be reached. Each step hangs all larger neighbours
    of a node, then all smaller ones, below the smallest; the links end up as stars. The number of
    steps grows with the logarithm of the longest path. A node's links are only ever aggregated
    or joined, never gathered, so one node may hold a large share of them. Without links the
    result is empty; links with a null end or from a node to itself are ignored.
    """
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    down = F.least("a", "b").alias("b")
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), down).distinct())
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = _to_smallest(large)
        links = materialize(small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                            .unionByName(small.select("a", F.col("root").alias("b"))).where("a != b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
