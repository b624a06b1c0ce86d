"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turbofleet.llm.spread import join_uneven, kept


def _linked_to_smallest(links: DataFrame, larger_only: bool, total: int) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    With ``larger_only`` the node's larger neighbours move, otherwise the node
    itself and its smaller ones.  Alternating the two keeps the components and
    flattens each into a star in few rounds, whatever its shape.
    """
    ends = links.select("a", "b")
    if larger_only:
        ends = ends.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"), F.count("*").alias("_n"))
    moved = join_uneven(ends, smallest, "a", total)
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): root is the smallest node reachable.

    Links from a node to itself and repeated links are ignored, so a node that
    has no others is absent.
    """
    links = kept(links.where("a <> b").distinct())
    total, state = links.count(), None
    while True:
        links = kept(_linked_to_smallest(kept(_linked_to_smallest(links, True, total)), False, total))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
