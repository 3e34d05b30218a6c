"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyforge.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is
    named by its smallest node.

    Each pass links every node to the smallest neighbour it knows of, first
    from above, then from below, until only stars remain. The number of passes
    grows with the logarithm of a component's size, and no pass holds more
    edges than the one before. Edges with a null end are left out.
    """
    links = _written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = _written(_link_down(_link_up(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _written(links: DataFrame) -> DataFrame:
    return stored(links, "components")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _link_up(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node goes to the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _link_down(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours go to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
