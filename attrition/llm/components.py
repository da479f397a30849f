"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: the smallest node that it is connected to.

    Alternates two steps until nothing changes: link the larger neighbours of
    each node to its smallest one, then the smaller ones. Either keeps the
    components and shortens paths, so the number of steps grows with the
    logarithm of the component's size. A node's neighbours are never gathered.
    """
    edges = cut_lineage(_ordered(links))
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = _ordered(larger)
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(_ordered(smaller.unionByName(low.select("a", F.col("m").alias("b")))))
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """A fingerprint by which two sets of edges are told apart."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first())
