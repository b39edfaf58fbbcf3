"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, root) for each vertex of ``edges`` (a, b, both long); the vertices of
    a component, and only they, share a root, which is one of them.

    In each round every vertex moves to the neighbour, or itself, that comes
    first in a pseudo-random order, and the links follow. This leaves a fixed
    fraction of the vertices at most, so the rounds grow with the logarithm of
    the graph, whatever its shape.
    """
    links = staged(edges.where("a <> b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("h"), F.col(c).alias("v"))
        move = both.groupBy("a").agg(F.min(first("b")).alias("near")).select(F.col("a").alias("v"), F.least(first("a"), F.col("near"))["v"].alias("root"))
        move = staged(move, "moves")
        rounds.append(move)
        moved = (
            links.join(move.select(F.col("v").alias("a"), F.col("root").alias("x")), "a")
            .join(move.select(F.col("v").alias("b"), F.col("root").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        )
        links = staged(moved.where("a <> b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("v"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("v").alias("root"), F.col("root").alias("last"))
        roots = rounds.pop().join(later, "root", "left").select("v", F.coalesce("last", "root").alias("root"))
    return roots
