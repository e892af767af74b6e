"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import durable


def _hang_below_lowest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the lowest node next to it (itself included).

    ``edges`` holds (a, b) with a > b. With ``larger_only`` each node's larger
    neighbours are linked, otherwise the node itself and its smaller ones. The
    minimum comes from a map-side-combined aggregation joined back, so a node
    with very many neighbours is never gathered into one task.
    """
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(flipped) if larger_only else edges
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = around.join(lowest, "a")
    if larger_only:
        out = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge list (a, b); component is the smallest node reachable.

    Alternating star contraction: each round links larger neighbours, then
    smaller ones, to the lowest node around them. The edge set ends as stars
    around the components' smallest nodes after a number of rounds that grows
    with the logarithm of the longest chain; rounds go on until nothing changes.
    Self links keep a node as a component of its own; null ends are ignored.
    """
    pairs = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    start = durable(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    stars = start.where(F.col("a") != F.col("b"))
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        stars = durable(_hang_below_lowest(_hang_below_lowest(stars, True), False))
    nodes = start.select(F.col("a").alias("node")).union(start.select("b")).distinct()
    return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("low")), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))
