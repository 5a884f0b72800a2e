"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import written


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _lowest(links: DataFrame, node: str, other: str) -> DataFrame:
    """The smallest neighbour of each node, stored so that a join on hot nodes can be split."""
    return written(links.groupBy(F.col(node).alias("n")).agg(F.min(other).alias("low")), "lowest")


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node reachable from it.

    ``links`` has integer columns ``a`` and ``b``. The links are rewired in alternating
    steps: first every larger neighbour of a node is tied to the node's smallest
    neighbour, then every smaller one. Components turn into stars around their smallest
    node in a number of steps that grows with the logarithm of the component size. No
    step holds the neighbours of a node together, and the links never grow in number.
    A table without links gives an empty result.
    """
    links, before = written(_downward(links), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        # A larger neighbour of n follows n to the smallest neighbour of n, if that is below n.
        below = _lowest(links, "a", "b")
        links = written(_downward(
            links.join(below, links["b"] == below["n"], "left").select("a", F.coalesce("low", "b").alias("b"))
        ), "links")
        # The smaller neighbours of a node are tied to the smallest of them.
        below = _lowest(links, "a", "b")
        tied = links.join(below, links["a"] == below["n"])
        links = written(_downward(
            tied.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.a", "l.b")
        ), "links")
