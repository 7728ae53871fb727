"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.llm.common import cut_lineage


def checksum(links: DataFrame) -> Row:
    """The number of links and the sum of their hashes, by which two sets of links are told apart."""
    return links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20)")).alias("sum")).first()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has integer columns ``a`` and ``b``; returns ``node``, ``root``.
    Rounds of two steps replace links until every node links to its root
    alone: each node hands its larger neighbours, then its smaller ones, to
    the smallest neighbour. Both keep the components as they are, and the
    number of rounds grows with the logarithm of a component's size. No step
    gathers a node's neighbours, so hubs are no burden to a task.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = cut_lineage(down)
    before = checksum(down)
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        down = cut_lineage(small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select("b", "m")).distinct())
        now = checksum(down)
        if now == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
