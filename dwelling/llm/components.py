"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelling.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: each node hangs its larger neighbours, then
    its smaller ones, under the smallest node in reach. Every step is a grouped minimum and a
    join, so a node with very many links is combined before the shuffle and split in the join.
    Links from a node to itself add nothing; with no links the result is empty.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    def finished(pairs: DataFrame) -> bool:
        """Whether every node hangs directly under one that hangs nowhere."""
        inner = pairs.join(pairs.select(F.col("a").alias("b")), "b", "left_semi")
        several = pairs.groupBy("a").count().where("count > 1")
        return inner.isEmpty() and several.isEmpty()

    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not finished(links):
        both = links.union(links.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where("a > b").distinct(), "links")
        lows = smallest(large)
        small = (large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lows.select("a", F.col("low").alias("b"))))
        links = materialize(small.where("a > b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
