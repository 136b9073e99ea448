"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.sources.storage import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one, then the smaller ones."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node that it reaches.

    Returns (node, component) without the smallest nodes themselves. Each step
    is stored, so that a lost executor costs one step at most. The number of
    steps grows with the logarithm of the longest chain.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    state = None
    while True:
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state or not new[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
        links = cut_lineage(_star(links))
