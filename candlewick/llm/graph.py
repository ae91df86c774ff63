"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round joins every node to the smallest node in its neighbourhood, first for the
    larger neighbours, then for the smaller ones, which halves distances like pointer
    jumping does.  It ends when all links point straight at the smallest node.  Messages
    for a hub are combined before the shuffle, and every round is stored, so a lost
    executor repeats one round at most.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(below, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(below.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        edges = stored(small, "links")
        # Equal counts and sums of hashes mean that the round changed nothing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
