"""Connected components of a graph of links, without gathering it anywhere.

Alternating large-star and small-star steps: each step points nodes at the
smallest node they see, until every component is a star around its smallest
member.  A hub's links are folded to a minimum before they are shuffled, so a
component that holds much of the graph is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest one around it."""
    seen = _both_ways(links)
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (seen.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    others = down.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.union(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` holds pairs of long ids ``a, b`` in any order; repeated pairs
    and links of a node to itself change nothing.

    Returns ``node, component`` for every node linked to another one, where
    ``component`` is the smallest id that can be reached.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if sums == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = sums
