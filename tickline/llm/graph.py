"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the links ``a``-``b``.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest member of its neighbourhood, then each node
    hands its smaller neighbours to the smallest of them.  Every component
    shrinks to a star around its smallest member in a number of rounds that
    grows with the logarithm of its size, and the table of links never grows.
    The smallest neighbour comes from a partial aggregate, so a node with
    very many links is not gathered in one task.  Links of a node with itself
    and with null are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs, before = staged(pairs), None
    while True:
        after = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
        pairs = staged(_to_smallest_of_lower(staged(_larger_to_smallest(pairs))))


def _larger_to_smallest(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_smallest_of_lower(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    rest = pairs.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
