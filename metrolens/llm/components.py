"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.reuse import read_twice


def _is_settled(links: DataFrame) -> bool:
    """Whether every link leads from a node with no other link to a root."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that any path leads to, for every node of
    ``links`` (a, b) that has a smaller one in its component. Values are never null.

    In turns, the larger neighbours of each node and then the smaller ones are linked to
    its smallest neighbour, until all links lead to a root. Only minima are grouped, so
    a node with very many links is spread over tasks. Each turn is stored, which cuts
    the lineage."""
    links = read_twice(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not _is_settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low")).select("b", F.least("b", "low").alias("low"))
        large = links.join(least, "b").select("a", F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("l"))
        links = read_twice(small.select("l.a", F.col("l.low").alias("b")).where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
