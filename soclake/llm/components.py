"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soclake.llm.staging import discard, staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); the component is its smallest node.

    Alternates two steps until the links are stars around their smallest nodes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number of links never grows, and
    the number of passes grows with the logarithm of the longest chain. Every pass is a written table, removed
    after the next one.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        larger = _relinked(both, F.col("other") > F.col("node"))
        discard(edges)
        edges = _relinked(larger.toDF("node", "other"), F.lit(True))
        discard(larger)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())


def _relinked(pairs: DataFrame, moved) -> DataFrame:
    """Link those neighbours of each node that ``moved`` names, and the node, to its smallest neighbour."""
    least = staged(pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least")
    to_least = pairs.where(moved).join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    links = staged(to_least.union(own).where("a > b").distinct(), "links")
    discard(least)
    return links
