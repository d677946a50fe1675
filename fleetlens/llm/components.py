"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang every neighbour ``b`` of a node ``a`` on the smallest of them and ``a`` itself.

    The smallest neighbour is aggregated and joined back, so the neighbours of
    a node are never gathered in one place.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member ``root`` of the component of every ``node`` that isn't a root itself.

    ``edges`` has two integer columns ``a`` and ``b``; its direction, repeats
    and loops don't matter. Rounds of large-star and small-star turn each
    component into a star around its smallest node; their number grows with the
    logarithm of the longest chain. Each round is written to the shared folder.
    """
    known, edges = None, stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .distinct(), "edges")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = state
        large = _to_smallest(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        hung = _to_smallest(large)
        small = hung.select("a", F.col("low").alias("b")).union(hung.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(small.where("a != b").distinct(), "edges")
