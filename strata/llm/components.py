"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def _pull_to_minimum(edges: DataFrame) -> DataFrame:
    """Replace each edge (a, b) by (b, m), where m is the least neighbour of a."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return edges.join(least, "a")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do not
    matter. Returns ``node`` and ``component`` for nodes that are not the smallest
    of their component. Large-star and small-star steps alternate until every edge
    points at the smallest node: the number of rounds grows with the logarithm of
    the graph, and no round produces more edges than it was given nodes and edges.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    before, now = None, _signature(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_pull_to_minimum(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        pulled = _pull_to_minimum(large)
        small = (pulled.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(pulled.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct())
        edges = staged(small)
        before, now = now, _signature(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
