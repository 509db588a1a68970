"""Connected components of a distributed edge list by alternating large-star and small-star.

Large-star links every larger neighbour of a node to the smallest id around
it, small-star does the same for the smaller neighbours. Repeated until
nothing changes, each component is a star around its smallest id. Only minima
are grouped, never lists of neighbours, so a node with very many neighbours
is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.corpus import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v``; longs) but the smallest of each
    component, which names it. Loops, repeated edges and nulls are ignored."""
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, before = edges.distinct(), None
    while True:
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = after
