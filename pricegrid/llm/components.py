"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import stored


def _fingerprint(edges: DataFrame):
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("sum(cast(xxhash64(b) as decimal(38, 0)))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge table can reach.

    ``edges`` has two columns of numbers or texts, read as undirected edges; the result has
    ``node`` and ``component`` for every node of an edge between two different
    nodes. The edges are contracted in alternating steps: first every node
    hands its larger neighbours to its smallest one, then every node hands its
    smaller neighbours to the smallest of them, until each component is a star
    around its smallest node. That takes a number of steps that grows with the
    logarithm of the component, not with its diameter.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where("a <> b").distinct(), "component-edges")
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        now = (both.join(least, "a").where("b > a")
               .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        now = stored(now.join(least, "a").where("b <> least")
                     .select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .unionByName(least.withColumnRenamed("least", "b")).distinct(),
                     "component-edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
