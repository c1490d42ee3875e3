"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node that it can reach) for each linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeated links and links of a
    node with itself don't matter, and a link with a null end is ignored. Every step
    points each node's larger neighbours, then its smaller ones, at the smallest node
    around it, so that a component becomes a star in a number of steps that grows with
    the logarithm of its size. Only minima per node are gathered, so a node with very
    many links costs no task more than others.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(edges.where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u <> v").distinct(), "links")
        sums = [F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
        now = edges.agg(F.count("u"), *sums).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
