"""Connected groups of integers given as edges, by repeated hooking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import common


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Each vertex with the smallest one of its group: (id, label).  ``edges`` has columns a and b.

    Alternates two steps until nothing changes: link every larger neighbour of a vertex to its smallest neighbour, then
    every smaller one.  Groups collapse into stars in a number of rounds that grows with the logarithm of their size.
    Edges that a round leaves as they were give the same count and hash sum, which ends the loop.
    """
    now = common.saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct())
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
                now.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct())
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = common.saved(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
