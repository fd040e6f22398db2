"""Connected components of a graph that no single machine needs to hold.

Alternating large-star and small-star steps point every node at ever smaller
neighbours until all nodes of a component point at its smallest. Each step is a
grouped minimum and a join; the number of steps grows with the logarithm of the
graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links`` (``a``, ``b``) but the roots."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = small.select("a", "low").union(small.filter("b <> low").select("b", "low")).toDF("a", "b").distinct().checkpoint()
        # Done when every node points at one other, which points at none.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
        if ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("low")).filter("out > 1 or out = 1 and low = 0").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
