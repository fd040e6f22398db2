"""Joins whose hot keys are shared by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1 / 1000
"""A key is hot if it holds more than this share of the rows, so there are fewer than 1,000 hot keys in any table."""

PARTS = 64
"""Tasks that share the rows of one hot key."""


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, in which no combination of ``keys`` stands twice.

    The rows of a hot key are dealt into parts, and the one row of ``table``
    that they need is given to each part; all other rows join as usual. Keys are
    counted before they are shuffled. ``rows`` is read twice, so it should be
    stored. As in any equi-join, null keys match nothing.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    total = F.lit(rows.count())
    hot = F.broadcast(counts.filter(F.col("_rows") > total * HOT_SHARE).select(*keys, F.lit(PARTS).alias("_parts")))
    dealt = rows.join(hot, keys, "left").withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.coalesce("_parts", F.lit(1))).cast("int"))
    given = table.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    return dealt.drop("_parts").join(given.drop("_parts"), [*keys, "_part"], how).drop("_part")
