"""Per-symbol summary over all history (the gold summary report)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symbol_summary(silver: DataFrame) -> DataFrame:
    """One row per symbol (null is its own group).

    ``avg_closing_price`` is the unweighted mean of non-null closes,
    ``max_high_price`` the highest high, ``min_low_price`` the lowest low and
    ``total_records`` the number of rows with a volume: a count, not a sum.
    Spark orders NaN above every number, so one NaN close or high makes the
    mean or maximum NaN while the minimum ignores NaN unless all lows are NaN.
    All four aggregates combine partially before the shuffle.
    """
    return silver.groupBy("symbol").agg(
        F.avg("close").alias("avg_closing_price"),
        F.max("high").alias("max_high_price"),
        F.min("low").alias("min_low_price"),
        F.count("volume").alias("total_records"),
    )
