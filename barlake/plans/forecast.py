"""Forecast of the next daily close, learned from all symbols' earlier days.

A symbol's next logarithmic return is taken to follow its last one along a line,
the same for all symbols. The line is fitted by sums that Spark adds up task by
task, stored as a table of one row, and read back to score later days.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.plans.checks import usable_closes
from barlake.session import work_dir
from barlake.sources.tables import read_table

FIRST_SCORED = dt.date(2026, 6, 1)

LARGEST_CHANGE = 0.1
"""Returns are cut to this size on both sides, so that wrong prices neither bend the line nor carry a forecast away."""


def _cut(change: Column) -> Column:
    # Greatest and least pass over nulls, so an unknown change needs a case of its own.
    return F.when(change.isNotNull(), F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), change)))


def day_pairs(silver: DataFrame) -> DataFrame:
    """Usable days with the close before (``last_close``) and the return that led to it (``momentum``, 0 if unknown)."""
    days = Window.partitionBy("symbol").orderBy("date")
    closes = usable_closes(silver.where("symbol is not null"))
    closes = closes.withColumn("last_close", F.lag("close").over(days)).withColumn("older", F.lag("close", 2).over(days))
    momentum = F.coalesce(_cut(F.log(F.col("last_close") / F.col("older"))), F.lit(0.0))
    return closes.where("last_close is not null").select("symbol", "date", "last_close", "close", momentum.alias("momentum"))


def learn(silver: DataFrame, before: dt.date, model_path: str) -> None:
    """Fit the line on days before ``before`` and store it. Without such days, or if they never move, the last close is the forecast."""
    change = _cut(F.log(F.col("close") / F.col("last_close")))
    known = day_pairs(silver).where(F.col("date") < F.lit(before)).withColumn("change", change)
    slope = F.coalesce(F.try_divide(F.covar_pop("momentum", "change"), F.var_pop("momentum")), F.lit(0.0))
    offset = F.coalesce(F.avg("change") - slope * F.avg("momentum"), F.lit(0.0))
    known.agg(slope.alias("slope"), offset.alias("offset")).write.mode("overwrite").parquet(model_path)


def forecast(silver: DataFrame, since: dt.date, model_path: str) -> DataFrame:
    """Each day's close from ``since`` on beside the stored model's forecast, which uses the symbol's earlier days only."""
    line = silver.sparkSession.read.parquet(model_path).first()
    expected = F.col("last_close") * F.exp(F.lit(line["offset"]) + F.lit(line["slope"]) * F.col("momentum"))
    return day_pairs(silver).where(F.col("date") >= F.lit(since)).select(
        "symbol", "date", "last_close", F.col("close").alias("actual_close"), expected.alias("forecast")
    )


def run_forecast_daily_close(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts for June 2026 on, from a model of all days before."""
    silver, model = read_table(spark, tables, "silver_ticks"), f"{work_dir(spark, 'forecast')}/model"
    learn(silver, FIRST_SCORED, model)
    return forecast(silver, FIRST_SCORED, model)
