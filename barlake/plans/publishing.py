"""Publishing gold daily in versions, and what each version changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.daily import gold_daily
from barlake.operators.records import silver_from_payloads
from barlake.plans.incremental import LAST_RUN
from barlake.schemas import GOLD_DAILY
from barlake.session import work_dir
from barlake.sources import gold as gold_io
from barlake.sources.tables import read_table
from barlake.sources.versions import Version, publish, read_version, versions


def publish_daily(silver: DataFrame, root: str) -> Version:
    """Make the complete gold daily table of ``silver`` the current version at ``root``."""
    return publish(silver.sparkSession, root, lambda folder: gold_io.write_daily(gold_daily(silver), folder("data")))


def read_published_daily(spark: SparkSession, root: str, back: int = 0) -> DataFrame:
    """The current gold daily table, or that of ``back`` versions ago; empty if there is none."""
    known = versions(spark, root)
    return read_version(spark, root, known[-1 - back] if back < len(known) else None, GOLD_DAILY)


def daily_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days of ``new`` that ``old`` lacks (``new``) or that have another close or volume there (``corrected``)."""
    a, b = (d.select("symbol", "date", "daily_close", "volume", F.lit(True).alias("there")).alias(name) for d, name in ((old, "a"), (new, "b")))
    both = b.join(a, F.col("a.symbol").eqNullSafe(F.col("b.symbol")) & (F.col("a.date") == F.col("b.date")), "left")
    same = F.col("a.daily_close").eqNullSafe(F.col("b.daily_close")) & F.col("a.volume").eqNullSafe(F.col("b.volume"))
    return both.where(F.col("a.there").isNull() | ~same).select(
        "b.symbol",
        "b.date",
        F.when(F.col("a.there").isNull(), "new").otherwise("corrected").alias("change"),
        F.col("a.daily_close").alias("old_close"),
        F.col("b.daily_close").alias("new_close"),
        F.col("a.volume").alias("old_volume"),
        F.col("b.volume").alias("new_volume"),
    )


def run_gold_daily_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Gold daily published from messages landed before 10 June 2026 15:00 UTC, then from all; returns the changes."""
    root, bronze = work_dir(spark, "gold_versions"), read_table(spark, tables, "bronze_ticks")
    for landed in (bronze.where(F.col("ingest_ts") < F.lit(LAST_RUN)), bronze):
        publish_daily(silver_from_payloads(landed), root)
    return daily_changes(read_published_daily(spark, root, 1), read_published_daily(spark, root))
