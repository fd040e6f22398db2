"""Full refresh: bronze to silver, then the two gold outputs.

Gold reads the silver that was just written, and only after that write has
finished; if silver fails, gold is not touched. Every output is replaced
as a whole, so running the refresh again over the same bronze gives the
same outputs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake.plans.gold import build_daily, build_summary
from barlake.plans.silver import build_silver
from barlake.session import work_dir
from barlake.sources import gold as gold_io
from barlake.sources import silver as silver_io
from barlake.sources.tables import read_table


@dataclass
class LakePaths:
    """Where one lake keeps its layers."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def summary(self) -> str:
        return f"{self.root}/gold/summary_stats"

    @property
    def daily(self) -> str:
        return f"{self.root}/gold/daily"


def full_refresh(spark: SparkSession, bronze: DataFrame, lake: LakePaths) -> int:
    """Rebuild silver from ``bronze``, then the gold summary and daily table.

    Returns the bronze row count seen before deduplication.
    """
    run = build_silver(bronze, lake.silver, lake.quarantine)
    silver = silver_io.read_silver(spark, lake.silver)
    build_summary(silver, lake.summary)
    build_daily(silver, lake.daily)
    return run.bronze_rows


def run_full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Full refresh of a lake built from ``bronze_ticks``; returns the gold
    summary read back from its report."""
    lake = LakePaths(work_dir(spark, "lake"))
    full_refresh(spark, read_table(spark, tables, "bronze_ticks"), lake)
    return gold_io.read_summary_report(spark, lake.summary)
