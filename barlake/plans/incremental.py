"""Updates that read only what is new: silver from newly landed messages, the summary from a new day.

Silver remembers each record it holds by a digest. Digests are stored by the day in the
record's own time text, which equal records share, so an update looks only at the
digests of the days that its new messages speak of, and at no earlier payload.

The summary is kept as partial results per day, from which the whole report is put
together. Adding a day replaces that day's partial results, so it counts once however
often it is run.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from barlake.functions.times import utc_date
from barlake.operators.records import distinct_records, malformed_rows, tick_records, to_silver_rows
from barlake.schemas import SILVER, TICK_KEYS
from barlake.session import checkpoint_root, work_dir
from barlake.sources import bronze as bronze_io
from barlake.sources import gold as gold_io
from barlake.sources import silver as silver_io
from barlake.sources.tables import read_table
from barlake.sources.versions import Version, current, publish, read_version

DIGESTS = StructType([StructField("digest", BinaryType()), StructField("day", StringType())])
NO_DAY = "none"


def with_digest(records: DataFrame) -> DataFrame:
    """Add ``digest``, equal for equal records only (nulls and NaN equal themselves), and the ``day`` of the time text."""
    text = F.to_json(F.struct(*TICK_KEYS), {"ignoreNullFields": "false"})
    day = F.regexp_extract(F.coalesce("timestamp", F.lit("")), r"^\d{4}-[01]\d-[0-3]\d", 0)
    return records.withColumn("digest", F.unhex(F.md5(text))).withColumn("day", F.when(day == "", NO_DAY).otherwise(day))


def update_silver(spark: SparkSession, bronze: DataFrame, root: str, until: dt.datetime) -> Version | None:
    """Add the messages landed before ``until``, and not covered by an earlier run, to the silver table at ``root``.

    Rejected payloads go to the run's quarantine. Rows, digests and the covered time become
    visible together. If no message is new, nothing changes.
    """
    checkpoint_root(spark)
    version = current(spark, root)
    landed = F.col("ingest_ts") < F.lit(until)
    if version:
        landed &= F.col("ingest_ts") >= F.lit(dt.datetime.fromisoformat(version.covered))
    fresh = bronze.where(landed)
    if fresh.isEmpty():
        return version
    records = with_digest(distinct_records(tick_records(fresh))).checkpoint()
    if version:
        # One row per day of the calendar at most.
        days = [r.day for r in records.select("day").distinct().collect()]
        known = read_version(spark, root, version, DIGESTS, "digests").where(F.col("day").isin(days))
        records = records.join(known, ["day", "digest"], "left_anti").checkpoint()

    def write(folder: Callable[[str], str]) -> None:
        silver_io.write_silver(to_silver_rows(records), folder("silver"))
        records.select("digest", "day").hint("rebalance", "day").write.partitionBy("day").parquet(folder("digests"))
        bronze_io.write_quarantine(malformed_rows(fresh), folder("quarantine"))

    return publish(spark, root, write, covered=until.isoformat(), add=True)


def read_updated_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_version(spark, root, current(spark, root), SILVER, "silver")


def partial_summary(silver: DataFrame) -> DataFrame:
    """Per symbol and UTC day, what the summary of all days can be put together from."""
    return silver.groupBy("symbol", utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.sum("close").alias("close_sum"),
        F.count("close").alias("closes"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.count("volume").alias("volumes"),
    )


def merged_summary(partial: DataFrame) -> DataFrame:
    """The summary per symbol from partial results; equals that of all rows at once, NaN included."""
    return partial.groupBy("symbol").agg(
        (F.sum("close_sum") / F.nullif(F.sum("closes"), F.lit(0))).alias("avg_closing_price"),
        F.max("high").alias("max_high_price"),
        F.min("low").alias("min_low_price"),
        F.sum("volumes").alias("total_records"),
    )


PARTIAL = "symbol string, close_sum double, closes long, high double, low double, volumes long, day date"


def add_to_summary(new: DataFrame, partial_path: str, report_path: str) -> None:
    """Replace the partial results of the days in ``new`` and publish the summary of all days.

    ``new`` holds all silver rows of its days. Rows without a time form a day of their own.
    """
    spark = new.sparkSession
    rows = partial_summary(new).hint("rebalance", "day")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(partial_path)
    gold_io.write_summary_report(merged_summary(spark.read.schema(PARTIAL).parquet(partial_path)), report_path)


LAST_RUN = dt.datetime(2026, 6, 10, 15, tzinfo=dt.timezone.utc)
NEW_DAY = dt.datetime(2026, 6, 26, tzinfo=dt.timezone.utc)


def run_silver_incremental_update(spark: SparkSession, tables: str) -> DataFrame:
    """Silver built from messages landed before 10 June 2026 15:00 UTC, then updated from those landed since."""
    root, bronze = work_dir(spark, "silver_updates"), read_table(spark, tables, "bronze_ticks")
    for until in (LAST_RUN, dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)):
        update_silver(spark, bronze, root, until)
    return read_updated_silver(spark, root)


def run_gold_summary_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """The summary of all days before 26 June 2026, to which that day and later ones are added."""
    out, silver = work_dir(spark, "summary_updates"), read_table(spark, tables, "silver_ticks")
    time = F.col("event_timestamp")
    for rows in (silver.where(time.isNull() | (time < F.lit(NEW_DAY))), silver.where(time >= F.lit(NEW_DAY))):
        add_to_summary(rows, f"{out}/partial", f"{out}/summary_stats")
    return gold_io.read_summary_report(spark, f"{out}/summary_stats")
