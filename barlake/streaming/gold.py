"""Gold kept current by streams over silver (or straight from the topic).

The summary is a streaming aggregate with one state row per symbol; in
complete mode every trigger publishes the whole summary, replacing the
report. No watermark is set, so a late row changes its symbol's summary
whenever it arrives.

The daily table is a streaming aggregate per symbol and date in update
mode. Each micro-batch carries the days whose values changed; those rows
replace their old versions in gold/daily, and the moving average is
recomputed for the changed dates and the six days after each, the only
rows a change can move. The merge replaces whole date partitions and
depends only on the batch, so replaying a batch after a failure gives the
same table.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from barlake.functions.order import TICK_TIE_BREAK, latest_first_key
from barlake.operators.daily import moving_average, tick_date
from barlake.operators.records import distinct_records, tick_records
from barlake.operators.summary import symbol_summary
from barlake.schemas import GOLD_DAILY
from barlake.session import checkpoint_root, work_dir
from barlake.sources import gold as gold_io
from barlake.sources.tables import stream_table
from barlake.streaming import AVAILABLE_NOW, local_state_partitions, start

log = logging.getLogger(__name__)

TICKS = "ticks"
"""Rows that a day's values come from. Gold daily's files keep it beside its columns, so that a batch can tell how many it added."""

COUNTED = StructType([*GOLD_DAILY.fields, StructField(TICKS, LongType())])
METRICS = ("changed_days", "late_days", "late_rows")


def start_summary_stream(
    silver: DataFrame,
    report_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish the full per-symbol summary as the CSV report after each trigger."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        gold_io.write_summary_report(batch, report_path)

    writer = (
        symbol_summary(silver)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    return start(writer, silver.sparkSession, state_partitions)


def topic_summary(records: DataFrame) -> DataFrame:
    """Per-symbol summary straight from topic records: decode, keep each
    record once (no watermark, so late copies are still recognised), then
    summarise with an empty symbol counted as null."""
    distinct = distinct_records(tick_records(records, F.col("value").cast("string"), any_symbol=True))
    return symbol_summary(distinct.withColumn("symbol", F.nullif(F.col("symbol"), F.lit(""))))


def start_topic_summary_stream(
    records: DataFrame,
    report_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish the per-symbol summary of the topic's distinct records after each trigger."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        gold_io.write_summary_report(batch, report_path)

    writer = (
        topic_summary(records)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    return start(writer, records.sparkSession, state_partitions)


def daily_state(silver: DataFrame, zone: str | None = None) -> DataFrame:
    """Streaming per-(symbol, date) aggregate: the day's extremes and its
    latest snapshot. Dates are UTC unless ``zone`` names an IANA zone."""
    rows = silver.where(F.col("event_timestamp").isNotNull()).withColumn("date", tick_date(zone))
    days = rows.groupBy("symbol", "date").agg(
        F.max("high").alias("daily_high"),
        F.min("low").alias("daily_low"),
        F.max(latest_first_key("event_timestamp", TICK_TIE_BREAK)).alias("_last"),
        F.count("*").alias(TICKS),
    )
    return days.select(
        "symbol",
        "date",
        F.col("_last.close").alias("daily_close"),
        "daily_high",
        "daily_low",
        F.col("_last.volume").alias("volume"),
        TICKS,
    )


def _read_daily_or_empty(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COUNTED).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], COUNTED)


# Most distinct dates one micro-batch may touch before the merge stops
# pruning gold/daily by date and joins instead.
MERGE_DATE_LIMIT = 5_000


def merge_daily(spark: SparkSession, changed: DataFrame, daily_path: str, days: int = 7) -> dict:
    """Merge changed daily rows into gold/daily and refresh the averages they move.

    Only the date partitions a change can affect are read and replaced:
    the changed dates, the ``days - 1`` dates after each (whose averages
    move) and the ``days - 1`` dates before those (which the averages read).
    Returns counts for the batch: ``changed_days``, ``late_days`` (changed days
    older than the newest day already published) and ``late_rows``, the rows that
    late days gained.
    """
    # The merge reads the changes several times; kept, the stateful stage runs once.
    changed = changed.select("symbol", "date", "daily_close", "daily_high", "daily_low", "volume", TICKS).checkpoint(eager=True)
    current = _read_daily_or_empty(spark, daily_path)
    newest = current.agg(F.max("date").alias("d")).first()["d"]
    touched = changed.select("date").distinct()
    if touched.limit(MERGE_DATE_LIMIT + 1).count() <= MERGE_DATE_LIMIT:
        dates = sorted(r.date for r in touched.collect())
        target_dates = sorted({d + dt.timedelta(days=k) for d in dates for k in range(days)})
        input_dates = sorted({d - dt.timedelta(days=k) for d in target_dates for k in range(days)})
        kept = current.where(F.col("date").isin(input_dates))
        targets = spark.createDataFrame([(d,) for d in target_dates], "date date")
    else:
        targets = touched.select(F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date")).distinct()
        inputs = targets.select(F.explode(F.sequence(F.date_sub("date", days - 1), "date")).alias("date")).distinct()
        kept = current.join(inputs, "date", "left_semi")
    kept = kept.drop("avg_price_7day")
    earlier = kept.select(F.col("symbol").alias("_symbol"), F.col("date").alias("_date"), F.col(TICKS).alias("_ticks"))
    gained = changed.join(earlier, F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("date") == F.col("_date")), "left")
    late = F.col("date") < F.lit(newest)
    stats = gained.agg(
        F.count(F.lit(1)).alias("changed_days"),
        F.count(F.when(late, F.lit(1))).alias("late_days"),
        F.coalesce(F.sum(F.when(late, F.col(TICKS) - F.coalesce("_ticks", F.lit(0)))), F.lit(0)).alias("late_rows"),
    ).first()
    kept = kept.join(
        changed.select("symbol", "date"),
        on=[kept["symbol"].eqNullSafe(changed["symbol"]), kept["date"] == changed["date"]],
        how="left_anti",
    )
    merged = kept.unionByName(changed)
    refreshed = moving_average(merged, days).join(targets, "date", "left_semi")
    # The output folder is also an input: cut the lineage before replacing it.
    refreshed = refreshed.checkpoint(eager=True)
    gold_io.replace_daily_dates(refreshed, daily_path)
    return {name: stats[name] for name in METRICS}


def start_daily_stream(
    silver: DataFrame,
    daily_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    metrics_path: str | None = None,
    state_partitions: int | None = None,
    zone: str | None = None,
) -> StreamingQuery:
    """Keep gold/daily current from a silver stream, late rows included;
    ``zone`` dates the rows in an IANA zone instead of UTC.

    With ``metrics_path``, each micro-batch also records how many days it
    changed, how many of those were older than the newest day already
    published, and how many late rows reopened them. Each batch has a folder; one
    that is repeated after a failure finds its rows counted and keeps its first record.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch's session carries the query's own settings.
        spark = batch.sparkSession
        checkpoint_root(spark)
        stats = merge_daily(spark, batch, daily_path)
        log.info("gold daily batch %s: %s", batch_id, stats)
        if metrics_path is not None:
            record = spark.createDataFrame(
                [(batch_id, *stats.values())], f"batch_id long, {', '.join(f'{name} long' for name in METRICS)}"
            )
            record.write.mode("ignore").parquet(f"{metrics_path}/batch={batch_id}")

    writer = (
        daily_state(silver, zone)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    return start(writer, silver.sparkSession, state_partitions)


def run_gold_summary_stream(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "summary_stream")
    q = start_summary_stream(
        stream_table(spark, tables, "silver_ticks"),
        f"{out}/summary_stats",
        f"{out}/checkpoint",
        AVAILABLE_NOW,
        local_state_partitions(spark),
    )
    q.awaitTermination()
    return gold_io.read_summary_report(spark, f"{out}/summary_stats")


def run_topic_to_gold_summary_stream(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "topic_summary_stream")
    q = start_topic_summary_stream(
        stream_table(spark, tables, "tick_topic"),
        f"{out}/summary_stats",
        f"{out}/checkpoint",
        AVAILABLE_NOW,
        local_state_partitions(spark),
    )
    q.awaitTermination()
    return gold_io.read_summary_report(spark, f"{out}/summary_stats")


def run_gold_daily_stream(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "daily_stream")
    q = start_daily_stream(
        stream_table(spark, tables, "silver_ticks"),
        f"{out}/daily",
        f"{out}/checkpoint",
        AVAILABLE_NOW,
        metrics_path=f"{out}/metrics",
        state_partitions=local_state_partitions(spark),
    )
    q.awaitTermination()
    return gold_io.read_daily(spark, f"{out}/daily")
