"""Operational reports over the landing area and silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.records import DECODED, record_columns, with_decoded
from barlake.schemas import SILVER_COLUMNS


def bronze_counts_by_route(bronze: DataFrame) -> DataFrame:
    """Per routing folder: messages landed, first and last landing time."""
    return bronze.groupBy("route_symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def bronze_duplicate_report(bronze: DataFrame) -> DataFrame:
    """Per routing symbol: rows landed, rows rejected as malformed, distinct
    records among the rest, and the duplicates silver drops.

    Two aggregations: the first collapses each (route, record) to a count,
    combining map-side, so a busy route never meets a single reducer with
    all its rows; the second counts those groups per route.
    """
    cols = record_columns()
    decoded = with_decoded(bronze.select("route_symbol", "payload"), "payload")
    per_record = decoded.groupBy(
        "route_symbol",
        F.col(f"{DECODED}.malformed").alias("malformed"),
        *[F.col(f"{DECODED}.{c}").alias(c) for c in cols],
    ).agg(F.count(F.lit(1)).alias("n"))
    per_route = per_record.groupBy("route_symbol").agg(
        F.sum("n").alias("landed"),
        F.coalesce(F.sum(F.when(F.col("malformed"), F.col("n"))), F.lit(0)).alias("rejected"),
        F.count(F.when(~F.col("malformed"), F.lit(1))).alias("records"),
    )
    return per_route.select(
        "route_symbol",
        F.col("landed").cast("long").alias("landed"),
        F.col("rejected").cast("long").alias("rejected"),
        F.col("records").cast("long").alias("records"),
        (F.col("landed") - F.col("rejected") - F.col("records")).cast("long").alias("duplicates"),
    )


def snapshot_time_collisions(silver: DataFrame) -> DataFrame:
    """Symbol and instant pairs that hold more than one distinct silver row,
    with the number of variants, rows, and the close range (NaN ignored)."""
    keyed = silver.where(F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull())
    per_row = keyed.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    finite_close = F.when(~F.isnan("close"), F.col("close"))
    return (
        per_row.groupBy("symbol", "event_timestamp")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").cast("long").alias("rows"),
            F.min(finite_close).alias("min_close"),
            F.max(finite_close).alias("max_close"),
        )
        .where(F.col("variants") >= 2)
    )


def preview(silver: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` silver rows in a repeatable order: symbol by code point,
    then time, prices and volume, all ascending with nulls first and NaN after
    every number. Spark plans this as a per-partition top-n and a merge."""
    order = ["symbol", "event_timestamp", "open", "high", "low", "close", "volume"]
    return silver.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n).select(*SILVER_COLUMNS)


def bronze_landing_lag(bronze: DataFrame, late_after_seconds: int = 12 * 3600) -> DataFrame:
    """Per routing symbol, how long messages took to land after their own time.

    Only rows whose payload decodes and whose time text parses count
    (``timed_rows``). The lag is landing time minus event time in seconds;
    ``late_rows`` counts lags above ``late_after_seconds`` (half a day by
    default). Day bars are stamped at their day's start, so their lag
    includes the trading day itself.
    """
    from barlake.functions.times import parse_instant

    decoded = with_decoded(bronze.select("route_symbol", "ingest_ts", "payload"), "payload", malformed=False)
    timed = decoded.select(
        "route_symbol",
        ((F.unix_micros("ingest_ts") - F.unix_micros(parse_instant(F.col(f"{DECODED}.timestamp")))) / F.lit(1_000_000)).alias("lag"),
    ).where(F.col("lag").isNotNull())
    return timed.groupBy("route_symbol").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.count(F.when(F.col("lag") > F.lit(late_after_seconds), F.lit(1))).alias("late_rows"),
        F.min("lag").alias("min_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def topic_partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: records, first and last offset, offsets missing
    between them, and records whose body repeats an earlier body of the same
    partition (producer retries). Helps choose offset ranges to backfill.

    Bodies are first counted by digest per partition, combining map-side, so a
    busy partition never meets one reducer with all its records.
    """
    per_body = records.groupBy("topic", "partition", F.sha2("value", 256).alias("body")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
        F.count_distinct("offset").alias("offsets"),
    )
    per_partition = per_body.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.count(F.lit(1)).alias("bodies"),
        F.sum("offsets").alias("offsets"),
    )
    return per_partition.select(
        "topic",
        "partition",
        F.col("records").cast("long").alias("records"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets")).cast("long").alias("missing_offsets"),
        (F.col("records") - F.col("bodies")).cast("long").alias("repeated_values"),
    )
