"""Schemas of every table the lake reads or writes.

All fields are nullable; producers and the topic enforce nothing.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Keys of one tick message, in the order producers write them.
TICK_KEYS = ("symbol", "timestamp", "open", "high", "low", "close", "volume")
PRICE_KEYS = ("open", "high", "low", "close")
# Extra text keys some producers add to a message.
EXTRA_TEXT_KEYS = ("currency", "feed", "note")

SILVER_COLUMNS = ("symbol", "open", "high", "low", "close", "volume", "event_timestamp")

BAR_HISTORY = StructType(
    [
        StructField("symbol", StringType()),
        StructField("bar_time", TimestampType()),
        StructField("Open", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Close", DoubleType()),
        StructField("Volume", DoubleType()),
    ]
)

WATCHLIST = StructType(
    [StructField("symbol", StringType()), StructField("exchange_tz", StringType())]
)

TICK = StructType(
    [
        StructField("symbol", StringType()),
        StructField("timestamp", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

# Record layout of a topic as a stream reader (Kafka source) delivers it.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

BRONZE = StructType(
    [
        StructField("payload", StringType()),
        StructField("ingest_ts", TimestampType()),
        StructField("ingest_key", StringType()),
        StructField("route_symbol", StringType()),
    ]
)

SILVER = StructType(
    [
        StructField("symbol", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("event_timestamp", TimestampType()),
    ]
)

SILVER_WIDE = StructType(
    SILVER.fields + [StructField(k, StringType()) for k in EXTRA_TEXT_KEYS]
)

GOLD_SUMMARY = StructType(
    [
        StructField("symbol", StringType()),
        StructField("avg_closing_price", DoubleType()),
        StructField("max_high_price", DoubleType()),
        StructField("min_low_price", DoubleType()),
        StructField("total_records", LongType()),
    ]
)

GOLD_DAILY = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("daily_close", DoubleType()),
        StructField("daily_high", DoubleType()),
        StructField("daily_low", DoubleType()),
        StructField("avg_price_7day", DoubleType()),
        StructField("volume", LongType()),
    ]
)

GOLD_DAILY_COLUMNS = tuple(f.name for f in GOLD_DAILY.fields)
