import datetime as dt
import json
import os
from barlake.schemas import BAR_HISTORY, BRONZE, SILVER, TOPIC_RECORD
from barlake.sources.topic import read_topic_files
from barlake.streaming import AVAILABLE_NOW
from barlake.streaming.feed import folder_publisher, start_latest_bar_feed
from barlake.streaming.latest import read_latest_ticks, start_latest_ticks
from tests.fixtures import LANDED_AT, bronze_rows

UTC = dt.timezone.utc


def _topic_rows(lines, first_offset=0, partition=3):
    return [
        (None, line.encode(), "quote_ticks", partition, first_offset + i, LANDED_AT, 0) for i, line in enumerate(lines)
    ]


def _drop(spark, rows, schema, folder, name):
    """Add one Parquet file to a folder a file stream watches."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _silver_rows():
    t = dt.datetime(2026, 3, 10, 15, tzinfo=UTC)
    return [
        ("X", 1.0, 2.0, 0.5, 1.5, 10, t),
        ("X", 1.0, 3.0, 0.5, 2.5, 20, t + dt.timedelta(hours=1)),
        ("Y", 1.0, float("nan"), 0.5, 1.0, None, t),
        (None, 1.0, 2.0, 1.0, 1.0, 1, None),
        ("X", 1.0, 2.0, 0.4, 3.5, 30, t + dt.timedelta(days=1)),
        ("X", 1.0, 2.0, 0.4, 4.5, 40, t + dt.timedelta(days=3)),
    ]


def _late_rows():
    t = dt.datetime(2026, 3, 10, 15, tzinfo=UTC)
    return [
        ("X", 1.0, 9.0, 0.1, 7.5, 99, t + dt.timedelta(hours=5)),
        ("X", 1.0, 2.0, 0.4, 6.0, 5, t - dt.timedelta(days=2)),
        ("Y", 1.0, 2.0, 0.5, 2.0, 3, t + dt.timedelta(days=2)),
    ]


def test_latest_bar_feed_publishes_watched_ticks(spark, scratch):
    source = f"{scratch}/bars"
    def stream():
        return spark.readStream.schema(BAR_HISTORY).parquet(f"{source}/*")

    watch = spark.createDataFrame([("QORB", "UTC"), ("VELN", "UTC"), ("TRUX", "UTC")], "symbol string, exchange_tz string")

    def bar(sym, day, close, vol):
        return (sym, dt.datetime(2026, 3, day, tzinfo=UTC), close, close, close, close, vol)

    _drop(spark, [bar("QORB", 16, 194.0, 100.0), bar("VELN", 16, 400.0, 300.0), bar("WIMO", 17, 250.0, 400.0)], BAR_HISTORY, source, "a")
    args = (folder_publisher(f"{scratch}/topic", "quote_ticks"), f"{scratch}/latest", f"{scratch}/ck", AVAILABLE_NOW)
    _run(start_latest_bar_feed(stream(), watch, *args))
    _drop(spark, [bar("QORB", 17, 196.0, 200.9), bar("VELN", 17, 402.0, float("nan"))], BAR_HISTORY, source, "b")
    _run(start_latest_bar_feed(stream(), watch, *args))
    latest = spark.read.parquet(f"{scratch}/latest").collect()
    assert [(r.symbol, r.close, r.volume) for r in latest] == [("QORB", 196.0, 200)]
    messages = [json.loads(r.value.decode()) for r in read_topic_files(spark, f"{scratch}/topic").collect()]
    assert list(messages[0]) == ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
    assert {(m["symbol"], m["volume"]) for m in messages} == {("QORB", 100), ("VELN", 300), ("QORB", 200)}


def test_only_symbols_that_received_ticks_are_published_with_their_newest(spark, scratch):
    def message(symbol, minute, close):
        return json.dumps({"symbol": symbol, "timestamp": f"2026-03-17 10:{minute:02}:00", "close": close})

    source, latest, topic = f"{scratch}/topic", f"{scratch}/latest", f"{scratch}/published"
    batches = [
        [message("A", 5, 1.0), message("B", 5, 2.0), message("", 5, 3.0), "{", message("C", 75, 9.0)],
        [message("A", 4, 7.0), message("A", 4, 7.0)],
        [message(None, 6, 4.0), message("a", 1, 5.0), message("B", 5, 2.0)],
        ["{"],
    ]
    published = []
    for i, lines in enumerate(batches):
        _drop(spark, _topic_rows(lines), TOPIC_RECORD, source, f"f{i}")
        records = spark.readStream.schema(TOPIC_RECORD).parquet(f"{source}/*")
        _run(start_latest_ticks(records, latest, folder_publisher(topic, "latest_ticks"), f"{scratch}/ckpt", AVAILABLE_NOW))
        sent = read_topic_files(spark, topic).where(f"partition = {i}").collect()
        published.append({(m["symbol"], m["close"]) for m in (json.loads(r.value) for r in sent)})
    # An older tick makes its symbol's newest go out again; it never replaces it.
    assert published == [{("A", 1.0), ("B", 2.0), (None, 3.0)}, {("A", 1.0)}, {(None, 4.0), ("a", 5.0), ("B", 2.0)}, set()]
    table = {(r.symbol, r.close) for r in read_latest_ticks(spark, latest).collect()}
    assert table == {("A", 1.0), ("B", 2.0), (None, 4.0), ("a", 5.0)}
