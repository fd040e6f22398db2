"""The periodic latest-bar feed.

Bars stream in from the provider's history; the query keeps, per watched
symbol, the greatest bar (one state row per watched symbol, so state is
bounded by the watchlist). Every trigger (five seconds by default) publishes
the current latest tick of every watched symbol whose latest bar is
usable, as the provider poller did, and replaces the table of latest ticks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.feed import bars_to_ticks, ticks_as_messages, usable
from barlake.operators.latest import latest_bar_per_symbol
from barlake.operators.symbols import only_symbols
from barlake.session import checkpoint_root, work_dir
from barlake.sources.tables import read_table, stream_table
from barlake.sources.topic import write_topic, write_topic_files
from barlake.streaming import AVAILABLE_NOW, local_state_partitions, start

Publisher = Callable[[DataFrame, int], None]


def kafka_publisher(bootstrap_servers: str, topic: str) -> Publisher:
    def publish(messages: DataFrame, batch_id: int) -> None:
        write_topic(messages, bootstrap_servers, topic)

    return publish


def folder_publisher(path: str, topic: str) -> Publisher:
    """Publish to a folder in the topic record layout (no broker needed)."""

    def publish(messages: DataFrame, batch_id: int) -> None:
        write_topic_files(messages, path, topic, batch_id)

    return publish


def start_latest_bar_feed(
    bars: DataFrame,
    watchlist: DataFrame,
    publish: Publisher,
    latest_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the feed; ``latest_path`` always holds the ticks last published."""

    checkpoint_root(bars.sparkSession)

    def emit(latest_bars: DataFrame, batch_id: int) -> None:
        ticks = bars_to_ticks(usable(latest_bars)).checkpoint(eager=True)
        publish(ticks_as_messages(ticks), batch_id)
        ticks.write.mode("overwrite").parquet(latest_path)

    writer = (
        latest_bar_per_symbol(only_symbols(bars, watchlist))
        .writeStream.outputMode("complete")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return start(writer, bars.sparkSession, state_partitions)


def run_latest_bar_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Run the feed over ``bar_history`` read as a stream; returns the ticks
    last published (the published messages sit in a topic folder)."""
    out = work_dir(spark, "feed")
    q = start_latest_bar_feed(
        stream_table(spark, tables, "bar_history"),
        read_table(spark, tables, "watchlist"),
        folder_publisher(f"{out}/topic", "quote_ticks"),
        f"{out}/latest",
        f"{out}/checkpoint",
        AVAILABLE_NOW,
        local_state_partitions(spark),
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/latest").select(
        "symbol", "timestamp", "open", "high", "low", "close", F.col("volume").cast("long")
    )
