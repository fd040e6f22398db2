"""Batch side of the quote feed: what the feed would publish now."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import feed
from barlake.operators.latest import latest_bar_per_symbol
from barlake.sources.tables import read_table
from barlake.sources.topic import write_topic


def publish_latest_ticks(bars: DataFrame, watchlist: DataFrame, bootstrap_servers: str, topic: str) -> DataFrame:
    """Compute the watched symbols' latest ticks and publish them to Kafka."""
    ticks = feed.watched_latest_ticks(bars, watchlist)
    write_topic(feed.ticks_as_messages(ticks), bootstrap_servers, topic)
    return ticks


def run_watched_latest_ticks(spark: SparkSession, tables: str) -> DataFrame:
    return feed.watched_latest_ticks(read_table(spark, tables, "bar_history"), read_table(spark, tables, "watchlist"))


def run_latest_bar_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    return latest_bar_per_symbol(read_table(spark, tables, "bar_history"))


def run_watchlist_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return feed.watchlist_coverage(read_table(spark, tables, "watchlist"), read_table(spark, tables, "bar_history"))
