"""Topic to bronze: land every message raw, exactly once.

The query is stateless: each record becomes one envelope row (payload text,
landing time, label, routing symbol) appended to the bronze JSON folder,
partitioned by routing symbol. The checkpoint holds the source position and
the file sink's log commits each micro-batch once, so any sequence of stops
and restarts lands every record exactly once. A write error fails the query.
Records are hashed by routing symbol (with a small salt, so a busy folder
is shared by a few tasks) before the sink, so a micro-batch writes a few
files per routing folder instead of one per topic partition and folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.layout import spread_by_key
from barlake.session import work_dir
from barlake.sources import bronze as bronze_io
from barlake.sources.tables import read_table, stream_table
from barlake.sources.topic import offset_range
from barlake.streaming import AVAILABLE_NOW, local_state_partitions, start


def start_ingest(
    records: DataFrame,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start landing a stream of topic records in bronze."""
    writer = (
        spread_by_key(bronze_io.land(records), "route_symbol")
        .writeStream.format("json")
        .options(**bronze_io.JSON_OPTIONS)
        .partitionBy("route_symbol")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return start(writer, records.sparkSession, state_partitions, bronze_path)


def backfill_offsets(records: DataFrame, first: int, last: int, bronze_path: str) -> None:
    """Land the records of offsets ``first`` to ``last`` of every partition in
    a bronze folder with the ingest job's rules, appending only."""
    bronze_io.write_bronze(bronze_io.land(offset_range(records, first, last)), bronze_path)


def run_ingest_topic_to_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Land the ``tick_topic`` table, read as a stream, in a new bronze folder."""
    out = work_dir(spark, "ingest")
    query = start_ingest(
        stream_table(spark, tables, "tick_topic"),
        f"{out}/bronze",
        f"{out}/checkpoint",
        AVAILABLE_NOW,
        local_state_partitions(spark),
    )
    query.awaitTermination()
    return bronze_io.read_bronze(spark, f"{out}/bronze")


def run_topic_offset_range_to_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill offsets 10 through 39 of every partition of ``tick_topic``."""
    out = work_dir(spark, "backfill")
    backfill_offsets(read_table(spark, tables, "tick_topic"), 10, 39, f"{out}/bronze")
    return bronze_io.read_bronze(spark, f"{out}/bronze")
