"""Live price table: each symbol's newest tick, kept current from the topic.

The newest tick of a symbol is a greatest value, so a batch merges with the
stored table by taking the greater of both. Late and repeated messages can
change nothing, and the query needs no state of its own: the table, a row per
symbol, is all there is to remember.

Two copies of the table take turns: a batch reads the copy that the batch before
it wrote and replaces the other one. A batch that fails halfway leaves the
copy it read from whole, and does the same work again after a restart.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from barlake.functions.order import TICK_TIE_BREAK, latest_first_key
from barlake.operators.latest import latest_tick_per_symbol
from barlake.operators.records import tick_records, to_silver_rows
from barlake.plans.reports import silver_as_messages
from barlake.schemas import SILVER, SILVER_COLUMNS
from barlake.session import work_dir
from barlake.sources.tables import stream_table
from barlake.streaming import AVAILABLE_NOW, start
from barlake.streaming.feed import Publisher, folder_publisher

RECEIVED = "received"
"""Marks symbols that got ticks in the batch that wrote the copy."""

STORED = StructType([*SILVER.fields, StructField(RECEIVED, BooleanType())])


def _copy(path: str, batch_id: int) -> str:
    return f"{path}/copy={batch_id % 2}"


def _read(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def merge_latest(stored: DataFrame, ticks: DataFrame) -> DataFrame:
    """Newest tick per symbol of both, with ``received`` true for the symbols that ``ticks`` holds."""
    timed = ticks.where(F.col("event_timestamp").isNotNull())
    both = stored.withColumn(RECEIVED, F.lit(False)).unionByName(timed.withColumn(RECEIVED, F.lit(True)))
    newest = both.groupBy("symbol").agg(
        F.max(latest_first_key("event_timestamp", TICK_TIE_BREAK)).alias("_newest"), F.max(RECEIVED).alias(RECEIVED)
    )
    return newest.select("symbol", *[F.col(f"_newest.{c}").alias(c) for c in SILVER_COLUMNS[1:]], RECEIVED)


def read_latest_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The table of newest ticks; right even while one copy is incomplete."""
    return latest_tick_per_symbol(_read(spark, path).select(*SILVER_COLUMNS))


def start_latest_ticks(
    records: DataFrame, path: str, publish: Publisher, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the table at ``path`` current from topic records. After each batch the newest ticks of those symbols
    that received any are published; a batch repeated after a failure publishes them again."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ticks = to_silver_rows(tick_records(batch, F.col("value").cast("string"), any_symbol=True))
        merge_latest(_read(spark, _copy(path, batch_id - 1)), ticks).write.mode("overwrite").parquet(_copy(path, batch_id))
        publish(silver_as_messages(_read(spark, _copy(path, batch_id)).where(RECEIVED)), batch_id)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer.trigger(**(trigger or {"processingTime": "5 seconds"})), records.sparkSession)


def run_topic_to_latest_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """The table of newest ticks after all of ``tick_topic`` was read as a stream."""
    out = work_dir(spark, "latest_ticks")
    publish = folder_publisher(f"{out}/topic", "latest_ticks")
    start_latest_ticks(stream_table(spark, tables, "tick_topic"), f"{out}/latest", publish, f"{out}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return read_latest_ticks(spark, f"{out}/latest")
