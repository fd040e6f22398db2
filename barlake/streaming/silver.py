"""Bronze to silver as a stream.

Records are deduplicated by streaming ``dropDuplicates`` over all seven
record values with no watermark: a copy that lands days after the first is
still recognised, so each record is emitted once and late rows are kept.
The state holds one entry per distinct record (RocksDB is the state store
to choose at scale); ``dedup_horizon`` trades exactness for bounded state.

Rows are hashed by symbol before the sink, with a small salt taken from the
task that decoded them, so a busy symbol arriving through many topic
partitions is shared by a few writing tasks while a quiet one stays in one
file per micro-batch. Malformed payloads stream to a
quarantine folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.layout import SALT, spread_by_key, with_salt
from barlake.operators.records import DECODED, malformed_rows, tick_records, to_silver_rows, with_decoded
from barlake.schemas import TICK_KEYS
from barlake.session import work_dir
from barlake.sources import bronze as bronze_io
from barlake.sources import silver as silver_io
from barlake.sources.tables import stream_table
from barlake.streaming import AVAILABLE_NOW, local_state_partitions, start


def silver_rows_within(bronze: DataFrame, horizon: str) -> DataFrame:
    """Silver rows deduplicated only against copies that landed within
    ``horizon`` (for example ``"10 days"``) of the first one.

    The watermark follows landing time (``ingest_ts``), so state holds only
    the records of the last ``horizon``. Landing times grow as rows land, so
    a row is dropped as late only if it carries a landing time more than
    ``horizon`` behind the newest one seen. The price is that a copy landing
    later than the horizon after the first is emitted again.
    """
    decoded = with_decoded(bronze, "payload", malformed=False)
    records = with_salt(decoded.select(*[F.col(f"{DECODED}.{c}").alias(c) for c in TICK_KEYS], "ingest_ts"))
    distinct = records.withWatermark("ingest_ts", horizon).dropDuplicatesWithinWatermark(list(TICK_KEYS))
    return to_silver_rows(distinct.drop("ingest_ts"), carry=(SALT,))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver rows, each record emitted once however far apart its copies land.

    Rows keep the salt of the task that decoded them, so the sink can split a
    busy symbol by where its rows came from rather than by where the
    deduplication shuffle put them.
    """
    records = with_salt(tick_records(bronze))
    return to_silver_rows(records.dropDuplicates(list(TICK_KEYS)), carry=(SALT,))


def start_silver_stream(
    bronze: DataFrame,
    silver_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    trigger: dict | None = None,
    dedup_horizon: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start appending deduplicated silver rows (and quarantined payloads).

    By default every record is emitted once however far apart its copies
    land. ``dedup_horizon`` bounds the deduplication state instead; see
    :func:`silver_rows_within`.
    """
    trig = trigger or {"processingTime": "1 minute"}
    silver = silver_rows(bronze) if dedup_horizon is None else silver_rows_within(bronze, dedup_horizon)
    spark = bronze.sparkSession
    silver_writer = (
        spread_by_key(silver, "symbol")
        .writeStream.format("parquet")
        .partitionBy("symbol")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/silver")
        .trigger(**trig)
    )
    queries = [start(silver_writer, spark, state_partitions, silver_path)]
    if quarantine_path is not None:
        quarantine_writer = (
            malformed_rows(bronze)
            .writeStream.format("json")
            .options(**bronze_io.JSON_OPTIONS)
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .trigger(**trig)
        )
        queries.append(start(quarantine_writer, spark, state_partitions, quarantine_path))
    return queries


def run_bronze_to_silver_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Silver kept by a stream over ``bronze_ticks``, read back at the end."""
    out = work_dir(spark, "silver_stream")
    queries = start_silver_stream(
        stream_table(spark, tables, "bronze_ticks"),
        f"{out}/silver",
        f"{out}/checkpoint",
        f"{out}/quarantine",
        AVAILABLE_NOW,
        state_partitions=local_state_partitions(spark),
    )
    for q in queries:
        q.awaitTermination()
    return silver_io.read_silver(spark, f"{out}/silver")
