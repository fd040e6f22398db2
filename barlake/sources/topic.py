"""The message topic.

In production the topic is Kafka: ``read_topic``/``stream_topic`` and
``write_topic`` wrap Spark's Kafka source and sink. Any other streaming
DataFrame with the Kafka record layout (``value`` binary, ``partition``,
``offset``...) works with the same jobs; ``write_topic_files`` publishes
messages to a folder in that layout, for development without a broker.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.schemas import TOPIC_RECORD


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset when the
    checkpoint holds no position yet.

    ``min_partitions`` splits busy topic partitions over more tasks (decoding
    is per record, so a micro-batch then uses more cores than the topic has
    partitions); ``max_offsets_per_trigger`` bounds a micro-batch, and with it
    what the busiest key can put on one task.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_range(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting: str, ending: str
) -> DataFrame:
    """Batch read of a Kafka offset range (JSON offset specs per partition)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )


def offset_specs(topic: str, partitions: list[int], first: int, last: int) -> tuple[str, str]:
    """Kafka starting and ending offset specs (JSON) for offsets ``first`` to
    ``last`` inclusive of each listed partition."""
    start = {topic: {str(p): first for p in partitions}}
    end = {topic: {str(p): last + 1 for p in partitions}}
    return json.dumps(start), json.dumps(end)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch of ``value`` messages to Kafka, without keys."""
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def offset_range(records: DataFrame, first: int, last: int) -> DataFrame:
    """Records whose offset lies in ``[first, last]`` in every partition.

    Against a Parquet copy of a topic the bounds reach the scan as pushed
    filters; against Kafka use :func:`read_topic_range` instead.
    """
    return records.where((F.col("offset") >= first) & (F.col("offset") <= last))


def write_topic_files(messages: DataFrame, path: str, topic: str, batch_id: int) -> None:
    """Publish ``value`` messages to a folder in the Kafka record layout.

    Each published batch becomes topic partition ``batch_id`` in its own
    sub-folder, replaced as a whole, so replaying a batch after a failure
    publishes it once. Offsets are unique and increasing within the batch.
    """
    (
        messages.select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(topic).alias("topic"),
            F.lit(batch_id).cast("int").alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        .write.mode("overwrite")
        .parquet(f"{path.rstrip('/')}/batch={batch_id}")
    )


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_topic_files`."""
    return spark.read.schema(TOPIC_RECORD).parquet(f"{path.rstrip('/')}/batch=*")
