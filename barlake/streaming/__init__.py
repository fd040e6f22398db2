"""Structured Streaming queries of the lake.

Each ``start_*`` function takes a streaming DataFrame (from Kafka, a file
source or a table) and output paths, starts the query with a checkpoint and
returns the ``StreamingQuery``. Restarting on the same checkpoint resumes
where the last run stopped, with nothing lost or repeated.

A stateful query fixes its number of shuffle (and state) partitions when it
first starts; ``state_partitions`` chooses it for that query alone, sized
to the cluster rather than to the session's batch default.

Each ``run_*`` function runs one query over a folder of Parquet tables
with an ``availableNow`` trigger and returns the final result read back.
"""

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Trigger that processes everything available now and stops.
AVAILABLE_NOW = {"availableNow": True}

_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _partitions(spark: SparkSession, n: int | None):
    if n is None:
        yield
        return
    previous = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, previous)


def start(
    writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None = None, path: str | None = None
) -> StreamingQuery:
    """Start ``writer``; the query takes its own copy of the session's
    settings at this point, so ``state_partitions`` applies to it alone."""
    with _partitions(spark, state_partitions):
        return writer.start(path) if path is not None else writer.start()


def local_state_partitions(spark: SparkSession) -> int:
    """Two partitions per core the session can use: a first-start size for
    queries run over a table folder."""
    return 2 * spark.sparkContext.defaultParallelism

