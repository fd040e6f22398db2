"""Row placement before partitioned writes in streaming micro-batches.

Adaptive execution, which splits an oversized key when a batch job
rebalances, does not run inside micro-batches. Streams therefore hash rows
on the partition key plus a small salt: the number of the task the row
comes from, modulo ``spread``. A key whose rows arrive through many tasks
(a busy symbol, spread over every topic partition) is shared by up to
``spread`` writing tasks, while rows that arrive through one task stay
together, so quiet keys are not cut into extra files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key may use this share of a micro-batch's tasks, and so of its files, but LEAST_SPREAD at least.
SPREAD_SHARE = 1 / 8
LEAST_SPREAD = 4


def key_spread(df: DataFrame) -> int:
    """Writing tasks for one key, in proportion to the session's shuffle partitions."""
    return max(LEAST_SPREAD, int(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * SPREAD_SHARE))


SALT = "_salt"


def with_salt(df: DataFrame, spread: int | None = None) -> DataFrame:
    """Add the salt now, from the current task, to use after later shuffles."""
    return df.withColumn(SALT, F.pmod(F.spark_partition_id(), F.lit(spread or key_spread(df))))


def spread_by_key(df: DataFrame, key: str, spread: int | None = None) -> DataFrame:
    """Hash-partition on ``key`` and a salt: the ``_salt`` column when the
    rows carry one (then dropped), else the current task number modulo
    ``spread``."""
    if SALT in df.columns:
        return df.repartition(F.col(key), F.col(SALT)).drop(SALT)
    return df.repartition(F.col(key), F.pmod(F.spark_partition_id(), F.lit(spread or key_spread(df))))


def fan_out(df: DataFrame) -> DataFrame:
    """Spread a batch input over the session's parallelism before costly
    per-row work (JSON decoding) when it arrives in fewer partitions, as a
    large single-row-group file does. Inputs already split at least that
    finely, and streams, are returned unchanged, so large jobs pay nothing.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
