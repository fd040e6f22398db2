"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas

KNOWN = {
    "bar_history": schemas.BAR_HISTORY,
    "watchlist": schemas.WATCHLIST,
    "tick_topic": schemas.TOPIC_RECORD,
    "bronze_ticks": schemas.BRONZE,
    "silver_ticks": schemas.SILVER,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(KNOWN[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table.

    A table may be a single Parquet file or a folder of them; the file
    source watches a folder or a glob, so a single file is read through a
    glob that matches only it.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(KNOWN[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def replace_exactly(read: Callable[[], DataFrame], replace: Callable[[], None]) -> None:
    """Replace partitions of a table, emptying those that got no new rows.

    ``read`` returns the rows that are to be replaced. A dynamic overwrite leaves
    partitions without new rows as they were; they still hold the files they held
    before, so each is overwritten with no rows.
    """
    try:
        before = _files(read())
    except AnalysisException:  # nothing was ever written there
        before = set()
    replace()
    left = before.intersection(_files(read())) if before else set()
    for folder in sorted({unquote(file.rpartition("/")[0]) for file in left}):
        stale = read().sparkSession.read.parquet(folder)
        stale.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def _files(rows: DataFrame) -> set[str]:
    """The files that hold the given rows of a table."""
    return {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}
