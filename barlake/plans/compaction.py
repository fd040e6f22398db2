"""Compaction of streamed silver.

The silver stream adds a small file per symbol and micro-batch, and its sink keeps a
log of the files that count. Compaction leaves both alone: it copies the rows of files
it has not covered yet into a versioned table, in few large files per symbol, and notes
which files it covered. Readers take the compacted rows and the stream's remaining
files. Thus the stream goes on appending, and a run that stops midway changes nothing.
Covered files are never read again and may be removed by the storage's own rules.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from barlake.schemas import SILVER
from barlake.sources import silver as silver_io
from barlake.sources.versions import Version, current, publish, read_version

FILES = StructType([StructField("file", StringType())])

MOST_WRITES = 8
"""Compactions that may stand side by side, each with few files per symbol, before all are rewritten as one."""


def _uncovered(spark: SparkSession, silver_path: str, root: str, version: Version | None) -> list[str]:
    """The stream's files that no compaction has covered. File names pass through the driver, as in any read."""
    covered = {r.file for r in read_version(spark, root, version, FILES, "files").toLocalIterator()}
    return sorted(set(spark.read.schema(SILVER).parquet(silver_path).inputFiles()) - covered)


def _read(spark: SparkSession, silver_path: str, root: str, version: Version | None, files: list[str]) -> DataFrame:
    rows = read_version(spark, root, version, SILVER, "silver")
    if not files:
        return rows
    streamed = spark.read.schema(SILVER).option("basePath", silver_path).parquet(*map(unquote, files)).select(*SILVER.names)
    return rows.unionByName(streamed) if version else streamed


def read_compacted(spark: SparkSession, silver_path: str, root: str) -> DataFrame:
    """All of silver: compacted rows, and those that the stream added since."""
    version = current(spark, root)
    return _read(spark, silver_path, root, version, _uncovered(spark, silver_path, root, version))


def compact(spark: SparkSession, silver_path: str, root: str, most_writes: int = MOST_WRITES) -> Version | None:
    """Compact what the stream has added since the last run; without new files nothing changes.

    Every ``most_writes`` runs, the earlier compactions are rewritten together with the new files.
    """
    version = current(spark, root)
    files = _uncovered(spark, silver_path, root, version)
    if not files:
        return version
    whole = version is not None and len(version.writes) >= most_writes
    rows = _read(spark, silver_path, root, version if whole else None, files)
    listed = spark.createDataFrame([(file,) for file in files], FILES)
    if whole:
        listed = listed.union(read_version(spark, root, version, FILES, "files"))

    def write(folder: Callable[[str], str]) -> None:
        silver_io.write_silver(rows, folder("silver"))
        listed.write.parquet(folder("files"))

    return publish(spark, root, write, add=not whole)
