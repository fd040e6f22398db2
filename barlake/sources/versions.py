"""Tables whose readers switch to a new version all at once.

Every write of a versioned table goes to new folders ``<part>/write=<name>``, which are
never changed afterwards. The folder ``versions`` holds one row per version: its number,
the writes that make up the table, and a note of what the job has covered, so that data
and progress move together. Readers take the version with the
highest number. A version counts from the moment its one row is there; a run that
stops before leaves only folders that nobody reads. One job at a time may
publish to a table. Data of earlier versions stays until somebody removes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

VERSION = StructType(
    [StructField("version", LongType()), StructField("writes", ArrayType(StringType())), StructField("covered", StringType())]
)


@dataclass
class Version:
    version: int
    writes: list[str]
    covered: str | None


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All versions of a table, oldest first; none if nothing was published yet."""
    try:
        rows = spark.read.schema(VERSION).json(f"{root}/versions").orderBy("version").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [Version(r.version, r.writes, r.covered) for r in rows]


def current(spark: SparkSession, root: str) -> Version | None:
    return next(reversed(versions(spark, root)), None)


def publish(
    spark: SparkSession, root: str, write: Callable[[Callable[[str], str]], None], covered: str | None = None, add: bool = False
) -> Version:
    """Write data with ``write``, then make it the current version.

    ``write`` is given a function that names the new folder of a part, such as ``data``.
    ``add`` keeps the writes of the version before as part of the table.
    """
    before = current(spark, root)
    name = f"w{uuid4().hex}"
    write(lambda part: f"{root}/{part}/write={name}")
    kept = before.writes if add and before else []
    return _switch(spark, root, Version(before.version + 1 if before else 1, [*kept, name], covered))


def go_back(spark: SparkSession, root: str) -> Version:
    """Make the version before the current one current again, under a new number."""
    *_, before, last = versions(spark, root)
    return _switch(spark, root, Version(last.version + 1, before.writes, before.covered))


def _switch(spark: SparkSession, root: str, version: Version) -> Version:
    row = spark.createDataFrame([(version.version, version.writes, version.covered)], VERSION)
    row.coalesce(1).write.mode("append").json(f"{root}/versions")
    return version


def read_version(spark: SparkSession, root: str, version: Version | None, schema: StructType, part: str = "data") -> DataFrame:
    """The rows of one part of a version."""
    if version is None:
        return spark.createDataFrame([], schema)
    folders = [f"{root}/{part}/write={name}" for name in version.writes]
    return spark.read.schema(schema).option("basePath", f"{root}/{part}").parquet(*folders).select(*schema.names)
