"""Versioned tables, and the jobs that rely on them: compaction, updates of silver and of the summary."""

import datetime as dt
import math

import pytest
from barlake.plans.incremental import read_updated_silver, update_silver
from barlake.plans.publishing import publish_daily, read_published_daily
from barlake.schemas import BRONZE, SILVER
from barlake.sources.versions import current, go_back, publish, versions
from tests.fixtures import BRONZE_LINES

UTC = dt.timezone.utc
TIME = dt.datetime(2026, 3, 17, 10, tzinfo=UTC)


def rows(df):
    return sorted(map(str, df.collect()))


def silver(spark, *ticks):
    """Ticks made up for a test: symbol, close and hours after TIME."""
    made = [(s, 1.0, 9.0, 0.5, c, 10, None if h is None else TIME + dt.timedelta(hours=h)) for s, c, h in ticks]
    return spark.createDataFrame(made, SILVER)


def test_readers_stay_on_the_old_version_when_a_run_stops(spark, scratch):
    first, second = silver(spark, ("A", 1.0, 0), ("B", 2.0, 0)), silver(spark, ("A", 1.5, 1))
    assert current(spark, scratch) is None and read_published_daily(spark, scratch).count() == 0
    publish_daily(first, scratch)
    before = rows(read_published_daily(spark, scratch))

    def stops_midway(folder):
        second.write.parquet(folder("data"))
        raise RuntimeError("executor lost")

    with pytest.raises(RuntimeError):
        publish(spark, scratch, stops_midway)
    assert rows(read_published_daily(spark, scratch)) == before
    publish_daily(second, scratch)
    assert [r.daily_close for r in read_published_daily(spark, scratch).collect()] == [1.5]
    assert rows(read_published_daily(spark, scratch, 1)) == before
    go_back(spark, scratch)
    assert rows(read_published_daily(spark, scratch)) == before
    assert [v.version for v in versions(spark, scratch)] == [1, 2, 3]


def test_an_update_reads_no_earlier_payload(spark, scratch):
    old = spark.createDataFrame([(BRONZE_LINES[0], TIME, "label", "x")], BRONZE)
    update_silver(spark, old, scratch, TIME + dt.timedelta(hours=1))
    later = [(BRONZE_LINES[5], TIME + dt.timedelta(hours=2), "label", "x")]
    # The earlier message is gone from bronze; its record stays in silver.
    update_silver(spark, spark.createDataFrame(later, BRONZE), scratch, TIME + dt.timedelta(hours=3))
    assert sorted(r.symbol for r in read_updated_silver(spark, scratch).collect()) == ["QORB", "VELN"]
