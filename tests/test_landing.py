"""Jobs whose result depends on the landing clock: checked by their laws."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from barlake.functions.messages import decode_message, route_symbol
from barlake.sources.tables import read_table
from barlake.streaming.ingest import run_ingest_topic_to_bronze, run_topic_offset_range_to_bronze
from tests.conftest import data_root


def _expected(spark, topic):
    decoded = topic.select(F.col("value").cast("string").alias("p")).select(
        "p", route_symbol(decode_message(F.col("p")), F.col("p")).alias("r")
    )
    return Counter((r.p, r.r) for r in decoded.collect())


def test_ingest_lands_each_topic_record_once(spark):
    tables = os.path.join(data_root(), "odd")
    bronze = run_ingest_topic_to_bronze(spark, tables)
    got = Counter((r.payload, r.route_symbol) for r in bronze.collect())
    assert got == _expected(spark, read_table(spark, tables, "tick_topic"))
    keys = bronze.select(
        (F.col("ingest_key") == F.concat(
            F.lit("bronze/"), "route_symbol", F.lit("/"), F.date_format("ingest_ts", "yyyy-MM-dd_HH-mm-ss-SSSSSS"), F.lit(".json")
        )).alias("ok")
    )
    assert keys.where(~F.col("ok")).count() == 0


def test_offset_range_backfill(spark):
    tables = os.path.join(data_root(), "sf0.001")
    topic = read_table(spark, tables, "tick_topic")
    in_range = topic.where(F.col("offset").between(10, 39))
    got = Counter((r.payload, r.route_symbol) for r in run_topic_offset_range_to_bronze(spark, tables).collect())
    assert got == _expected(spark, in_range)
    assert sum(got.values()) == in_range.count() > 0
