from pyspark.sql import functions as F

from barlake.operators.layout import fan_out, key_spread, spread_by_key


def test_a_hot_key_is_shared_by_several_writers(spark):
    # One key holds a third of the rows, arriving through every input partition;
    # a quiet key arrives through one partition only.
    hot = spark.range(0, 3000, numPartitions=8).select(F.lit("HOT").alias("symbol"), "id")
    rest = spark.range(0, 6000, numPartitions=8).select(
        F.concat(F.lit("S"), (F.col("id") % 50).cast("string")).alias("symbol"), "id"
    )
    quiet = spark.range(0, 20, numPartitions=1).select(F.lit("QUIET").alias("symbol"), "id")
    rows = hot.unionByName(rest).unionByName(quiet)
    # Micro-batches run without adaptive execution; place rows the same way here.
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = spread_by_key(rows, "symbol").select("symbol", F.spark_partition_id().alias("task"))
        counts = placed.groupBy("symbol").agg(F.count_distinct("task").alias("n")).collect()
        total = placed.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    tasks = {r.symbol: r.n for r in counts}
    assert tasks["HOT"] == key_spread(rows)
    assert tasks["QUIET"] == 1
    assert total == rows.count()


def test_fan_out_spreads_only_narrow_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=parallelism * 2)
    assert fan_out(narrow).rdd.getNumPartitions() == parallelism
    assert fan_out(wide).rdd.getNumPartitions() == parallelism * 2
    assert sorted(r.id for r in fan_out(narrow).collect()) == list(range(1000))
