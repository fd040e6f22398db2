"""Command line for the lake's jobs, for ``spark-submit`` or ``python -m barlake``.

    python -m barlake silver  --bronze PATH [PATH ...] --silver PATH [--quarantine PATH] [--bronze-format json|parquet|objects]
    python -m barlake gold    --silver PATH --summary PATH --daily PATH
    python -m barlake refresh --bronze PATH [PATH ...] --lake ROOT [--bronze-format ...]
    python -m barlake ingest  --bootstrap-servers HOSTS --topic NAME --bronze PATH --checkpoint PATH [--once]
    python -m barlake backfill --bootstrap-servers HOSTS --topic NAME --bronze PATH --first N --last M
                              [--partitions 0,1,2]
    python -m barlake feed    --bars PATH --watchlist PATH --bootstrap-servers HOSTS --topic NAME
                              --latest PATH --checkpoint PATH [--once]

Several bronze folders, such as a stream's and a backfill's, are read as one.
Paths may be any URI the cluster's Hadoop configuration can reach. Batch
jobs replace their outputs; streaming jobs resume from their checkpoint and
run until stopped, or with ``--once`` process what is available and stop.
"""

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barlake.plans.gold import build_daily, build_summary
from barlake.plans.refresh import LakePaths, full_refresh
from barlake.plans.silver import build_silver
from barlake.schemas import BAR_HISTORY, BRONZE, WATCHLIST
from barlake.sources import bronze as bronze_io
from barlake.sources import silver as silver_io
from barlake.sources.topic import offset_specs, read_topic_range, stream_topic
from barlake.streaming.feed import kafka_publisher, start_latest_bar_feed
from barlake.streaming.ingest import backfill_offsets, start_ingest


def _bronze(spark: SparkSession, paths: list[str], layout: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [_bronze_folder(spark, path, layout) for path in paths])


def _bronze_folder(spark: SparkSession, path: str, layout: str) -> DataFrame:
    if layout == "json":
        return bronze_io.read_bronze(spark, path)
    if layout == "parquet":
        return spark.read.schema(BRONZE).parquet(path)
    return bronze_io.read_message_objects(spark, path)


def _trigger(once: bool, every: str) -> dict:
    return {"availableNow": True} if once else {"processingTime": every}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="barlake", description="Bronze/silver/gold jobs for market price bars.")
    jobs = p.add_subparsers(dest="job", required=True)

    s = jobs.add_parser("silver", help="bronze to silver")
    s.add_argument("--bronze", required=True, nargs="+")
    s.add_argument("--silver", required=True)
    s.add_argument("--quarantine")
    s.add_argument("--bronze-format", choices=["json", "parquet", "objects"], default="json")

    g = jobs.add_parser("gold", help="silver to the gold summary and daily table")
    g.add_argument("--silver", required=True)
    g.add_argument("--summary", required=True)
    g.add_argument("--daily", required=True)

    r = jobs.add_parser("refresh", help="silver, then gold, under one lake root")
    r.add_argument("--bronze", required=True, nargs="+")
    r.add_argument("--lake", required=True)
    r.add_argument("--bronze-format", choices=["json", "parquet", "objects"], default="json")

    i = jobs.add_parser("ingest", help="topic to bronze, continuously")
    i.add_argument("--bootstrap-servers", required=True)
    i.add_argument("--topic", required=True)
    i.add_argument("--bronze", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--once", action="store_true")
    i.add_argument("--every", default="5 seconds")

    b = jobs.add_parser("backfill", help="land an offset range of every partition in bronze")
    b.add_argument("--bootstrap-servers", required=True)
    b.add_argument("--topic", required=True)
    b.add_argument("--bronze", required=True, help="a bronze folder no streaming sink writes to")
    b.add_argument("--first", type=int, required=True)
    b.add_argument("--last", type=int, required=True)
    b.add_argument("--partitions", help="comma-separated partitions; all when omitted")

    f = jobs.add_parser("feed", help="latest usable bar of each watched symbol to the topic")
    f.add_argument("--bars", required=True, help="folder of bar history Parquet files, read as a stream")
    f.add_argument("--watchlist", required=True)
    f.add_argument("--bootstrap-servers", required=True)
    f.add_argument("--topic", required=True)
    f.add_argument("--latest", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--once", action="store_true")
    f.add_argument("--every", default="5 seconds")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"barlake-{args.job}").getOrCreate()
    if args.job == "silver":
        run = build_silver(_bronze(spark, args.bronze, args.bronze_format), args.silver, args.quarantine)
        print(f"bronze rows: {run.bronze_rows}, rejected: {run.rejected_rows}")
    elif args.job == "gold":
        silver = silver_io.read_silver(spark, args.silver)
        build_summary(silver, args.summary)
        build_daily(silver, args.daily)
    elif args.job == "refresh":
        rows = full_refresh(spark, _bronze(spark, args.bronze, args.bronze_format), LakePaths(args.lake.rstrip("/")))
        print(f"bronze rows: {rows}")
    elif args.job == "ingest":
        records = stream_topic(spark, args.bootstrap_servers, args.topic)
        start_ingest(records, args.bronze, args.checkpoint, _trigger(args.once, args.every)).awaitTermination()
    elif args.job == "backfill":
        if args.partitions:
            parts = [int(p) for p in args.partitions.split(",")]
            starting, ending = offset_specs(args.topic, parts, args.first, args.last)
        else:
            starting, ending = "earliest", "latest"
        records = read_topic_range(spark, args.bootstrap_servers, args.topic, starting, ending)
        backfill_offsets(records, args.first, args.last, args.bronze)
    elif args.job == "feed":
        bars = spark.readStream.schema(BAR_HISTORY).parquet(args.bars)
        watchlist = spark.read.schema(WATCHLIST).parquet(args.watchlist)
        query = start_latest_bar_feed(
            bars,
            watchlist,
            kafka_publisher(args.bootstrap_servers, args.topic),
            args.latest,
            args.checkpoint,
            _trigger(args.once, args.every),
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
