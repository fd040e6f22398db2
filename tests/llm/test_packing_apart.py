"""Pieces packed by their lengths alone keep their content and get the same places."""

from pyspark.sql import functions as F

from barlake.llm import packing


def test_places_are_those_of_pieces_packed_whole(spark):
    pieces = spark.range(500).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (F.col("id") * 37 % 900 + 1).alias("length"),
        F.md5(F.col("id").cast("string")).alias("ids"), F.lit("kept").alias("group"),
    )
    whole, apart = packing.packed(pieces, 1), packing.packed_apart(pieces, 1)
    assert sorted(map(str, whole.select(*apart.columns).collect())) == sorted(map(str, apart.collect()))
    assert packing.packed_apart(pieces.limit(0), 1).count() == 0
