"""From raw documents to packed training sequences.

Each stage takes the session, the documents kept so far and the folder of
tables (for labels), and returns the documents it keeps; the last one returns
packed pieces. Between stages the documents are written as Parquet and read
again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import mixing, near_duplicates, packing, quality, toxicity
from barlake.llm.text import read
from barlake.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad."""
    trees = quality.train(docs, read(spark, sf_dir, "labels"))
    return docs.filter(quality.score(F.col("text"), trees) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    network = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score("text", network) < toxicity.REJECTED_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.near_duplicates(docs).filter("kept").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources get their target shares of words."""
    mixed = mixing.mix(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else mixed


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    pieces = packing.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    return packing.packed_apart(pieces, packing.text_bytes(docs))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
