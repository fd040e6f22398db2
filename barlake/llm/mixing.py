"""Mixing sources to target weights by weighted fair queueing.

Sources share a budget of words by weight. Within a source documents queue in
a shuffled order, again and again if the source's target exceeds its size. Each
document's virtual finish time is the number of words its source has queued by
its end, divided by the source's target. Sorted by that time, every stretch of
the mix holds the sources in their target shares, and all sources spend their
target at time 1, when the whole budget is spent: there the mix is cut. The
document that spans the cut gives its first words only.

Defined results: null texts have no words and are never drawn; a null source is
a source of its own; rows that are equal in all columns are drawn like
different documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.text import read

WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2

STRETCH_BITS = 12
"""A source's queue is cut into 2 ** STRETCH_BITS stretches, which are added up separately, so no task holds a whole source."""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """A text up to and with its ``n``-th word and the white space behind it."""
    leading = text.rlike(r"^[\x20\x09-\x0D]").cast("int")
    return F.array_join(F.slice(F.split(text, WORD_START), F.lit(1), (n + leading).cast("int")), "")


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources by code point, null last, take the weights in turn. They share
    ``share`` times all words by weight; what would exceed ``repeats`` times a
    source's size is shared by the others. The table has a row per source, so
    one task orders it.
    """
    everything, by_room = Window.partitionBy(), Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place - 1, F.lit(len(weights))) + 1))
    weighed = weighed.withColumn("cap", F.lit(float(repeats)) * F.col("source_size")).withColumn("room", F.col("cap") / F.col("weight"))
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Words per unit of weight if this source and all with more room share what the others leave.
    level = weighed.withColumn("level", left / sharing)
    per_weight = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.col("weight") * F.coalesce(per_weight, F.lit(float("inf"))))
    return level.select("source", "source_size", target.alias("target"))


def queue(documents: DataFrame, **shares: object) -> DataFrame:
    """One row per document: ``document`` (its columns), ``size``, ``source_size``, ``target`` and
    ``draws``, an array of ``finish`` (virtual time) and ``words`` taken for each time it is drawn."""
    order = F.shiftrightunsigned(F.xxhash64("document.doc_id", "document.source"), 1)
    queued = documents.select(F.struct("*").alias("document"), word_count(F.col("text")).alias("size"))
    queued = queued.withColumn("turn", order).withColumn("stretch", F.shiftright("turn", 63 - STRETCH_BITS))
    # A null source must keep a key of its own in joins.
    queued = queued.withColumn("queue", F.coalesce(F.concat(F.lit("="), F.col("document.source")), F.lit("")))
    stretches = queued.groupBy("queue", "stretch").agg(F.sum("size").alias("words"))
    sources = stretches.groupBy("queue").agg(F.sum("words").alias("source_size"))
    shared = targets(sources.select(F.expr("if(queue = '', null, substr(queue, 2))").alias("source"), "source_size"), **shares)
    shared = shared.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("queue"), "source_size", "target")
    earlier = Window.partitionBy("queue").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("queue", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("queue", "stretch").orderBy("turn", "document.doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = queued.join(stretches.join(shared, "queue"), ["queue", "stretch"])
    placed = placed.withColumn("end", F.col("before") + F.sum("size").over(within))
    budget = F.round("target").cast("long")

    def draw(turn: int) -> Column:
        end = F.col("end") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), budget - end + F.col("size")))
        return F.struct((end / F.greatest(F.col("target"), F.lit(1.0))).alias("finish"), words.cast("long").alias("words"))

    drawn = F.filter(F.array(*[draw(k) for k in range(int(shares.get("repeats", REPEATS)))]), lambda d: d["words"] > 0)
    return placed.select("document", "size", "source_size", "target", drawn.alias("draws"))


def mix(documents: DataFrame, **shares: object) -> DataFrame:
    """The mixed documents in order of virtual finish time, with the columns of ``documents``.

    A document drawn twice is there twice; one that spans the cut is shortened.
    """
    drawn = queue(documents, **shares).select("document", "size", F.explode("draws").alias("draw"))
    text = F.when(F.col("draw.words") < F.col("size"), first_words(F.col("document.text"), F.col("draw.words"))).otherwise(F.col("document.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c) for c in documents.columns]
    return drawn.orderBy("draw.finish", "document.doc_id").select(*columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's size and target."""
    drawn = queue(read(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return drawn.select("document.doc_id", "size", "source_size", "target", taken.alias("taken"))
