"""Language identification with bitmask filters of n-grams.

One table of bit masks serves as a Bloom filter for every language at once:
an n-gram sets its languages' bits in two slots, and reading both slots and
keeping the bits they share returns all languages that (probably) use it. A
text's hits are counted per language, corrected for the share of n-grams the
filter takes for a language's own by chance, and the largest count decides.

An n-gram belongs to the languages whose texts use it at least ``SHARE`` times
as often as the language that uses it most, so passages in another language and
wrong labels don't blur the filters.

Defined results: null texts and texts without a letter are ``und`` with score
0; texts too short to hit any n-gram get the most common learned language with
score 0; with nothing to learn from every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.labelled import held_out
from barlake.llm.text import mix, per_row, read, slices, utf8

GRAM_BYTES = 5
SHARE = 0.2
LEAST_USES = 2
SLOT_BITS = 20
"""The filter has 2 ** SLOT_BITS slots of eight bytes for every 64 languages."""

LEARNED_PER_LANGUAGE = 1_000
"""Texts learned from per language at most. Up to this number Spark cuts each task's candidates before the shuffle."""

UNDETERMINED = "und"

# Letters stay, other ASCII bytes become spaces.
LETTERS_ONLY = np.arange(256, dtype=np.uint8)
LETTERS_ONLY[[b for b in range(128) if not chr(b).isalpha()]] = 32


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of a slice of texts, lower-cased and set between spaces, and each row's range."""
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    data, bounds = utf8(pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, nothing))
    data = LETTERS_ONLY[data].astype(np.uint64)
    packed = np.zeros(max(len(data) - GRAM_BYTES + 1, 0), np.uint64)
    for k in range(GRAM_BYTES):
        packed |= data[k : k + len(packed)] << np.uint64(8 * k)
    whole = np.ones(len(packed) + GRAM_BYTES, bool)
    for k in range(1, GRAM_BYTES):  # runs that cross the end of a row
        whole[np.maximum(bounds[1:] - k, 0)] = False
    whole[: len(packed)] &= (packed & np.uint64(0xFFFF)) != 0x2020
    at = np.flatnonzero(whole[: len(packed)])
    return packed[at], np.searchsorted(at, bounds)


def slots(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    hashed = mix(packed)
    keep = np.uint64((1 << SLOT_BITS) - 1)
    return (hashed & keep).astype(np.int64), ((hashed >> np.uint64(32)) & keep).astype(np.int64)


@dataclass
class Filters:
    """Learned languages, most common first, and for every 64 of them a table of masks."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self) -> None:
        bits = [self.masks[k // 64] >> np.uint64(k % 64) & np.uint64(1) for k in range(len(self.languages))]
        self.by_chance = [float(b.mean()) ** 2 for b in bits]

    def decide(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language and score of each text of a slice."""
        packed, bounds = grams(texts)
        one, other = slots(packed)
        held = [mask[one] & mask[other] for mask in self.masks]
        total = np.diff(bounds)
        hits = np.zeros((len(texts), len(self.languages)))
        for k, chance in enumerate(self.by_chance):
            found = per_row((held[k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(np.int64), bounds)
            hits[:, k] = np.maximum(found - chance * total, 0) / max(1 - chance, 1e-9)
        best = hits.argmax(1)
        return best, hits[np.arange(len(texts)), best] / np.maximum(hits.sum(1), 1e-9)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for part in slices(texts):
                gram, n = np.unique(grams(part)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram.astype(np.int64), "n": n})


def _slotted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair = np.concatenate(slots(batch["gram"].to_numpy().astype(np.uint64)))
        mask, plane = (np.tile(batch[c].to_numpy(), 2) for c in ("mask", "plane"))
        yield pa.RecordBatch.from_pydict({"slot": pair, "plane": plane, "mask": mask})


def train(documents: DataFrame, learn: Column | str | None = None, per_language: int = LEARNED_PER_LANGUAGE) -> Filters:
    """Learn filters from ``text`` and ``lang`` of up to ``per_language`` documents of each
    language, a fixed pseudo-random choice by ``doc_id``; ``learn`` is a condition on ``doc_id``.
    N-grams are counted on the cluster; the driver gets the filter's set slots only."""
    known = documents.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    known = known.filter(learn) if learn is not None else known
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    sizes = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
    if not languages:
        return Filters([], masks)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    counts = sample.select("lang", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_counted, "lang string, gram long, n long")
    counts = counts.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    own = rate.withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
    own = own.filter((F.col("rate") >= SHARE * F.col("most")) & (F.col("n") >= LEAST_USES))
    number = F.element_at(F.create_map(*[F.lit(x) for pair in zip(languages, range(len(languages)), strict=True) for x in pair]), F.col("lang"))
    bits = own.select("gram", F.floor(number / 64).alias("plane"), F.call_function("shiftleft", F.lit(1).cast("long"), (number % 64).cast("int")).alias("mask"))
    filled = bits.mapInArrow(_slotted, "slot long, plane long, mask long").groupBy("plane", "slot").agg(F.bit_or("mask").alias("mask")).toPandas()
    masks[filled["plane"].to_numpy(int), filled["slot"].to_numpy(int)] = filled["mask"].to_numpy(np.int64).astype(np.uint64)
    return Filters(languages, masks)


def identify(text: str, filters: Filters) -> Column:
    """A struct of ``lang`` and ``score`` for a text column."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def decide(texts: pa.Array) -> pa.Array:
        found = [filters.decide(part) for part in slices(texts)]
        best, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.StructArray.from_arrays([pa.array(filters.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return undetermined
    return F.when(F.col(text).rlike(r"\p{L}"), decide(F.coalesce(F.col(text), F.lit("")))).otherwise(undetermined)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids, by checksum, is held out from learning."""
    documents = read(spark, folder, "documents")
    kept = held_out(4, 2)
    found = documents.select("doc_id", kept.alias("held_out"), identify("text", train(documents, ~kept)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
