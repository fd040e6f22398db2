"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

A text's fingerprint has 64 bits; each is the majority vote of the hashes of its
three-word shingles. Fingerprints are linked if they differ in two bits or fewer,
and documents belong together if links connect them.

Pairs are found without comparing all fingerprints. A fingerprint is mapped to the
number of set bits in each of its 16 segments. Changing a bit changes one of these
counts by one, so fingerprints two bits apart are at most two apart in Manhattan
distance, and one step from each side leads to a common cell of the grid of counts.
Each fingerprint is sent to its own cell and the cells one step away; those that meet
in a cell are compared exactly. Few others meet: two random fingerprints do so with a
probability of about one in two million.

Defined results: a null text is an empty one. Texts without words have the fingerprint
zero, which is linked like any other. Letters A to Z count in lower case. Repeated rows
and ids are documents like any other; the component is named by its smallest doc_id,
null only if it has no other. Columns besides ``fingerprint`` are kept; an input column
named ``component_id`` is replaced. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.components import components
from barlake.llm.joins import look_up
from barlake.llm.text import read, slices
from barlake.session import checkpoint_root

SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
COUNT_BITS = 3
"""Bits of a segment's place in a cell's number: counts run from 0 to 4, or 5 one step up."""

HASHES_AT_ONCE = 1 << 16


def vote(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, from the highest to the lowest."""
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[a : a + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
    return counts


def simhash(text: str) -> int:
    """The fingerprint of a text as an unsigned number."""
    words = text.encode().lower().split()  # bytes part at ASCII white space alone
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    last = ends[min(SHINGLE_WORDS, len(words)) :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], HASH_SEED) for a, b in zip(ends, last, strict=False)], np.uint64)
    return int.from_bytes(np.packbits(2 * vote(hashes) > len(hashes)).tobytes())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, as a (signed) long with the same bits."""

    @F.arrow_udf("long")
    def sign(texts: pa.Array) -> pa.Array:
        found = [simhash(text) for part in slices(texts) for text in part.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return sign(F.coalesce(text, F.lit("")))


def _cell(fingerprint: Column) -> Column:
    """The cell of a fingerprint: the number of set bits per segment, side by side in one long."""
    cell = F.lit(0).cast("long")
    for k in range(SEGMENTS):
        segment = F.shiftright(fingerprint, SEGMENT_BITS * k).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        cell = cell + F.shiftleft(F.bit_count(segment).cast("long"), COUNT_BITS * k)
    return cell


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct values of ``fingerprint`` that differ in one or two bits.

    Of two fingerprints one has no more set bits than the other. It takes a step up, or
    none; the other meets it by a step up, a step down or none. A pair in one cell of its
    own is compared there only.
    """
    home = fingerprints.select("fingerprint", _cell(F.col("fingerprint")).alias("home"))
    steps = [F.lit(1 << COUNT_BITS * k).cast("long") for k in range(SEGMENTS)]
    up = [F.col("home") + step for step in steps]
    # A count of zero has no step down.
    down = [F.when(F.col("home").bitwiseAND(step * 7) > 0, F.col("home") - step) for step in steps]
    one = home.select(F.col("fingerprint").alias("a"), F.col("home").alias("home_a"), F.explode(F.array("home", *up)).alias("cell"))
    other = home.select(F.col("fingerprint").alias("b"), F.col("home").alias("home_b"), F.explode(F.array("home", *up, *down)).alias("cell"))
    met = one.join(other.filter("cell is not null"), "cell")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return met.filter(apart.between(1, 2) & ((F.col("home_a") != F.col("home_b")) | (F.col("cell") == F.col("home_a")))).select("a", "b")


def linked_documents(documents: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest doc_id that links lead to, to rows with ``doc_id`` and ``fingerprint``."""
    checkpoint_root(documents.sparkSession)
    documents = documents.drop("component_id").checkpoint()
    known = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(links(known)).select(F.col("node").alias("fingerprint"), "root")
    known = known.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = known.groupBy("root").agg(F.min("first").alias("component_id"))
    named = known.join(names, "root").select("fingerprint", "component_id")
    return look_up(documents, named, ["fingerprint"])


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal digits, and the component it belongs to."""
    documents = read(spark, folder, "documents").select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return linked_documents(documents).select("doc_id", digits.alias("fingerprint"), "component_id")
