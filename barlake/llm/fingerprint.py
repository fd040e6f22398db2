"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint holds the ``k`` smallest distinct hashes of a text's five-word
shingles. From fingerprints alone one can estimate how alike two texts are
(the share of shingles they have in common), how much of one lies in the
other, and how many distinct shingles a text has. The fingerprint of a text
cut into parts is the merge of its parts' fingerprints, up to the shingles
that cross a cut.

Defined results: null and empty texts, and texts of white space, have the
empty fingerprint; two empty fingerprints are fully alike (1.0), an empty and
a filled one not at all (0.0). Texts that differ only in letter case or white
space have equal fingerprints. A null fingerprint gives null.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.llm.text import shingles, slices, utf8, words

SIZE = 128
"""Hashes kept per fingerprint: likeness then has a standard error of 0.044 at most."""

HASH_BITS = 48
"""Bits of a kept hash: six bytes, or eight characters of the fingerprint."""


def encode(hashes: np.ndarray) -> str:
    """Sorted 48-bit hashes as text."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 2:] = raw
    return wide.reshape(-1).view(">u8").astype(np.uint64)


def sketches(texts: pa.Array, size: int = SIZE) -> list[str]:
    """The fingerprint of each text of a column."""
    out = []
    for part in slices(texts):
        hashes, bounds = shingles(words(*utf8(pc.utf8_lower(part))))
        hashes >>= np.uint64(64 - HASH_BITS)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            out.append(encode(np.unique(hashes[a:b])[:size]))
    return out


def merged(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The bottom-k sketch of the union of two shingle sets."""
    return np.union1d(one, other)[:size]


def resemblance(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the union's shingles that lie in both sets."""
    union = merged(one, other, size)
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(one, other, assume_unique=True), assume_unique=True).mean())


def distinct(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * 2.0**HASH_BITS / float(sketch[size - 1])


def containment(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first set's shingles that lie in the second."""
    if not len(one):
        return 1.0
    return min(1.0, resemblance(one, other, size) * distinct(merged(one, other, size), size) / distinct(one, size))


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """The fingerprint of a text column, as a string column."""

    @F.arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array(sketches(texts, size), pa.string())

    return sketch(F.coalesce(text, F.lit("")))


def _compared(measure, one: Column, other: Column, size: int) -> Column:
    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
        return pa.array([None if a is None or b is None else measure(decode(a), decode(b), size) for a, b in pairs], pa.float64())

    return compare(one, other)


def likeness(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated resemblance (0 to 1) of two fingerprint columns."""
    return _compared(resemblance, one, other, size)


def contained(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share (0 to 1) of the first column's texts that lies in the second's."""
    return _compared(containment, one, other, size)


def distinct_shingles(of: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles behind a fingerprint column."""

    @F.arrow_udf("double")
    def count(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else distinct(decode(x), size) for x in column.to_pylist()], pa.float64())

    return count(of)


def merge(one: Column, other: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts of a text taken together."""

    @F.arrow_udf("string")
    def union(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
        return pa.array([None if a is None or b is None else encode(merged(decode(a), decode(b), size)) for a, b in pairs], pa.string())

    return union(one, other)
