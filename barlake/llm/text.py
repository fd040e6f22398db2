"""Vectorised hashing of the words and shingles of Arrow text columns.

All functions work on the UTF-8 bytes of many rows at once. A word is a run
of bytes above the ASCII space; a null text counts as an empty one. Hashes
depend on the bytes alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barlake.sources.tables import table_path

SLICE_BYTES = 1 << 20
"""Bytes of text worked on at a time; one longer text is a slice of its own."""

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))
SHINGLE_BASE = 0xD6E8FEB86659FD93

_powers: dict[int, np.ndarray] = {}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of whole rows of about ``limit`` bytes each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        begun = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, begun + limit, side="right")))
        yield texts.slice(at, to - at)
        at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without nulls, and where each row begins and the last ends."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def _running_powers(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps)
    return known[:n]


@dataclass
class Words:
    """The words of a slice: hash, first byte, end, and the range of words of each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Hash every word. The bytes of a word form a polynomial whose value is
    taken from running sums over the slice, so no loop over words is needed."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = data > 32
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _running_powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _running_powers(INVERSE_BASE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; returns hashes and the range of each row.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.where(found.counts > 0, np.maximum(found.counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], counts)
    end = np.repeat(found.bounds[1:], counts)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        word = found.hashes[np.minimum(at, len(found.hashes) - 1)] if len(first) else total
        total += np.where(at < end, word, np.uint64(0)) * np.uint64(pow(SHINGLE_BASE, k + 1, 1 << 64))
    return mix(total), bounds


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, given the range of each row."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
