"""Quality classifier: gradient-boosted trees over document statistics.

Each text is described by a row of statistics (``STATISTICS``). Boosted trees
are grown on histograms of those statistics and kept as flat arrays, so a
whole Arrow batch descends all trees with numpy indexing.

Defined results: null and empty texts have statistics of zero and get a score
like any other; rows with a null id are scored but never learned from. Without
labelled rows, or with one class only, every text gets the (smoothed) share of
good labels. Repeated labels of one document count once, by their mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labelled import held_out, labelled_sample
from barlake.llm.text import per_row, read, slices, utf8, words

STATISTICS = [
    "log_bytes", "log_words", "word_bytes", "word_bytes_spread", "upper", "digits", "punctuation", "symbols", "exclamation",
    "beyond_ascii", "lines_per_word", "distinct_words", "commonest_word", "words_ending_in_letter", "one_byte_words", "repeated_pairs",
]

LEARNED_ROWS = 20_000
"""Labelled documents learned from at most; the trees stop gaining well before."""

TREES, DEPTH, BINS, RATE, LEAST_ROWS, SHRINKAGE = 80, 4, 64, 0.1, 10, 5.0


def _byte_class(members: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members.encode())] = True
    return table


LETTERS = _byte_class("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS[128:] = True
CLASSES = {
    "upper": _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _byte_class("0123456789"),
    "punctuation": _byte_class(".,;:?'\"()-"),
    "symbols": _byte_class("#$%&*+/<=>@[\\]^_`{|}~"),
    "exclamation": _byte_class("!"),
    "beyond_ascii": np.arange(256) >= 128,
}


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text."""
    out = []
    for part in slices(texts):
        data, bounds = utf8(part)
        found = words(data, bounds)
        size, count = np.diff(bounds), found.counts
        per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)
        lengths, rows = found.ends - found.starts, found.rows
        mean = per_row(lengths, found.bounds) * per_word
        spread = np.sqrt(np.maximum(per_row(lengths.astype(float) ** 2, found.bounds) * per_word - mean**2, 0))
        order = np.lexsort((found.hashes, rows))
        run = np.flatnonzero(np.diff(found.hashes[order], prepend=np.uint64(0)).astype(bool) | np.diff(rows[order], prepend=-1).astype(bool))
        times, of = np.diff(np.append(run, len(order))), rows[order][run]
        commonest = np.zeros(len(count))
        np.maximum.at(commonest, of, times)
        twice = np.zeros(len(rows), np.int64)
        twice[1:] = (found.hashes[1:] == found.hashes[:-1]) & (rows[1:] == rows[:-1])
        column = {
            "log_bytes": np.log1p(size), "log_words": np.log1p(count), "word_bytes": mean, "word_bytes_spread": spread,
            **{name: per_row(table[data].astype(np.int64), bounds) * per_byte for name, table in CLASSES.items()},
            "lines_per_word": per_row((data == 10).astype(np.int64), bounds) * per_word,
            "distinct_words": np.bincount(of, minlength=len(count)) * per_word,
            "commonest_word": commonest * per_word,
            "words_ending_in_letter": per_row(LETTERS[data[found.ends - 1]].astype(np.int64), found.bounds) * per_word,
            "one_byte_words": per_row((lengths == 1).astype(np.int64), found.bounds) * per_word,
            "repeated_pairs": per_row(twice, found.bounds) * per_word,
        }
        out.append(np.column_stack([column[name] for name in STATISTICS]))
    return np.concatenate(out) if out else np.empty((0, len(STATISTICS)))


@dataclass
class Trees:
    """Boosted trees as arrays of nodes; the children of node i are 2i + 1 and 2i + 2.

    An inner node sends a row right if its statistic exceeds the threshold; a
    node that wasn't split sends every row left, to leaves of its own value.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit boosted trees for logistic loss on targets ``y`` (0 to 1)."""
    inner, leaves, width = 2**DEPTH - 1, 2**DEPTH, x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    trees = Trees(float(np.log(share / (1 - share))), *(np.zeros((0, n)) for n in (inner, inner, leaves)))
    if not len(y) or y.min() == y.max():
        return trees
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)])
    features, thresholds, values = [], [], []
    total = np.full(len(y), trees.start)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, nodes = 2**depth - 1, 2**depth
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            histogram = [
                np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                for v in (gradient, weight, np.ones(len(y)))
            ]
            (gl, hl, nl), (g, h, n) = histogram, (v[:, :, -1:] for v in histogram)
            gain = gl**2 / (hl + SHRINKAGE) + (g - gl) ** 2 / (h - hl + SHRINKAGE) - g**2 / (h + SHRINKAGE)
            gain = np.where((nl >= LEAST_ROWS) & (n - nl >= LEAST_ROWS), gain, 0)[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            split = gain[np.arange(nodes), best] > 1e-9
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[first : first + nodes] = np.where(split, f, 0)
            threshold[first : first + nodes] = np.where(split, cuts[f, b], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + SHRINKAGE)
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return Trees(trees.start, np.array(features), np.array(thresholds), np.array(values))


def train(documents: DataFrame, labels: DataFrame, learn: Column | str | None = None, rows: int = LEARNED_ROWS) -> Trees:
    """Fit on up to ``rows`` labelled documents, a fixed pseudo-random choice.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``; ``learn`` is a condition on ``doc_id``. Only the statistics of
    the chosen documents reach the driver.
    """
    chosen = labelled_sample(documents, labels, "quality", rows, learn)
    found = chosen.select("label", described("text").alias("x")).toPandas()
    x = np.array(found["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return grow(x, found["label"].to_numpy(float))


def described(text: str) -> Column:
    """The statistics of a text column as an array column."""

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    return describe(text)


def score(text: Column | str, trees: Trees) -> Column:
    """Probability (0 to 1) that a text is good, as a double column."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(trees.score(statistics(texts)), pa.float64())

    return probability(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the ids, by checksum, is held out from learning."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    kept = held_out(3, 1)
    trees = train(documents, labels, ~kept)
    scored = documents.select("doc_id", kept.alias("held_out"), score("text", trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
