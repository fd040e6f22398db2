"""Toxicity classifier: a bidirectional gated recurrent network with attention.

A text is read in overlapping windows of words. Each word enters the network
as a learned vector of the word itself, if it is common enough to have one,
joined with the mean of vectors of its three-byte pieces, which also cover
rare and altered words. Two recurrent passes, one in each direction, are pooled
with attention into one logit per window. The text's score is its highest
window's logit, calibrated on labelled documents.

Labels are per document, not per window: training repeatedly takes each
document's most suspicious window under the model so far.

Defined results: null and empty texts are one window without words and get a
score like any other; rows with a null id are scored but never learned from.
Without labelled rows of both classes every text gets the (smoothed) share of
toxic labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labelled import held_out, labelled_sample
from barlake.llm.text import Words, read, slices, utf8, words

WINDOW, STRIDE = 32, 16
UNITS, WORD_SIZE, PIECE_SIZE = 8, 8, 8
PIECES = 4096
VOCABULARY = 20_000
LEAST_DOCUMENTS = 3
WINDOWS_AT_ONCE = 1024
BATCH = 128

LEARNED_ROWS = 3_000
"""Labelled documents learned from at most."""

REJECTED_FROM = 0.3
"""Score from which a document counts as toxic: missing one costs more than losing a clean one."""

# Punctuation parts words; letters, digits and all bytes beyond ASCII form them.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a slice, the hashed pieces of all words, and where each word's pieces begin.

    A word of n bytes has n pieces: every byte with its two neighbours, spaces at the edges.
    """
    data, bounds = utf8(pc.utf8_lower(texts))
    data = WORD_BYTES[data]
    found = words(data, bounds)
    padded = np.full(len(data) + 2, 32, np.uint32)
    padded[1:-1] = data
    at = np.flatnonzero(data > 32)
    packed = padded[at] | padded[at + 1] << np.uint32(8) | padded[at + 2] << np.uint32(16)
    pieces = (packed * np.uint32(2654435761)) >> np.uint32(32 - 12)
    return found, pieces.astype(np.uint16), np.concatenate([[0], np.cumsum(found.ends - found.starts)])[:-1]


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end of the row's words, and row, of all overlapping windows; one at least per row."""
    counts = np.diff(bounds)
    per_text = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    rows = np.repeat(np.arange(len(counts)), per_text)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return bounds[rows] + step * STRIDE, bounds[rows + 1], rows


@dataclass
class Network:
    """Weights, with one slice for each reading direction where the first axis is 2."""

    vocabulary: np.ndarray  # sorted hashes; word k has row k + 1 of "word", row 0 stands for all others
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    calibration: tuple[float, float] = (1.0, 0.0)

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def inputs(self, found: Words, pieces: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The input vector of each word, and a last one of zeros for places without a word."""
        w = self.weights
        out = np.zeros((len(found.hashes) + 1, WORD_SIZE + PIECE_SIZE), np.float32)
        if len(found.hashes):
            out[:-1, :WORD_SIZE] = w["word"][self.word_numbers(found.hashes)]
            out[:-1, WORD_SIZE:] = np.add.reduceat(w["piece"][pieces], begins) / (found.ends - found.starts)[:, None]
        return out

    def forward(self, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows. ``x``: place, window, input size; ``real``: which places hold a word."""
        w, (places, n, _) = self.weights, x.shape
        gates = np.stack([x @ w["input"][0], x[::-1] @ w["input"][1]]) + w["bias"][:, None, None]
        h = np.zeros((2, n, UNITS), np.float32)
        states, steps = np.empty((2, places, n, UNITS), np.float32), []
        for t in range(places):
            inner = h @ w["state"]
            zr = sigmoid(gates[:, t, :, : 2 * UNITS] + inner[:, :, : 2 * UNITS])
            z, r = zr[:, :, :UNITS], zr[:, :, UNITS:]
            new = np.tanh(gates[:, t, :, 2 * UNITS :] + r * inner[:, :, 2 * UNITS :])
            if keep:
                steps.append((h, z, r, new, inner[:, :, 2 * UNITS :]))
            h = new + z * (h - new)
            states[:, t] = h
        both = np.concatenate([states[0], states[1, ::-1]], 2)
        strength = np.where(real, both @ w["attention"], -1e9)
        strength = np.exp(strength - strength.max(0)) * real
        strength /= np.maximum(strength.sum(0), 1e-9)
        pooled = np.einsum("tn,tnk->nk", strength, both)
        logits = pooled @ w["out"] + w["out_bias"]
        return logits, {"x": x, "steps": steps, "both": both, "strength": strength, "pooled": pooled} if keep else {}

    def backward(self, slope: np.ndarray, kept: dict) -> tuple[dict, np.ndarray]:
        """Gradients of the weights and of the inputs, from the slope of the loss at each logit."""
        w, both, strength = self.weights, kept["both"], kept["strength"]
        gradient = {"out": kept["pooled"].T @ slope, "out_bias": slope.sum()}
        pooled = slope[:, None] * w["out"]
        towards = np.einsum("nk,tnk->tn", pooled, both)
        at = strength * (towards - (strength * towards).sum(0))
        gradient["attention"] = np.einsum("tn,tnk->k", at, both)
        d_both = strength[:, :, None] * pooled + at[:, :, None] * w["attention"]
        d_states = np.stack([d_both[:, :, :UNITS], d_both[::-1, :, UNITS:]])
        d_gates = np.empty((2, len(both), both.shape[1], 3 * UNITS), np.float32)
        gradient["state"], carried = np.zeros_like(w["state"]), 0
        for t in reversed(range(len(both))):
            h, z, r, new, inner = kept["steps"][t]
            d = d_states[:, t] + carried
            d_new = d * (1 - z) * (1 - new**2)
            d_z, d_r = d * (h - new) * z * (1 - z), d_new * inner * r * (1 - r)
            d_gates[:, t] = np.concatenate([d_z, d_r, d_new], 2)
            d_inner = np.concatenate([d_z, d_r, d_new * r], 2)
            gradient["state"] += h.transpose(0, 2, 1) @ d_inner
            carried = d * z + d_inner @ w["state"].transpose(0, 2, 1)
        gradient["bias"] = d_gates.sum((1, 2))
        x = kept["x"].reshape(-1, kept["x"].shape[2])
        forth, back = d_gates[0].reshape(len(x), -1), d_gates[1, ::-1].reshape(len(x), -1)
        gradient["input"] = np.stack([x.T @ forth, x.T @ back])
        return gradient, forth @ w["input"][0].T + back @ w["input"][1].T

    def window_logits(self, vectors: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Logits of windows of a slice, given the input vectors of its words."""
        out = np.empty(len(first), np.float32)
        for a in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(a, a + WINDOWS_AT_ONCE)
            at = first[part] + np.arange(WINDOW)[:, None]
            real = at < end[part]
            out[part] = self.forward(vectors[np.where(real, at, len(vectors) - 1)], real)[0]
        return out

    def highest(self, texts: pa.Array) -> np.ndarray:
        """The highest window logit of each text."""
        out = []
        for part in slices(texts):
            found, pieces, begins = read_words(part)
            first, end, rows = windows(found.bounds)
            best = np.full(len(part), -np.inf)
            np.maximum.at(best, rows, self.window_logits(self.inputs(found, pieces, begins), first, end))
            out.append(best)
        return np.concatenate(out) if out else np.empty(0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        slope, shift = self.calibration
        return sigmoid(slope * self.highest(texts) + shift) if self.weights else np.full(len(texts), sigmoid(np.float64(shift)))


def _calibrated(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns highest logits into probabilities."""
    x, by = np.column_stack([logits, np.ones(len(y))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ by)
        by += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * (by - [1, 0]))
    return max(float(by[0]), 1e-3), float(by[1])


def fit(texts: pa.Array, y: np.ndarray, rounds: int = 3, steps: int = 60, decay: float = 1e-2, seed: int = 1) -> Network:
    """Train on texts and their labels (0 to 1)."""
    share = (y.sum() + 1) / (len(y) + 2)
    if not len(y) or (y > 0.5).all() or not (y > 0.5).any():
        return Network(np.empty(0, np.uint64), {}, (0.0, float(np.log(share / (1 - share)))))
    y = (y > 0.5).astype(np.float32)
    parts = [read_words(part) for part in slices(texts)]
    hashes, lengths = (np.concatenate(x) for x in zip(*((found.hashes, found.ends - found.starts) for found, _, _ in parts), strict=True))
    pieces, begins = np.concatenate([pieces for _, pieces, _ in parts]), np.cumsum(lengths) - lengths
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([found.counts for found, _, _ in parts]))])
    rows = np.repeat(np.arange(len(y)), np.diff(bounds))
    order = np.lexsort((rows, hashes))
    once = order[np.diff(hashes[order], prepend=np.uint64(0)).astype(bool) | np.diff(rows[order], prepend=-1).astype(bool)]
    vocabulary, of, documents = np.unique(hashes[once], return_inverse=True, return_counts=True)
    toxic = np.bincount(of, y[rows[once]], len(vocabulary))
    common = np.sort(np.argsort(-documents, kind="stable")[:VOCABULARY])
    common = common[documents[common] >= LEAST_DOCUMENTS]
    random = np.random.default_rng(seed)

    def draw(*shape: int, scale: float) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    net = Network(vocabulary[common])
    size = WORD_SIZE + PIECE_SIZE
    net.weights = w = {
        "word": draw(len(common) + 1, WORD_SIZE, scale=0.1), "piece": draw(PIECES, PIECE_SIZE, scale=0.3),
        "input": draw(2, size, 3 * UNITS, scale=size**-0.5), "state": draw(2, UNITS, 3 * UNITS, scale=UNITS**-0.5), "bias": np.zeros((2, 3 * UNITS), np.float32),
        "attention": draw(2 * UNITS, scale=0.1), "out": draw(2 * UNITS, scale=0.3), "out_bias": np.zeros((), np.float32),
    }
    # Words start with their log odds of lying in toxic documents, shrunk towards none for rare ones.
    odds = np.log((toxic[common] + 3 * share) / (documents[common] - toxic[common] + 3 * (1 - share)) * (1 - share) / share)
    w["word"][1:, 0] = odds
    first, end, of_text = windows(bounds)
    numbers = np.append(net.word_numbers(hashes), 0)
    suspicion = w["word"][numbers, 0]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0

    def all_logits() -> np.ndarray:
        return np.concatenate([net.window_logits(net.inputs(*part), *windows(part[0].bounds)[:2]) for part in parts])

    for turn in range(rounds):
        if turn:
            logits = all_logits()
        else:
            at = first[:, None] + np.arange(WINDOW)
            logits = np.where(at < end[:, None], suspicion[np.minimum(at, len(suspicion) - 1)], -9).max(1)
        order = np.lexsort((-logits, of_text))
        top = order[np.searchsorted(of_text, np.arange(len(y)))]
        clean = np.flatnonzero(y[of_text] == 0)
        chosen = np.concatenate([top, random.choice(clean, min(len(clean), len(y)), replace=False)])
        for _ in range(steps):
            batch = random.choice(chosen, BATCH)
            at = first[batch] + np.arange(WINDOW)[:, None]
            real = at < end[batch]
            at = np.where(real, at, len(hashes))
            used, place = np.unique(at, return_inverse=True)
            used, place = used[used < len(hashes)], place.reshape(at.shape)
            counts = lengths[used]
            piece = pieces[np.repeat(begins[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            owner = np.repeat(np.arange(len(used)), counts)
            vectors = np.zeros((len(used) + 1, size), np.float32)
            if len(used):
                vectors[:-1, :WORD_SIZE] = w["word"][numbers[used]]
                vectors[:-1, WORD_SIZE:] = np.add.reduceat(w["piece"][piece], np.cumsum(counts) - counts) / counts[:, None]
            logits, kept = net.forward(vectors[np.minimum(place, len(used))], real, keep=True)
            gradient, d_x = net.backward(((sigmoid(logits) - y[of_text[batch]]) / len(batch)).astype(np.float32), kept)
            d_vectors = np.zeros((len(used) + 1, size), np.float32)
            np.add.at(d_vectors, np.minimum(place, len(used)).ravel(), d_x)
            gradient["word"], gradient["piece"] = np.zeros_like(w["word"]), np.zeros_like(w["piece"])
            np.add.at(gradient["word"], numbers[used], d_vectors[:-1, :WORD_SIZE])
            np.add.at(gradient["piece"], piece, (d_vectors[:-1, WORD_SIZE:] / np.maximum(counts, 1)[:, None])[owner])
            step += 1
            for k, (mean, square) in moments.items():  # Adam
                mean += 0.1 * (gradient[k] - mean)
                square += 0.001 * (gradient[k] ** 2 - square)
                w[k] -= (0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-7) + decay * w[k]).astype(np.float32)
    best = np.full(len(y), -np.inf)
    np.maximum.at(best, of_text, all_logits())
    net.calibration = _calibrated(best, y)
    return net


def train(documents: DataFrame, labels: DataFrame, learn: Column | str | None = None, rows: int = LEARNED_ROWS) -> Network:
    """Fit on up to ``rows`` labelled documents, a fixed pseudo-random choice; ``labels`` has
    ``doc_id`` and ``toxic``, and ``learn`` is a condition on ``doc_id``."""
    found = labelled_sample(documents, labels, "toxic", rows, learn).orderBy("doc_id", "text").toArrow()
    return fit(found["text"].combine_chunks() if len(found) else pa.array([], pa.string()), found["label"].to_numpy())


def score(text: str, network: Network) -> Column:
    """Probability (0 to 1) that a text is toxic, as a double column."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts).astype(float), pa.float64())

    return probability(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a quarter of the ids, by checksum, is held out from learning."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    kept = held_out(4, 2)
    network = train(documents, labels, ~kept)
    scored = documents.select("doc_id", kept.alias("held_out"), score("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int"))
