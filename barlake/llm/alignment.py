"""Alignment of the tokens that two tokenizers cut the same text into.

One tokenizer is byte-level BPE (A), the other is a sentence-piece model (B). The
places where tokens of both end cut a text into groups, the smallest stretches that
are whole in both. Two tokens are linked if their bytes overlap. Over the whole
corpus, the number of documents that hold a pair of ids linked tells which token of
B stands for a token of A.

Groups are found by divide and conquer: a common end near the middle of a stretch is
looked up by bisection, both halves are divided again, and a stretch without a common
end is a group. Neither tokenizer joins across a single space between two words, so a
text is first divided there, and a word that a worker has met before keeps its groups.

Defined results: a text that is null or empty, or that either tokenizer does not give
back byte by byte, has no tokens: its numbers are zero and its groups are empty. Each
row is a document, repeated ones too. All input columns but ``text`` are kept; those
that have the name of a result are replaced. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from barlake.llm.joins import look_up
from barlake.llm.text import read, slices, utf8
from barlake.session import work_dir

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
"""A single space between two characters that are not white space."""

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Byte-level BPE never joins across these parts of a text."""

KNOWN_WORDS, KNOWN_PAIRS = 400_000, 4_000_000
"""Words, and links in them, that a worker remembers before it starts anew."""

WORDS_AT_ONCE = 1000
"""Words that are tokenised in one call."""

BROADCAST_PAIRS = 1_000_000
"""Most pairs of ids that are sent to every executor; more are joined by a shuffle."""

RESULTS = [
    *(StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")),
    StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(IntegerType())),
]


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ends that stand in both sorted arrays, whose last ends are equal.

    All stretches of one depth are divided at the same time. ``low`` and ``high`` bound the inner ends
    of each in ``a``. A stretch whose middle is not a common end tries the ends around it, ever farther out.
    """
    found = [a[-1:]]
    low, high, tried = np.array([0]), np.array([len(a) - 1]), np.array([0])
    while len(low := low[going := tried < high - low]):
        high, tried = high[going], tried[going]
        at = (low + high - 1) // 2 + (tried + 1) // 2 * np.where(tried % 2, 1, -1)
        end = a[at]
        common = b[np.searchsorted(b, end)] == end
        found.append(end[common])
        missed, begins, ends, cut = ~common, low[common], high[common], at[common]
        low = np.concatenate([low[missed], begins, cut + 1])
        high = np.concatenate([high[missed], cut, ends])
        tried = np.concatenate([tried[missed] + 1, np.zeros(2 * len(cut), np.int64)])
    return np.sort(np.concatenate(found))


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level token: printable ones stand for
    themselves, the others are numbered from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


def joined(parts: pa.Array, bounds: np.ndarray, between: str) -> pa.Array:
    """Join the texts of each range of an array."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), pa.scalar(between, parts.type))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def spelling(tokens: pa.Array, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bytes of a run of tokens, and where each token ends."""
    data, bounds = utf8(tokens.take(pa.array(ids)))
    return data.tobytes(), bounds[1:]


@dataclass
class Words:
    """Per word the numbers of tokens and groups (zero if it can't be spelled), the groups as text, and where its
    linked pairs of ids end among those of all words (A's id in the upper half)."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    ends: np.ndarray
    pairs: np.ndarray

    def __add__(self, more: Words) -> Words:
        counts = (np.concatenate(x) for x in ((self.n_a, more.n_a), (self.n_b, more.n_b), (self.n_groups, more.n_groups)))
        ends = np.concatenate([self.ends, more.ends + len(self.pairs)])
        return Words(*counts, pa.concat_arrays([self.groups, more.groups]), ends, np.concatenate([self.pairs, more.pairs]))


def unspelled(words: int) -> Words:
    none = np.zeros(words, np.int64)
    return Words(none, none, none, pa.array([""] * words, pa.large_string()), none, none[:0])


class Aligner:
    """Tokenises each word once on both sides and remembers its groups."""

    def __init__(self, a_definition: str, b_model: bytes) -> None:
        model = json.loads(a_definition)["model"]
        byte = byte_of_character()
        ids = {bytes(byte[c] for c in name): k for name, k in model["vocab"].items() if byte.keys() >= set(name)}
        merged = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer must follow the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        a_tokens = [b""] * (max(ids.values()) + 1)
        for token, k in ids.items():
            a_tokens[k] = token
        b_tokens = [bytes([int(x[3:-1], 16)]) if self.b.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(pieces)]
        self.a_tokens, self.b_tokens = pa.array(a_tokens, pa.large_binary()), pa.array(b_tokens, pa.large_binary())
        self.digits = pa.array([str(k) for k in range(max(len(a_tokens), len(b_tokens)))], pa.large_string())
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.words = unspelled(0)

    def align(self, words: list[str], apart: bool = False) -> Words:
        """The groups of words, from few texts made of many of them, or from each word ``apart``."""
        texts = words if apart else [" ".join(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
        spaced = [" " + text for text in texts]
        a = np.fromiter(chain.from_iterable(map(self.a.encode_ordinary, spaced)), np.int64)
        b = np.fromiter(chain.from_iterable(self.b.encode(texts, num_threads=1)), np.int64)  # puts a space in front by itself
        (a_spelled, a_ends), (b_spelled, b_ends) = spelling(self.a_tokens, a), spelling(self.b_tokens, b)
        if not a_spelled == b_spelled == "".join(spaced).encode():
            half = len(words) // 2
            return self.align(words[:half], apart) + self.align(words[half:], apart) if half else unspelled(1)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        group_ends = common_ends(a_ends, b_ends)

        def upto(ends: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.concatenate([[0], np.searchsorted(ends, of, side="right")])

        sides = (joined(self.digits.take(pa.array(ids)), upto(ends, group_ends), ",") for ids, ends in ((a, a_ends), (b, b_ends)))
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        # Between two neighbouring ends of either side, one token of A and one of B lie over each other.
        shared = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        shared = shared[np.diff(shared, prepend=-1) > 0]
        pairs = a[np.searchsorted(a_ends, shared)] << 32 | b[np.searchsorted(b_ends, shared)]
        counts = (np.diff(upto(ends, word_ends)) for ends in (a_ends, b_ends, group_ends))
        return Words(*counts, joined(groups, upto(group_ends, word_ends), ";"), upto(shared, word_ends)[1:], pairs)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Per text its numbers of tokens, groups and links, and the groups; then text and pair of ids of each link."""
        parted = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS or len(self.words.pairs) > KNOWN_PAIRS:
            self.forget()
        new = set(chain.from_iterable(parted)).difference(self.known)
        # White space at an end of a text would merge with that between words.
        edged = {word for words in parted for word in (*words[:1], *words[-1:]) if word[0].isspace() or word[-1].isspace()}
        for part, apart in ((new - edged, False), (new & edged, True)):
            if part:
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
                self.words += self.align(list(part), apart)
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parted)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(words) for words in parted])
        spelled = np.bincount(text, self.words.n_a[word] == 0, len(texts)) == 0
        text, word = text[spelled[text]], word[spelled[text]]
        links = np.diff(self.words.ends, prepend=0)[word]
        numbers = [np.bincount(text, x, len(texts)).astype(np.int64) for x in (self.words.n_a[word], self.words.n_b[word], self.words.n_groups[word], links)]
        groups = joined(self.words.groups.take(pa.array(word)), np.searchsorted(text, np.arange(len(texts) + 1)), ";")
        return np.array(numbers), groups, np.repeat(text, links), self.words.pairs[ranges(self.words.ends[word] - links, links)]


_aligners: dict[int, Aligner] = {}


def aligned(documents: DataFrame, a_tokenizer: str, b_tokenizer: str) -> DataFrame:
    """Per document the numbers of tokens (``n_a``, ``n_b``), ``n_groups`` and ``n_links``, the
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and each linked pair of ids once (``pairs``: A's id times
    2^32 plus B's) with how often it stands there (``times``).

    The arguments name the two tokenizers' files; their content is sent to the workers.
    """
    definition, model = Path(a_tokenizer).read_text(encoding="utf-8"), Path(b_tokenizer).read_bytes()
    names = {field.name for field in RESULTS} | {"text"}
    kept = [c for c in documents.columns if c not in names]
    schema = StructType([*(documents.schema[c] for c in kept), *RESULTS])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash((definition, model))
        aligner = _aligners.get(key) or _aligners.setdefault(key, Aligner(definition, model))
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                numbers, groups, text, pair = aligner.texts(texts.to_pylist())
                order = np.lexsort((pair, text))
                text, pair = text[order], pair[order]
                first = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(pair, prepend=-1))
                bounds = pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)), pa.int32())
                lists = [(pair[first], pa.int64()), (np.diff(first, append=len(text)), pa.int32())]
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values, kind)) for values, kind in lists]
                rows = batch.slice(at, len(texts)).select(kept)
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, numbers), groups.cast(pa.string()), *lists], names=schema.names)
                at += len(texts)

    return documents.select(*[F.col(f"`{c}`") for c in kept], F.col("text")).mapInArrow(align, schema)


def pair_counts(documents: DataFrame) -> DataFrame:
    """Each linked pair of ids (``pair``), in how many documents it stands (``documents``), and whether no
    other pair with its A id stands in more (``best``)."""
    counts = documents.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    # An id of A has no more partners than B has ids.
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_counts(documents: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Replace the ``pairs`` and ``times`` of aligned documents by ``n_best``, the number of links whose pair
    is the most frequent one of its A id, and ``count_sum``, the sum of the pairs' document counts over all links.

    The documents are stored in the shared work folder first, so texts are tokenised once.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "alignment")
    documents.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    documents = spark.read.parquet(path)
    counts = pair_counts(documents).checkpoint()
    links = documents.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    few = counts.limit(broadcast_pairs + 1).count() <= broadcast_pairs
    counted = links.join(F.broadcast(counts), "pair") if few else look_up(links, counts, ["pair"])
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    sums = counted.groupBy("_row").agg(best, F.sum(F.col("documents") * F.col("times")).alias("count_sum"))
    found = documents.drop("pairs", "times", "n_best", "count_sum").join(sums, "_row", "left").drop("_row")
    return found.fillna(0, ["n_best", "count_sum"])


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token groups (as a digest) and how usual its links are. ``tokenizers`` is the folder of both files."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = aligned(read(spark, folder, "documents").select("doc_id", "text"), os.path.join(tokenizers, A_FILE), os.path.join(tokenizers, B_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_counts(documents.withColumn("groups_sha256", digest).drop("groups"))
