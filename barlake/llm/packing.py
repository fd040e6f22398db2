"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised, closed with an end token, and cut only where they are
longer than a sequence. Pieces then fill sequences by best-two-fit: a sequence
takes the longest piece that fits, again and again; then its smallest piece is
replaced by two unpacked ones if they fill the widened gap more tightly.

Defined results: a null text is an empty one and gives a piece of the end token
alone; repeated rows and ids are packed like different documents; an empty
table gives no sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from barlake.llm.text import read
from barlake.session import work_dir

LENGTH = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

GROUP_BYTES = 32 << 20
"""Bytes of text whose pieces one task packs together: thousands of sequences, of which only the last few can stay unfilled."""

GROUP = "_packed_together"

KNOWN_WORDS = 1_000_000
"""Words whose ids a worker remembers before it starts anew."""


class WordwiseTokenizer:
    """Encodes texts word by word and remembers the ids of words.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in turn.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.ids = {"": b""}
        self.parting = self.tokenizer.encode(PARTING, add_special_tokens=False).ids
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True

    def learn(self, words: list[str]) -> None:
        """Encode new words. Letters and the mark behind them are encoded apart, and letters in
        either case alike, so most new words are known words in another guise."""
        stems = {}
        for word in words:
            mark = word[-1] if word[-1] in MARKS and word[-2:-1].lower().isalpha() else ""
            stem = word[:-1] if mark else word
            stems[word] = stem.lower() if stem.isascii() and stem.isalpha() else stem, mark
        new = {stem for stem, _ in stems.values()}.union(MARKS).difference(self.ids)
        letters = [stem for stem in new if stem.isalpha()]
        for group, parting in ((letters, " "), (list(new.difference(letters)), f" {PARTING} ")):
            for a in range(0, len(group), WORDS_AT_ONCE):
                self.learn_group(group[a : a + WORDS_AT_ONCE], parting)
        self.ids.update((word, self.ids[stem] + self.ids[mark]) for word, (stem, mark) in stems.items() if mark or stem != word)

    def learn_group(self, words: list[str], parting: str) -> None:
        """Encode words in one call, as each call costs more than a word, and find where each ends:
        at the tokens that end a run of letters, or at the parting character."""
        ids = np.array(self.tokenizer.encode_batch_fast([parting.join(words)], add_special_tokens=False)[0].ids, "<u4")
        if parting == " ":
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            bounds = list(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)) if len(ends) else []
        else:
            ends = np.flatnonzero(ids == self.parting[0]) if len(self.parting) == 1 else ids
            bounds = list(zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=True))
        if len(bounds) == len(words):
            found = [ids[a:b].tobytes() for a, b in bounds]
        else:  # a letter that falls apart in lower case, or a word that holds the parting character
            found = [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.ids.update(zip(words, found, strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        for a in range(0, len(texts), TEXTS_AT_ONCE):
            parted = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for text in texts[a : a + TEXTS_AT_ONCE]]
            unknown = list(set().union(*parted).difference(self.ids))
            if len(self.ids) + len(unknown) > KNOWN_WORDS:
                self.ids = {"": b""}
                unknown = list(set().union(*parted) - {""})
            self.learn(unknown)
            yield from (b"".join(map(self.ids.__getitem__, words)) for words in parted)


WORDS_AT_ONCE, TEXTS_AT_ONCE = 200, 100
MARKS, WORD_END = ".,;:!?", "</w>"
PARTING = "\x01"
"""A character that has an id of its own; set between words, it shows where their ids end."""


_loaded: dict[int, WordwiseTokenizer] = {}


def tokenized(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: the columns of ``documents`` but ``text``, then ``piece`` (from 0),
    ``start``, ``length`` and ``ids`` (little-endian 32-bit numbers). ``tokenizer`` is the path of a
    tokenizer file; its content is sent to the workers."""
    definition = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _loaded.setdefault(hash(definition), None) or WordwiseTokenizer(definition)
        _loaded[hash(definition)] = words
        cut = ([ids[a : a + 4 * length] for a in range(0, len(ids), 4 * length)] for ids in (x + end for x in words.encode(texts.to_pylist())))
        return pa.array(cut, pa.list_(pa.binary()))

    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "piece", "start", "length", "ids")]
    cut = documents.select(*others, F.posexplode(pieces(F.coalesce("text", F.lit("")))).alias("piece", "ids"))
    return cut.withColumn("start", F.col("piece").cast("long") * length).withColumn("length", (F.octet_length("ids") / 4).cast("long"))


def best_two_fit(lengths: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece."""
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacity + 1), side="right")
    left = np.diff(ends, prepend=0)
    stocked = sum(1 << int(n) for n in np.flatnonzero(left))  # bit n: a piece of length n is left
    sequence, place = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(n: int) -> int:
        nonlocal stocked
        left[n] -= 1
        if not left[n]:
            stocked &= ~(1 << n)
        return n

    number = 0
    while stocked:
        chosen, gap = [], capacity
        while fitting := stocked & ((2 << gap) - 1):
            chosen.append(take(fitting.bit_length() - 1))
            gap -= chosen[-1]
            if not gap:
                break
        if gap and stocked:
            smallest = chosen[-1]
            sizes = np.flatnonzero(left[: gap + smallest])
            # For each size the largest partner that fits, which may be of the same size if two are left.
            partner = np.searchsorted(sizes, gap + smallest - sizes, side="right") - 1
            partner = np.where((partner == np.arange(len(sizes))) & (left[sizes] < 2), partner - 1, partner)
            both = np.where(partner >= 0, sizes + sizes[partner], 0) if len(sizes) else np.zeros(1, np.int64)
            if both.max() > smallest:
                one = int(both.argmax())
                pair = [int(sizes[one]), int(sizes[partner[one]])]
                left[smallest] += 1
                stocked |= 1 << smallest
                chosen[-1:] = [take(n) for n in pair]
        offset = 0
        for n in chosen:
            # Equal lengths are interchangeable: the last unpacked one in order goes first.
            ends[n] -= 1
            piece = order[ends[n]]
            sequence[piece], place[piece] = number, offset
            offset += n
        number += 1
    return sequence, place


def packed(pieces: DataFrame, text_bytes: int, capacity: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``; ``text_bytes`` sizes the groups packed together."""
    groups = max(1, -(-text_bytes // GROUP_BYTES))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = pieces.select(*[F.col(f"`{c}`") for c in columns])
    schema = StructType([*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    identity = [f"`{c}`" for c in columns if c in ("doc_id", "piece", "length")]
    group = F.pmod(F.xxhash64(*identity), F.lit(groups))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _loaded.clear()  # a worker that tokenised before needs its words no longer
        table = table.sort_by([(c.strip("`"), "ascending") for c in identity]).drop_columns(GROUP)
        sequence, place = best_two_fit(table["length"].to_numpy(), capacity)
        first = key[0].as_py() << 32
        return table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(place))

    return kept.withColumn(GROUP, group).groupBy(GROUP).applyInArrow(pack, schema)


def packed_apart(pieces: DataFrame, text_bytes: int, capacity: int = LENGTH) -> DataFrame:
    """Like :func:`packed`, for pieces with much content: these are stored once in the shared work
    folder, only their lengths are packed, and the places found are joined to them."""
    spark = pieces.sparkSession
    path = work_dir(spark, "pieces")
    names = ("sequence_id", "offset")
    pieces.drop(*names).withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    identity = [c for c in ("doc_id", "piece", "length") if c in stored.columns]
    places = packed(stored.select("_row", *identity), text_bytes, capacity).select("_row", *names)
    return stored.join(places, "_row").drop("_row")


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies among the packed sequences, with a checksum of its ids."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    pieces = tokenized(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), text_bytes(documents))
