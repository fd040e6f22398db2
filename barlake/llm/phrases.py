"""Phrase collocation mining: runs of words that stand together more often than their parts suggest.

All phrases of up to five words are counted per language, but only where all their
parts are frequent. The corpus is read three times. First its words are counted. Then
each pair of frequent words adds to a counter that its hash chooses, and last those
phrases are counted all of whose pairs have a counter that reached the least count.
Frequent words and counters go to the tasks as bitmaps of fixed size; what passes by
chance is counted in vain and falls out in the end.

A task counts in a HAT-trie: the upper part is a shallow trie of word ids, below it
hang hash tables of whole phrases. A table that has grown too large bursts into one
table per next word. When the trie is full, its largest subtrees leave the task as
sorted runs, and the shuffle brings the runs of equal first words together, where
they are merged.

Defined results: a null text is an empty one, a null language is ``und``. Repeated rows
count again. Letters A to Z count in lower case. Other columns are ignored. An empty
table gives no phrases.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.joins import PARTS, look_up
from barlake.llm.text import read, slices, utf8
from barlake.session import checkpoint_root

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
HELD_PERCENT = 100
"""A phrase is dropped if a longer one holds this share of its occurrences."""

BITMAP_BITS = 1 << 28
"""Places in a bitmap of frequent words or pairs: 32 MB."""

PART_BITS = 1 << 15
"""Places in a part of a bitmap, as bitmap_construct_agg makes it."""

PLACES_AT_ONCE = 4_000_000
"""Pairs that a task holds before it sends their counts."""

PREFIX_WORDS = 3
"""Words that decide where a phrase is merged."""

BURST = 1 << 15
"""Entries of a hash table before it bursts."""

TRIE_ENTRIES, TRIE_WORDS = 400_000, 400_000
"""Phrases and words that a task holds before it spills."""

SLICE_BYTES = 4 << 20

_byte = np.arange(256, dtype=np.uint8)
LOWER = np.where((_byte >= ord("A")) & (_byte <= ord("Z")), _byte + 32, _byte).astype(np.uint8)
ENDS_PIECE = np.isin(_byte, list(b".,;:!?\n\x0b\x0c\r"))
IN_WORD = ~ENDS_PIECE & ~np.isin(_byte, list(b" \t"))


class HatTrie:
    """Counts of paths, which are rows of ids of equal width, padded with zeros."""

    def __init__(self, width: int, burst: int = BURST) -> None:
        self.width, self.burst = width, burst
        self.root: dict[int, Node] = {}
        self.entries = 0

    def add(self, paths: np.ndarray, counts: np.ndarray) -> None:
        """Count paths; those with equal first ids must follow each other."""
        keys = np.ascontiguousarray(paths, "<u4").view(f"V{4 * self.width}").ravel().tolist()
        self._add(self.root, paths, keys, counts.tolist(), 0, 0, len(keys))

    def _add(self, node: dict[int, Node], paths: np.ndarray, keys: list[bytes], counts: list[int], depth: int, a: int, b: int) -> None:
        column = paths[a:b, depth]
        cuts = [a, *(np.flatnonzero(column[1:] != column[:-1]) + a + 1).tolist(), b]
        for word, begin, end in zip(paths[cuts[:-1], depth].tolist(), cuts, cuts[1:], strict=False):
            below = node.get(word)
            if isinstance(below, dict):
                self._add(below, paths, keys, counts, depth + 1, begin, end)
                continue
            if below is None:
                below = node[word] = Table()
            held, table = len(below.counts), below.counts
            for k in range(begin, end):
                table[keys[k]] = table.get(keys[k], 0) + counts[k]
            self.entries += len(table) - held
            if len(table) > self.burst and depth + 2 < self.width:  # by the last word each table would hold one path
                node[word] = self._burst(table, depth + 1)

    def _burst(self, table: dict[bytes, int], depth: int) -> dict[int, Node]:
        node: dict[int, Node] = {}
        for key, count in table.items():
            word = int.from_bytes(key[4 * depth : 4 * depth + 4], "little")
            node.setdefault(word, Table()).counts[key] = count
        return node

    def _tables(self, node: dict[int, Node]) -> Iterator[tuple[dict[int, Node], int]]:
        for word, below in node.items():
            if isinstance(below, dict):
                yield from self._tables(below)
            else:
                yield node, word

    def spill(self, left: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until ``left`` entries or fewer are held; returns their paths and counts."""
        tables = sorted(self._tables(self.root), key=lambda at: -len(at[0][at[1]].counts))
        keys: list[bytes] = []
        counts: list[int] = []
        for node, word in tables:
            if self.entries <= left:
                break
            taken = node.pop(word).counts
            self.entries -= len(taken)
            keys += taken.keys()
            counts += taken.values()
        return np.frombuffer(b"".join(keys), "<u4").reshape(-1, self.width), np.array(counts, np.int64)


class Table:
    """A hash table at the lower end of a trie."""

    __slots__ = ("counts",)

    def __init__(self) -> None:
        self.counts: dict[bytes, int] = {}


Node = dict[int, "Node"] | Table


class PhraseCounter:
    """Counts the phrases of some lengths in a task.

    ``frequent`` is a bitmap of runs of ``run`` words; only phrases all of whose runs are in it count.
    """

    def __init__(self, lengths: range, run: int = 0, frequent: np.ndarray | None = None) -> None:
        self.lengths, self.run, self.frequent = lengths, run, frequent
        self.trie = HatTrie(1 + lengths[-1])
        self.forget()

    def forget(self) -> None:
        self.ids: dict[bytes, int] = {b"": 0}
        self.hashes = array("Q", [0])

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The ids of different words; new ones get the next numbers."""
        names = words.to_pylist()
        found = list(map(self.ids.get, names))
        if None in found:
            new = [name for name, number in zip(names, found, strict=True) if number is None]
            self.hashes.extend(map(xxhash.xxh64_intdigest, new))
            self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new)), strict=True))
            found = list(map(self.ids.get, names))
        return np.array(found, np.int64)

    def places(self, language: np.ndarray, *words: np.ndarray) -> np.ndarray:
        """The place of each run of words of a language in a bitmap; the id 0 adds nothing."""
        hashes = np.array(self.hashes, np.uint64)
        place = hashes[language]
        for word in words:
            place = np.where(word > 0, (place << np.uint64(19) | place >> np.uint64(45)) ^ hashes[word], place)
        return (place % np.uint64(BITMAP_BITS)).astype(np.int64)

    def coded(self, texts: pa.Array, languages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, id and piece of text of each word; neither column has nulls."""
        data, bounds = utf8(texts)
        filled = np.flatnonzero(np.diff(bounds))
        begins = bounds[filled]
        solid, cut = IN_WORD[data], ENDS_PIECE[data]
        cut[begins] = True
        inside = np.concatenate([[False], solid[:-1]])
        inside[begins] = False
        starts = np.flatnonzero(solid & ~inside)
        if not len(starts):
            return (np.empty(0, np.int64),) * 3
        letters = LOWER[data[solid]]
        # Without the bytes between words, each word ends where the next begins.
        lengths = np.diff(np.flatnonzero(np.append((~inside)[solid], True)))
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        word = self.numbers(words.dictionary)[words.indices.to_numpy()]
        piece = np.searchsorted(np.flatnonzero(cut), starts, side="right")
        names = languages.cast(pa.large_binary()).dictionary_encode()
        name = self.numbers(names.dictionary)[names.indices.to_numpy()]
        return name[filled][np.searchsorted(begins, starts, side="right") - 1], word, piece

    def runs(self, language: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
        """The place of the run of words that begins at each word, but for the last few."""
        runs = max(len(word) - length + 1, 0)
        return self.places(language[:runs], *(word[k : k + runs] for k in range(length)))

    def passed(self, places: np.ndarray) -> np.ndarray:
        return (self.frequent[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)

    def pairs(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """The places of all pairs of frequent words."""
        language, word, piece = self.coded(texts, languages)
        good = self.passed(self.runs(language, word, 1))
        return self.runs(language, word, 2)[good[:-1] & good[1:] & (piece[:-1] == piece[1:])]

    def add(self, texts: pa.Array, languages: pa.Array) -> None:
        """Count the phrases of some texts."""
        language, word, piece = self.coded(texts, languages)
        if not len(word):
            return
        if self.run:
            known = self.passed(self.runs(language, word, self.run))
        else:
            names, totals = np.unique(language, return_counts=True)
            # The phrase of no words counts all words.
            self.trie.add(np.pad(names[:, None], ((0, 0), (0, self.trie.width - 1))), totals)
        # A phrase is numbered by the number of its words but the last, and the last.
        at, number = np.arange(len(word)), language
        for length in range(1, self.lengths[-1] + 1):
            good = at + length <= len(word)
            good[good] = piece[at[good]] == piece[at[good] + length - 1]
            if self.run and length >= self.run:
                good[good] = known[at[good] + length - self.run]
            at, number = at[good], number[good]
            if not len(at):
                return
            _, first, number, counts = np.unique(number << 32 | word[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
            if length in self.lengths:
                paths = np.zeros((len(first), self.trie.width), np.uint32)
                paths[:, 0] = language[at[first]]
                for k in range(length):
                    paths[:, k + 1] = word[at[first] + k]
                self.trie.add(paths, counts)

    def spill(self, left: int = 0) -> pa.RecordBatch:
        """Take the largest subtrees out of the trie, as a run sorted by prefix."""
        paths, counts = self.trie.spill(left)
        prefix = self.places(paths[:, 0], *paths[:, 1 : 1 + PREFIX_WORDS].T)
        order = np.argsort(prefix, kind="stable")
        paths, counts, prefix = paths[order], counts[order], prefix[order]
        texts = pa.array(list(self.ids), pa.binary())
        filled = paths[:, 1:] > 0
        words = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(filled.sum(1))]).astype(np.int32), texts.take(pa.array(paths[:, 1:][filled])))
        phrase, language = pc.binary_join(words, b" ").cast(pa.string()), texts.take(pa.array(paths[:, 0])).cast(pa.string())
        if not left:
            self.forget()
        return pa.RecordBatch.from_arrays([pa.array(prefix), language, phrase, pa.array(counts)], names=["prefix", "lang", "phrase", "count"])


def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts and languages, a few megabytes at a time."""
    for batch in batches:
        at = 0
        for texts in slices(batch["text"], SLICE_BYTES):
            yield texts, batch["lang"].slice(at, len(texts))
            at += len(texts)


def phrase_counts(texts: DataFrame, lengths: range, least: int, run: int = 0, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``count`` and ``prefix`` of all phrases of some lengths that occur ``least`` times.

    Counting without a bitmap of ``frequent`` runs also gives the number of all words of a
    language, as the count of the empty phrase.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(lengths, run, bitmap.value)
        for some in read_slices(batches):
            counter.add(*some)
            if len(counter.ids) > TRIE_WORDS:
                yield counter.spill()
            elif counter.trie.entries > TRIE_ENTRIES:
                yield counter.spill(TRIE_ENTRIES // 2)
        yield counter.spill()

    runs = texts.mapInArrow(count, "prefix long, lang string, phrase string, count long")
    merged = runs.repartition("prefix").groupBy("prefix", "lang", "phrase").agg(F.sum("count").alias("count"))
    return merged.filter((F.col("count") >= least) | (F.col("phrase") == "")).checkpoint()


def frequent_pairs(texts: DataFrame, least: int, words: np.ndarray) -> np.ndarray:
    """A bitmap that holds, perhaps among others, the places of all pairs of words that occur ``least`` times.

    Tasks send the counts of places only, about two bytes for each.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(words)

    def packed(places: list[np.ndarray]) -> pa.RecordBatch:
        place, count = np.unique(np.concatenate([np.empty(0, np.int64), *places]), return_counts=True)
        part, first = np.unique(place // PART_BITS, return_index=True)
        step = np.diff(place % PART_BITS, prepend=0)
        step[first] = place[first] % PART_BITS
        bounds = np.append(first, len(place))
        columns = [(step, "<u2"), (np.minimum(count, least), "<u4")]
        cut = ([values[a:b].astype(kind).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)] for values, kind in columns)
        return pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(x, pa.binary()) for x in cut)], names=["part", "steps", "counts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, places = PhraseCounter(range(2, 3), 1, bitmap.value), []
        for some in read_slices(batches):
            places.append(counter.pairs(*some))
            if len(counter.ids) > TRIE_WORDS:
                counter.forget()
            if sum(map(len, places)) > PLACES_AT_ONCE:
                yield packed(places)
                places = []
        yield packed(places)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["part"], row["steps"], row["counts"]) for batch in batches for row in batch.to_pylist())
        for part, some in groupby(rows, key=itemgetter(0)):
            total = np.zeros(PART_BITS, np.int64)
            for _, steps, counts in some:
                total[np.cumsum(np.frombuffer(steps, "<u2"), dtype=np.int64)] += np.frombuffer(counts, "<u4")
            bits = np.packbits(total >= least, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([bits], pa.binary())], names=["part", "bits"])

    sent = texts.mapInArrow(gather, "part long, steps binary, counts binary").repartition("part").sortWithinPartitions("part")
    return assembled(sent.mapInArrow(add, "part long, bits binary"))


def frequent_words(phrases: DataFrame) -> np.ndarray:
    """The bitmap of the words among ``phrases``."""
    part = F.floor(F.col("prefix") / PART_BITS).alias("part")
    return assembled(phrases.filter("phrase <> ''").groupBy(part).agg(F.bitmap_construct_agg(F.col("prefix") % PART_BITS).alias("bits")))


def assembled(parts: DataFrame) -> np.ndarray:
    """A bitmap put together from the parts that tasks have made."""
    bitmap = np.zeros((BITMAP_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.collect():  # 4 KB each, BITMAP_BITS in all
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def scored(counts: DataFrame, held_percent: int = HELD_PERCENT) -> DataFrame:
    """``lang``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its parts at the weakest cut), ``n`` (all
    words) and ``score``, 1000 * a * n / (l * r) rounded down, of phrases that no longer one holds."""
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).filter(F.size("words") > 1)

    def stretch(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: stretch(at, k))))
    held = phrases.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(held, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < held_percent * F.col("a"), F.lit(True)))

    def side(k: Column, left: bool) -> Column:
        return F.struct(k.alias("k"), F.lit(left).alias("left"), (stretch(F.lit(1), k) if left else stretch(k + 1, size)).alias("part"))

    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.array(side(k, True), side(k, False)))
    parts = free.select("lang", "phrase", "a", F.inline(F.flatten(cuts))).checkpoint()
    found = look_up(parts, counts.select("lang", F.col("phrase").alias("part"), "count"), ["lang", "part"])
    sides = [F.max(F.when(F.col("left") == side, F.col("count"))).alias(name) for name, side in (("l", True), ("r", False))]
    found = found.groupBy("lang", "phrase", "a", "k").agg(*sides)
    found = found.join(counts.filter("phrase = ''").select("lang", F.col("count").alias("n")), "lang")
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * n) div (cast(l as decimal(19, 0)) * r)")
    weakest = found.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``. Phrases are ranked in parts first, so that no
    task sorts all phrases of a language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The best phrases of each language of ``documents`` (``text``, ``lang``)."""
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = phrase_counts(texts, range(1, 2), least)
    pairs = frequent_pairs(texts, least, frequent_words(words))
    return best(scored(words.union(phrase_counts(texts, range(2, longest + 1), least, 2, pairs))), top)


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the table ``documents``."""
    found = collocations(read(spark, folder, "documents"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
