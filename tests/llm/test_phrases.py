"""Phrase counts, scores and ranks against plain loops."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import phrases


def plain(rows, longest, least, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    frequent = {x: a for x, a in counts.items() if len(x) > 2 and a >= least}
    for (lang, *words), a in frequent.items():
        inner = {(lang, *words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {(lang, *words)}
        for x in inner:
            found[x] = max(found.get(x, 0), a)
    out = {}
    for (lang, *words), a in frequent.items():
        if 100 * found.get((lang, *words), 0) >= 100 * a:
            continue
        sides = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(sides))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *sides[k]))
    return [
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, lines in out.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(lines)[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with planted phrases, marks, odd blanks and languages."""
    rng = random.Random(5)
    words = ["a", "B", "the", "Él", "on", "été", "x-1", "\x1f", "\x01z", "a\xa0b", "word"]
    planted = ["new york city hall", "a a a a", "New York", "of the", "on\nand on"]
    rows = []
    for _ in range(400):
        parts = [rng.choice(words if rng.random() < 0.8 else planted) + rng.choice(["", "", "", " ", ".", ",", "\t", "\r\n", "\x0b"]) for _ in range(rng.randint(0, 60))]
        rows.append((" ".join(parts), rng.choice(["en", "en", "fr", None, "und", ""])))
    return [*rows, ("again and again " * 20_000, "fr"), (None, "en"), ("", None), ("...", "de"), ("lonely", "de")]


def result(found):
    return sorted((r.lang, r.rank, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect())


@pytest.mark.parametrize(("longest", "least", "top"), [(5, 20, 2000), (5, 3, 7), (2, 20, 50)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, longest, least, top):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, count int").repartition(3)
    assert result(phrases.collocations(docs, longest, least, top)) == sorted(plain(rows, longest, least, top))


def test_full_tasks_spill(rows):
    """Counts stay right when a task spills after every few texts and tables burst early."""
    counter, counts = phrases.PhraseCounter(range(1, 4)), Counter()
    counter.trie.burst = 3
    for k, (text, lang) in enumerate(rows[:200]):
        counter.add(pa.array([text], pa.large_string()), pa.array([lang or "und"]))
        if k % 7 == 0:
            run = counter.spill(0 if k % 2 else 50)
            assert np.all(np.diff(run["prefix"].to_numpy()) >= 0)
            assert counter.trie.entries <= 50
            counts.update({(r["lang"], r["phrase"]): r["count"] for r in run.to_pylist()})
    counts.update({(r["lang"], r["phrase"]): r["count"] for r in counter.spill().to_pylist()})
    whole = phrases.PhraseCounter(range(1, 4))
    for text, lang in rows[:200]:
        whole.add(pa.array([text], pa.large_string()), pa.array([lang or "und"]))
    assert counts == {(r["lang"], r["phrase"]): r["count"] for r in whole.spill().to_pylist()}


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 900_000_000_000_007, 90_000_000_000_000_001, 3_000_000_000_000_011, 1_000_000_000_000_003
    counts = spark.createDataFrame([("en", "", n), ("en", "x", left), ("en", "y", right), ("en", "x y", a)], "lang string, phrase string, count long")
    row = phrases.scored(counts).first()
    assert row.score == 1000 * a * n // (left * right)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
