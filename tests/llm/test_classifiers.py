"""Quality, toxicity and language on made-up texts, held-out ones included."""

import random

import pyarrow as pa
import pytest

from barlake.llm import language, quality, toxicity

DOCUMENTS = "doc_id long, text string, lang string, label string"


def _sentence(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented words in two invented languages; every third text is noise, every fourth insults."""
    rng = random.Random(5)
    rows = []
    for i in range(240):
        lang = "aa" if i % 2 else "bb"
        text = _sentence(rng, ["ka", "lo", "mi", "ren"] if i % 2 else ["zu", "të", "brin", "gox"], 60)
        if i % 3 == 0:
            text = " ### ".join(text.split())
        if i % 4 == 0:
            text += " you vile grubb " + text[:80]
        rows.append((i, text, lang, None))
    # Odd rows: null and empty texts, no letters, one very long text, a repeated row, a null id.
    rows += [(300, None, None, None), (301, "", None, None), (302, "12 34 !!", "aa", None), (303, "kalo " * 40_000, "aa", None), rows[1], (None, "kalo miren", "aa", None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _labels(spark, name, every):
    return spark.createDataFrame([(i, int(i % every == 0) if name == "toxic" else int(i % every != 0)) for i in range(240)] + [(1, None), (None, 1)], f"doc_id long, {name} int")


LEARNED = "doc_id % 5 <> 1"


def test_quality_of_held_out_documents(spark, documents):
    trees = quality.train(documents, _labels(spark, "quality", 3), LEARNED)
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality.score("text", trees).alias("s")).collect()}
    held_out = [i for i in range(240) if i % 5 == 1]
    assert all((scores[i] >= 0.5) == (i % 3 != 0) for i in held_out)
    assert all(0 <= s <= 1 for s in scores.values()) and documents.count() == 246


def test_toxicity_of_held_out_documents(spark, documents):
    network = toxicity.train(documents, _labels(spark, "toxic", 4), LEARNED)
    scores = {r.doc_id: r.s for r in documents.select("doc_id", toxicity.score("text", network).alias("s")).collect()}
    held_out = [i for i in range(240) if i % 5 == 1]
    right = sum((scores[i] >= toxicity.REJECTED_FROM) == (i % 4 == 0) for i in held_out)
    assert right >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in scores.values())


def test_toxic_words_are_found_at_the_end_of_a_long_text(spark, documents):
    network = toxicity.train(documents, _labels(spark, "toxic", 4), LEARNED)
    clean = "kalo miren loka " * 5_000
    low, high = network.score(pa.array([clean, clean + "you vile grubb"]))
    assert low < toxicity.REJECTED_FROM <= high


def test_language_of_held_out_documents(spark, documents):
    found = documents.select("doc_id", "lang", language.identify("text", language.train(documents, LEARNED)).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in found if r.doc_id is not None and r.doc_id < 240 or r.doc_id == 303)
    assert {r.doc_id: r.f.lang for r in found if r.doc_id in (300, 301, 302)} == {300: "und", 301: "und", 302: "und"}


def test_nothing_to_learn_from(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert none.select(quality.score("text", quality.train(none, labels))).count() == 0
    row = documents.limit(1)
    assert row.select(quality.score("text", quality.train(none, labels))).first()[0] == pytest.approx(0.5)
    assert row.select(toxicity.score("text", toxicity.train(none, labels))).first()[0] == pytest.approx(0.5)
    assert row.select(language.identify("text", language.train(none))["lang"]).first()[0] == "und"
