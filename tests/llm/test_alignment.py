"""Token groups and links of two tokenizers against whole-text tokenisation and plain loops."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlake.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.A_FILE, alignment.B_FILE)]
# Made-up texts with the characters that tokenizers treat in a special way.
TEXTS = [
    "The cat sat.", "one", " two  spaces   here ", "lines\nand\r\n tabs\t x \n", "don't I'll we 'd", "naïve façade – “quoted” €5 ½", "日本語の文 と 中文",
    "\U0001f600\U0001f469‍\U0001f52c ok", "<|endoftext|> and <s> </s> <unk> <0x41>", "x" * 500, "a b " * 400, "12345 67.8e9 -- ...!?", "\x1c a \x00 b\x85c \xa0d e f g",
    "mark ▁ itself", "tail ", " ", "  ", "\n", "é combining", None, "",
]


@pytest.fixture(scope="module")
def plain():
    """Ids, groups and links of a text, from its whole tokenisation."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte = alignment.byte_of_character()

    def align(text):
        if not text:
            return [], []
        x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        x_bytes = [bytes(byte[c] for c in a.id_to_token(k)) for k in x]
        y_bytes = [bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in y]
        if not b"".join(x_bytes) == b"".join(y_bytes) == (" " + text).encode():
            return [], []
        x_at = [i for i, t in enumerate(x_bytes) for _ in t]
        y_at = [j for j, t in enumerate(y_bytes) for _ in t]
        links = sorted(set(zip(x_at, y_at, strict=True)))
        groups, i, j = [], 0, 0
        for p in range(1, len(x_at) + 1):
            if p == len(x_at) or x_at[p] != x_at[p - 1] and y_at[p] != y_at[p - 1]:
                groups.append((x[i : x_at[p - 1] + 1], y[j : y_at[p - 1] + 1]))
                i, j = x_at[p - 1] + 1, y_at[p - 1] + 1
        return groups, [(x[i], y[j]) for i, j in links]

    return align


def check(texts, rows, plain):
    expected = [plain(t) for t in texts]
    documents = Counter(pair for _, links in expected for pair in set(links))
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    for k, (groups, links) in enumerate(expected):
        row = rows[k]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), texts[k]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(documents[x] == most[x[0]] for x in links)
        assert row.count_sum == sum(documents[x] for x in links)


def test_common_ends_equal_the_intersection():
    rng = random.Random(4)
    for _ in range(300):
        total = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, total + 1), rng.randint(1, total)), total}) for _ in range(2))
        both = sorted(set(a) & set(b))
        assert alignment.common_ends(np.array(a), np.array(b)).tolist() == both


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_odd_texts_equal_whole_tokenisation(spark, plain, broadcast_pairs):
    docs = spark.createDataFrame([(k, t, 1.5, "old") for k, t in enumerate(TEXTS)], "doc_id long, text string, row double, n_a string")
    found = alignment.with_counts(alignment.aligned(docs, *FILES), broadcast_pairs).collect()
    assert all(r.row == 1.5 for r in found)
    check(TEXTS, {r.doc_id: r for r in found}, plain)


def test_documents_equal_whole_tokenisation(spark, plain):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in alignment.with_counts(alignment.aligned(docs, *FILES)).collect()}
    check(list(texts.values()), [found[k] for k in texts], plain)


def test_a_worker_forgets_words_and_goes_on(plain, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 3)
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    for _ in range(2):
        for text in ["one two three four five", "six " + "long" * 40, "one two"]:
            groups, _ = plain(text)
            numbers, *_ = aligner.texts([text])
            assert numbers[2].tolist() == [len(groups)]
            assert len(aligner.known) < 10


def test_no_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert alignment.with_counts(alignment.aligned(docs.limit(0), *FILES)).count() == 0
    rows = alignment.with_counts(alignment.aligned(docs, *FILES)).collect()
    assert [(r.n_groups, r.count_sum) for r in rows] == [(2, 4)] * 2
