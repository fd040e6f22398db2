"""Near duplicates, fingerprints, mixing, packing, pages and vectors against plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import components, fingerprint, main_text, mixing, near_duplicates, nearest, packing, warc


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randint(0, 400)) for _ in range(n)]


def _bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, chains of edits, repeated phrases and odd rows."""
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        words = _words(rng, 120)
        for _ in range(5):
            rows.append(" ".join(words))
            words[rng.randrange(120)] = "edited"
        rows.append(" ".join(words[:60] + _words(rng, 60)))
    rows += [rows[0], rows[0].upper(), "again and again " * 300, "again and again " * 290, "two words", "two  words", None, "", " ", "x " * 30_000]
    return rows


def test_near_duplicates_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept as it is") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    bags, root = [_bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            same = (texts[i] or "") == (texts[j] or "")
            if same or a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert {i: r.class_id for i, r in found.items()} == dict(enumerate(root))
    assert all(r.kept == (r.class_id == i) and r.class_size == root.count(root[i]) and r.row == "kept as it is" for i, r in found.items())


def test_near_duplicates_of_no_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    rows = near_duplicates.near_duplicates(docs).collect()
    assert [r.class_id for r in rows] == [7] * 3 and sum(r.kept for r in rows) == 1 and next(r for r in rows if r.kept).doc_id == 7


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (95, 93)], "a long, b long")
    assert {r.node: r.root for r in components.components(links).collect()} == {**dict.fromkeys(range(1, 41), 0), 93: 90, 95: 90}


def test_fingerprints_estimate_likeness(texts):
    sketches = [fingerprint.decode(s) for s in fingerprint.sketches(pa.array(texts))]
    for i in range(1, 60):
        a, b = set(_bag(texts[i])), set(_bag(texts[i - 1]))
        assert fingerprint.resemblance(sketches[i], sketches[i - 1]) == pytest.approx(len(a & b) / len(a | b), abs=0.15)
        assert fingerprint.distinct(sketches[i]) == len(a)
    assert fingerprint.resemblance(sketches[-4], sketches[-3]) == 1.0 and not len(sketches[-4])


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, f"s{min(i % 9, 4)}", " ".join(["w"] * rng.randint(0, 50))) for i in range(400)] + [(900, None, "one two"), (901, "s0", None), (902, "s1", " lead " * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.queue(docs).select("document.source", "size", "source_size", "target", F.aggregate("draws", F.lit(0).cast("long"), lambda t, d: t + d["words"]).alias("taken")).collect()
    total = sum(r.size for r in found)
    by_source = {r.source: r for r in found}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * total)
    for source, r in by_source.items():
        assert sum(x.taken for x in found if x.source == source) == pytest.approx(r.target, abs=1)
        assert r.target <= 2 * r.source_size
    assert all(r.taken <= 2 * r.size for r in found)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8").read()
    rng, plain = random.Random(2), Tokenizer.from_str(definition)
    signs = "aAbzZéÉßİŞς Σσ.,!?'’H1²́\x01\x1c\xa0  \n\t<|>&%文ŉ"
    texts = ["".join(rng.choice(signs) for _ in range(50)) for _ in range(1500)] + ["It's, I'LL don't.", "<|endoftext|> <|ENDOFTEXT|>.", ""]
    expected = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert list(packing.WordwiseTokenizer(definition).encode(texts)) == expected


def test_packing_is_tight_and_gapless():
    lengths = np.random.default_rng(4).integers(1, 900, 3000)
    lengths[:20] = 1024
    sequence, place = packing.best_two_fit(lengths, 1024)
    order = np.lexsort((place, sequence))
    ends = place[order] + lengths[order]
    first = np.diff(sequence[order], prepend=-1) > 0
    assert (place[order][first] == 0).all() and (place[order][1:][~first[1:]] == ends[:-1][~first[1:]]).all() and ends.max() <= 1024
    assert sequence.max() + 1 <= -(-lengths.sum() // 1024) + 1


def test_packed_documents_are_whole(spark):
    docs = spark.createDataFrame([(1, "word " * 10_000), (2, None), (3, "a b"), (3, "a b")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.packed(packing.tokenized(docs, path), packing.text_bytes(docs)).collect()
    assert sorted(r.length for r in rows) == [1, 3, 3, 10_001 - 2 * 4096, 4096, 4096]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 6 and all(len(r.ids) == 4 * r.length for r in rows)


def test_main_text_of_pages():
    # A made-up page with all that surrounds an article.
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><p>Site</p></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, a lot of them, for many purposes.</div><article><h1>Head &amp; tail</h1><p>First <b>long
    paragraph</b> with some text in it.<p>Short.</p><div class="ad">Buy now</div><p>Last paragraph that ends the article.</article>
    <section id="comments"><p>Reader says a great many things about the article above.</p></section><footer>&copy; x</footer>"""
    assert main_text.main_text(page) == "Head & tail\n\nFirst long paragraph with some text in it.\n\nShort.\n\nLast paragraph that ends the article."
    assert [main_text.main_text(x) for x in ("", "<p>", "</div></p>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize("paragraphs", [2, 200])
@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Head</h1></div><div><p>{lead}</p></div><div>{body}</div><div><p>{end}</p></div>",
        "<main><h1>Head</h1><p>{lead}</p><article>{body}</article><p>{end}</p></main>",
        "<h1>Head</h1><p>{lead}</p><article>{body}</article><div>{end}</div>",
    ],
)
def test_main_text_keeps_what_stands_beside_a_long_body(layout, paragraphs):
    lead, end = "The lead says what it is about.", "A last word closes it."
    body = [f"Paragraph {i} " + "tells a good deal more about it " * 12 + "here." for i in range(paragraphs)]
    page = "<body><div><a href=/>Home</a> <a href=/all>All pages</a></div>" + layout.format(lead=lead, end=end, body="".join(f"<p>{p}</p>" for p in body)) + "</body>"
    assert main_text.main_text(page).split("\n\n") == ["Head", lead, *body, end]


@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize("repeats", [1, 12])
def test_main_text_of_a_page_in_a_form(article, repeats):
    body = [f"Paragraph {i} " + "tells a bit more " * repeats + "here." for i in range(20)]
    text = article.format("".join(f"<p>{p}</p>" for p in body))
    menu, controls = "<ul><li><a href=/>Home</a><li><a href=/all>All</a></ul>", "<label>Your name</label><input name=n><select><option>One</select><button>Send</button>"
    assert main_text.main_text(f"<body><form id=form1>{menu}{text}{controls}</form><div>&copy; x</div></body>").split("\n\n") == body
    assert main_text.main_text(f"<body>{menu}<main>{text}<form><p>Write to us</p>{controls}</form></main></body>").split("\n\n") == body


@pytest.mark.parametrize("listed", [0, warc.COPIED_PAYLOADS])
def test_archives_round_trip(spark, scratch, listed):
    large = "<p>" + "é" * 80 + "\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(3, "http://b.example/x", large), (1, "http://www.a.example/?q", large), (2, "http://a.example/", "small"), (4, None, "small"), (5, "http://b.example/\n", None), (None, "http://c.example", large)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc", listed)
    found = warc.capture_index(spark, f"{scratch}/warc").collect()
    expected = {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == expected and len(found) == 6
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: None, 4: None, 5: None, 3: 1, None: 1}
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)


def test_capture_index_keeps_every_page_of_a_large_range(spark, scratch):
    pages = spark.range(25_000).select(F.col("id").alias("page_id"), F.format_string("http://a.example/%05d", "id").alias("url"), F.lit("small").alias("html"))
    warc.write_archives(pages, f"{scratch}/warc")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = [r.page_id for r in warc.capture_index(spark, f"{scratch}/warc").select("page_id").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert found == list(range(25_000))


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    made = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(runs)]
    entries = [iter([{"url_key": f"{x:03}", "captured": "", "page_id": x, "offset": 0} for x in run]) for run in made]
    assert [e["page_id"] for e in warc.merge(entries)] == sorted(x for run in made for x in run)


@pytest.mark.parametrize("times", [1, 2])
def test_nearest_equal_brute_force(spark, times):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((300, 8)).astype(np.float32)
    x[50:120] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0, None] * 4)]
    vectors = spark.createDataFrame(rows * times, "vec_id long, embedding array<float>")
    found = nearest.nearest(vectors, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    wide, expected = x.astype(float), []
    for q in range(0, 300, 20):
        score = np.round(wide @ wide[q], 9)
        expected += [(q, int(i)) for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
    assert [(r.query_id, r.vec_id) for r in found] == expected
    assert nearest.nearest(vectors.limit(0), F.lit(True)).count() == 0
