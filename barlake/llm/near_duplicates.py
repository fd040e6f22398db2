"""Near-duplicate documents by BagMinHash signatures of word shingles.

Two texts are near duplicates if the weighted Jaccard similarity of their
five-word shingles, counted with repeats, is 0.8 or more. Classes are the
connected groups of near duplicates.

1. Equal texts become one node, so copies cost one comparison in all.
2. Each shingle drops marks of a Poisson process on the parts of a signature,
   at a rate that grows with its count in the text. Counts are split into
   blocks of doubling width with a process each, so a shingle that stands a
   thousand times costs ten processes, not a thousand. Two signatures agree in a
   part with a probability equal to the similarity.
3. Nodes that agree in a whole band of the signature are candidates. Within a
   band's bucket all members are compared with one pivot; members already in
   one class need no comparison, so a group of copies costs one comparison each.
   In buckets that still span several classes then, all members
   outside the largest class are compared with all members of other classes, in
   blocks of bounded size: no candidate pair across classes is left out.
4. Candidates are verified on their whole texts.

Defined results: a null text is an empty one; texts without words equal only
texts that are identical. Repeated rows are copies. The class is named by its
smallest doc_id; the row kept is one with that id (null ids only if there is no
other). An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from barlake.llm.components import components
from barlake.llm.text import mix, read, shingles, slices, utf8, words
from barlake.session import checkpoint_root, work_dir

SIMILARITY = 0.8
BANDS, BAND_PARTS = 21, 6
"""A pair at the similarity limit shares a band with a probability of 0.998."""

MARKS_AT_ONCE = 8

BLOCK_STRAYS, BLOCK_MEMBERS = 128, 512


def counted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct shingle of each text of a slice."""
    hashes, bounds = shingles(words(*utf8(pc.utf8_lower(texts))))
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(first)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, parts: int = BANDS * BAND_PARTS) -> np.ndarray:
    """The BagMinHash signature of each text: per part, the time of the first mark."""
    blocks = np.ceil(np.log2(counts)).astype(np.int64) + 1  # [0, 1), [1, 2), [2, 4), [4, 8) ...
    block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    row, count = np.repeat(rows, blocks), np.repeat(counts, blocks)
    seed = mix(np.repeat(hashes, blocks) + block.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    begin = np.where(block > 0, 2.0 ** (block - 1), 0.0)
    width = np.maximum(begin, 1.0)
    time, signature, drawn = np.zeros(len(row)), np.full(texts * parts, np.inf), 0
    while len(row):
        marks = np.arange(drawn, drawn + (MARKS_AT_ONCE if drawn else 1)).astype(np.uint64)
        drawn += len(marks)
        bits = mix(seed[:, None] + marks * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
        when = time[:, None] + np.cumsum(wait / width[:, None], 1)
        other = mix(bits ^ np.uint64(0xA0761D6478BD642F))
        part = (other & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)
        # A mark counts only if it falls on a part of the block that the shingle's count covers.
        level = begin[:, None] + np.floor((other >> np.uint64(32)).astype(float) * 2.0**-32 * width[:, None])
        covered = level < count[:, None]
        np.minimum.at(signature, (row[:, None] * parts + part.astype(np.int64))[covered], when[covered])
        time = when[:, -1]
        going = time <= signature.reshape(texts, parts).max(1)[row]
        row, count, seed, begin, width, time = (x[going] for x in (row, count, seed, begin, width, time))
    return signature.reshape(texts, parts)


def bucket_ids(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the ids of its bands' buckets; none without words."""
    for part in slices(texts):
        rows, hashes, counts = counted_shingles(part)
        bands = signatures(rows, hashes, counts, len(part)).view(np.uint64).reshape(len(part), BANDS, BAND_PARTS)
        ids = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.zeros((len(part), 1), np.uint64)
        for k in range(BAND_PARTS):
            ids = mix(ids ^ bands[:, :, k])
        filled = np.bincount(rows, minlength=len(part)) > 0
        yield from (x if some else x[:0] for x, some in zip(ids.view(np.int64), filled, strict=True))


def similarities(ones: pa.Array, others: pa.Array) -> Iterator[float]:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""

    def bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in slices(texts):
            rows, hashes, counts = counted_shingles(part)
            bounds = np.searchsorted(rows, np.arange(len(part) + 1))
            yield from ((hashes[a:b], counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True))

    for (h, n), (i, m) in zip(bags(ones), bags(others), strict=True):
        _, a, b = np.intersect1d(h, i, assume_unique=True, return_indices=True)
        shared = np.minimum(n[a], m[b]).sum()
        yield float(shared / max(n.sum() + m.sum() - shared, 1))


@F.arrow_udf(ArrayType(LongType()))
def _buckets(texts: pa.Array) -> pa.Array:
    return pa.array(list(bucket_ids(texts)), pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def _similarity(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(list(similarities(ones, others)), pa.float64())


def linked(strays: pa.Table, members: pa.Table, similarity: float) -> pa.Table:
    """Links between labels of near duplicates, one from each table (``label``, ``text``).

    A stray's counts are laid over the shingles of all members at once.
    """
    links = set()
    own_label, label = strays["label"].to_numpy(), members["label"].to_numpy()
    seen = 0
    for part in slices(members["text"]):
        row, hashes, counts = counted_shingles(part)
        known, at = np.unique(hashes, return_inverse=True)
        begin = np.searchsorted(row, np.arange(len(part)))
        total = np.add.reduceat(counts, begin)
        first = 0
        for some in slices(strays["text"]):
            stray_row, stray_hashes, stray_counts = counted_shingles(some)
            bounds = np.searchsorted(stray_row, np.arange(len(some) + 1))
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                place = np.minimum(np.searchsorted(known, stray_hashes[a:b]), len(known) - 1)
                held = np.where(known[place] == stray_hashes[a:b], stray_counts[a:b], 0)
                laid = np.zeros(len(known), np.int64)
                np.maximum.at(laid, place, held)
                shared = np.add.reduceat(np.minimum(laid[at], counts), begin)
                near = shared >= similarity * (total + stray_counts[a:b].sum() - shared)
                links.update((int(own_label[first + k]), int(x)) for x in np.unique(label[seen : seen + len(part)][near]))
            first += len(some)
        seen += len(part)
    links = [link for link in links if link[0] != link[1]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (``node``, ``label``) after links between them (``a``, ``b``)."""
    links = links.distinct().checkpoint()
    if links.isEmpty():
        return labels
    roots = components(links).select(F.col("node").alias("label"), "root")
    return labels.join(roots, "label", "left").select("node", F.coalesce("root", "label").alias("label")).checkpoint()


def open_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``label`` and ``main`` (the label of most members) of buckets that
    span several labels and have members besides the pivot and one other, which were compared."""
    placed = members.join(labels, "node")
    span = placed.groupBy("bucket", "label").count().groupBy("bucket")
    span = span.agg(F.count("*").alias("labels"), F.sum("count").alias("size"), F.max_by("label", F.struct("count", "label")).alias("main"))
    span = span.filter((F.col("labels") > 1) & (F.col("size") > 2)).select("bucket", "main", "size")
    return placed.join(span, "bucket").checkpoint()


def linked_classes(members: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node`` and ``label`` of all nodes that share a bucket with another.

    ``members`` has ``bucket`` and ``node``, ``texts`` has ``node`` and ``text``.
    """
    labels = texts.select("node", F.col("node").alias("label"))
    pivots = members.groupBy("bucket").agg(F.min("node").alias("pivot"))
    pairs = members.join(pivots, "bucket").filter("pivot < node").select("node", "pivot").distinct()
    compared = pairs.join(texts, "node").join(texts.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    alike = compared.filter(_similarity("text", "pivot_text") >= similarity)
    labels = joined_labels(labels, alike.select(F.col("node").alias("a"), F.col("pivot").alias("b")))

    def compare(key: tuple[pa.Scalar, ...], strays: pa.Table, others: pa.Table) -> pa.Table:
        return linked(strays, others, similarity) if len(strays) and len(others) else linked(strays.slice(0, 0), others.slice(0, 0), similarity)

    placed = open_buckets(members, labels).join(texts, "node")
    strays = placed.filter("label <> main")
    chunks = strays.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_STRAYS).cast("int").alias("chunks"))
    parts = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    deal = F.xxhash64("node")
    strays = strays.join(chunks, "bucket").withColumn("chunk", F.pmod(deal, "chunks").cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    others = placed.join(chunks, "bucket").withColumn("part", F.pmod(deal, parts).cast("int")).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    block, columns = ("bucket", "chunk", "part"), ("bucket", "chunk", "part", "label", "text")
    strays = strays.select(*[F.col(c).alias(c) for c in columns])  # attributes of its own: both sides stem from one table
    found = strays.groupBy(*block).cogroup(others.select(*columns).groupBy(*block)).applyInArrow(compare, "a long, b long")
    return joined_labels(labels, found)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Add ``class_id`` (smallest doc_id of the class), ``class_size`` and ``kept`` to ``documents``.

    ``documents`` has ``doc_id``, ``text`` and any other columns. Its rows are
    written to the shared work folder once, with their signatures, so that every
    later step reads the same rows.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    signed = documents.select(
        F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"),
        F.md5(F.coalesce("text", F.lit(""))).alias("content"), _buckets(F.coalesce("text", F.lit(""))).alias("buckets"),
    )
    path = work_dir(spark, "near_duplicates")
    signed.write.parquet(path)
    signed = spark.read.parquet(path)
    nodes = signed.groupBy("content").agg(F.min("row").alias("node"))
    entries = signed.select(F.col("row").alias("node"), F.explode("buckets").alias("bucket")).join(nodes.select("node"), "node", "left_semi")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter(F.col("size") > 1).select("bucket")
    members = entries.join(shared, "bucket", "left_semi").checkpoint()
    texts = signed.select(F.col("row").alias("node"), F.col("document.text").alias("text")).join(members.select("node").distinct(), "node", "left_semi").checkpoint()
    labels = linked_classes(members, texts, similarity)
    placed = signed.select("row", "content", F.col("document.doc_id").alias("doc_id")).join(nodes, "content")
    placed = placed.join(labels, "node", "left").select("row", "doc_id", F.coalesce("label", "node").alias("label"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    classes = placed.groupBy("label").agg(first.alias("first"), F.count("*").alias("class_size"))
    found = placed.join(classes, "label").select("row", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("first.row") == F.col("row")).alias("kept"))
    names = ("class_id", "class_size", "kept")
    columns = [F.col(f"document.`{c}`").alias(c) for c in documents.columns if c not in names]
    return signed.select("row", "document").join(found, "row").select(*columns, *names)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, its size, and whether the document is the one to keep."""
    return near_duplicates(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
