"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves and each half is quantised with centroids of its
own, so a few dozen centroids per half span thousands of cells. A query visits
cells, pairs of centroids, in order of their summed nearness, drawn from a
heap, until they hold the asked share of all entries. All entries of visited
cells are then ranked by the exact inner product in double precision.

Queries and cells meet in blocks of bounded size: neither a crowded cell nor
the query set has to fit one task.

Defined results: null and zero vectors, vectors with null or non-finite
components, and vectors of another length than most, take no part. Rows that
repeat both id and vector count once. Of equal vectors only the ``k + 1`` smallest
ids can be among a query's ``k`` nearest, so no others are indexed. An empty table
gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.text import read

CENTROIDS = 64
"""Per half; a query's visited cells of one first-half centroid fit the bits of a long."""

VISITED_SHARE = 0.5
VISITED_LEAST = 2_000
"""Entries that a query visits at least: this share of all, and this number."""

SAMPLE = 20_000
"""Vectors that the centroids are fitted on at most; every vector is indexed."""

BLOCK_ENTRIES, BLOCK_QUERIES = 8_192, 4_096
ROUNDING = 1e-9


def usable(vector: str) -> Column:
    """Whether a vector takes part in a search."""
    odd = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(vectors: np.ndarray, count: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Fit centroids by k-means."""
    found = np.unique(vectors, axis=0)
    found = found[np.random.default_rng(seed).permutation(len(found))[:count]]
    for _ in range(rounds):
        own = nearest_centroid(vectors, found)
        sizes = np.bincount(own, minlength=len(found))[:, None]
        sums = np.zeros_like(found)
        np.add.at(sums, own, vectors)
        found = np.where(sizes > 0, sums / np.maximum(sizes, 1), found)
    return found


def nearest_centroid(vectors: np.ndarray, among: np.ndarray) -> np.ndarray:
    return (2 * vectors @ among.T - (among**2).sum(1)).argmax(1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Masks of the cells a query visits: bit j of entry i is set for the cell of centroids i and j.

    ``first`` and ``second`` are the query's inner products with the centroids of each half.
    """
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    near, next_near, counts = (-first[rows]).tolist(), (-second[columns]).tolist(), sizes[np.ix_(rows, columns)].tolist()
    masks, seen = [0] * len(rows), 0
    heap = [(near[0] + next_near[0], 0, 0)]
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        seen += counts[i][j]
        masks[i] |= 1 << int(columns[j])
        if not j and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + next_near[0], i + 1, 0))
        if j + 1 < len(next_near):
            heapq.heappush(heap, (near[i] + next_near[j + 1], i, j + 1))
    out = np.zeros(len(rows), np.uint64)
    out[rows] = np.array(masks, np.uint64)
    return out.view(np.int64)


def matrix(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, share: float = VISITED_SHARE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is the condition that
    makes a row a query. A query's own row is no candidate of its own.
    """
    kept = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    common = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    kept = kept.filter(F.size("embedding") == (common["n"] if common else 0))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = kept.withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1)
    # Repeated rows already lie together, so dropping them by a window moves no vectors again.
    repeats = Window.partitionBy("embedding", "vec_id").orderBy("vec_id")
    entries = entries.withColumn("copy", F.row_number().over(repeats)).filter("copy = 1").drop("copy")
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    points, half = (matrix(sample), common["n"] // 2) if len(sample) else (np.zeros((1, 2)), 1)
    books = [centroids(part, CENTROIDS) for part in (points[:, :half], points[:, half:])]

    @F.arrow_udf("struct<i: int, j: int>")
    def cell(embeddings: pa.Array) -> pa.Array:
        x = matrix(embeddings)
        own = [nearest_centroid(part, book).astype(np.int32) for part, book in zip((x[:, :half], x[:, half:]), books, strict=True)]
        return pa.StructArray.from_arrays([pa.array(c) for c in own], ["i", "j"])

    entries = entries.withColumn("cell", cell("embedding")).select("vec_id", "embedding", "cell.i", "cell.j").checkpoint()
    sizes = np.zeros([len(book) for book in books], np.int64)
    for row in entries.groupBy("i", "j").count().collect():
        sizes[row["i"], row["j"]] = row["count"]
    wanted = max(VISITED_LEAST, int(np.ceil(share * sizes.sum())))

    @F.arrow_udf("array<long>")
    def visits(embeddings: pa.Array) -> pa.Array:
        x = matrix(embeddings)
        firsts, seconds = x[:, :half] @ books[0].T, x[:, half:] @ books[1].T
        return pa.array([visited_cells(a, b, sizes, wanted) for a, b in zip(firsts, seconds, strict=True)], pa.list_(pa.int64()))

    def compare(key: tuple[pa.Scalar, ...], asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, x = matrix(asked["embedding"]), matrix(held["embedding"])
        masks, j = asked["mask"].to_numpy().view(np.uint64), held["j"].to_numpy().astype(np.uint64)
        query, own = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        found = []
        for a in range(0, len(q), 256):
            near = q[a : a + 256] @ x.T
            near[(masks[a : a + 256, None] >> j & np.uint64(1) == 0) | (query[a : a + 256, None] == own)] = -np.inf
            least = np.partition(near, -k, 1)[:, -k] if len(x) > k else np.full(len(near), -np.inf)
            row, column = np.nonzero((near >= least[:, None] - ROUNDING) & (near > -np.inf))
            score = np.einsum("nd,nd->n", q[a + row], x[column])
            order = np.lexsort((own[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((query[a + row[best]], own[column[best]], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    asked = kept.filter(queries)
    query_parts = max(1, -(-asked.count() // BLOCK_QUERIES))
    parts = F.array(*[F.lit(max(1, -(-int(n) // BLOCK_ENTRIES))) for n in sizes.sum(1)])
    every = F.sequence(F.lit(0), F.lit(query_parts - 1))
    blocks = entries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col("i") + 1)).cast("int")).withColumn("query_part", F.explode(every))
    asked = asked.select("vec_id", "embedding", F.posexplode(visits("embedding")).alias("i", "mask")).filter("mask <> 0")
    asked = asked.withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.element_at(parts, F.col("i") + 1) - 1)))
    block = ("i", "part", "query_part")
    found = asked.groupBy(*block).cogroup(blocks.groupBy(*block)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth id."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
