"""Nearest vectors by collision counting.

A block of vectors is sorted along each of a few random projections. For a
query, windows around its own projections grow step by step; a vector that
falls into many of the windows is probably near, so those above a collision
threshold are compared with the query exactly. Windows grow until enough
vectors have been compared. As sorted projections serve every window width, one
index answers queries at all distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.llm.staging import staged
from corvina.sources.tables import read_table

PROJECTIONS = 96
#: Share of the windows that a vector must be in to be compared.
COLLISIONS = 0.6
#: Growth goes on until this share of the block, and LEAST_COMPARED vectors,
#: have been compared.
COMPARED_SHARE = 0.08
LEAST_COMPARED = 200
FIRST_WIDTH = 0.4
GROWTH = 1.25
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with a direction: not null, not zero, only finite components."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    return vectors.where(finite & F.exists(x, lambda v: v != 0))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each row times the power of two that brings its largest component near one:
    no digit changes, and squares neither vanish nor overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors ** 2).sum(axis=1))
        seeded = np.random.default_rng(vectors.shape[1])
        self.directions = seeded.standard_normal((vectors.shape[1], PROJECTIONS))
        placed = (vectors / self.norms[:, None] @ self.directions).T
        self.order = np.argsort(placed, axis=1, kind="stable")
        self.sorted = np.take_along_axis(placed, self.order, axis=1)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        centre = query / np.sqrt((query ** 2).sum()) @ self.directions
        hits = np.zeros(len(self.ids), np.int16)
        enough = min(len(hits), max(LEAST_COMPARED, int(COMPARED_SHARE * len(hits))))
        low = high = [int(np.searchsorted(row, c)) for row, c in zip(self.sorted, centre)]
        width = FIRST_WIDTH
        while True:
            wider = [(int(np.searchsorted(row, c - width)), int(np.searchsorted(row, c + width, "right")))
                     for row, c in zip(self.sorted, centre)]
            for order, (left, right), before, after in zip(self.order, wider, low, high):
                hits[order[left:before]] += 1
                hits[order[after:right]] += 1
            low, high = [x[0] for x in wider], [x[1] for x in wider]
            found = np.flatnonzero(hits >= COLLISIONS * PROJECTIONS)
            if len(found) >= enough:
                return found
            width *= GROWTH

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest candidates but the query itself."""
        found = self.candidates(query)
        found = found[self.ids[found] != query_id]
        score = (self.vectors[found] * query).sum(axis=1) / (
            self.norms[found] * np.sqrt((query ** 2).sum()))
        best = np.lexsort((self.ids[found], -score))
        # an id counts once, by its nearest row
        first = np.unique(self.ids[found[best]], return_index=True)[1]
        best = best[np.sort(first)[:k]]
        return self.ids[found[best]], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Nearness
    is the cosine in double precision, ties go to the smaller ``vec_id``, and a
    query isn't its own neighbour. Vectors without a direction take no part,
    and vectors are only compared with those of the same length. Rows that share a
    ``vec_id`` count as one, by the nearest of them. All queries meet all vectors,
    block by block: a task holds one block of either."""
    columns = ["vec_id", F.size("embedding").alias("dimension"),
               F.col("embedding").cast("array<double>").alias("x")]
    vectors = staged(usable(vectors).select(*columns))
    queries = staged(usable(queries).select(*columns))
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    turns = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
                .groupBy("dimension", "block", "turn"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            def matrix(table):
                flat = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                return table["vec_id"].to_numpy(), scaled(flat.reshape(table.num_rows, -1))

            index = CollisionIndex(*matrix(rows))
            for query_id, query in zip(*matrix(asked)):
                ids, scores = index.nearest(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        merged = [np.concatenate(x) for x in zip(*found)] or [[], [], []]
        return pa.table([pa.array(merged[0], pa.int64()), pa.array(merged[1], pa.int64()),
                         pa.array(merged[2], pa.float64())], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt(vectors, "block", blocks, "turn", turns)
            .cogroup(dealt(queries, "turn", turns, "block", blocks))
            .applyInArrow(search, "query_id long, vec_id long, score double")
            .repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, to look at what the
    corpus holds around it."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
