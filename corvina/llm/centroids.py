"""Clustering vectors around centroids, exactly and in whole numbers.

Every component x becomes floor(scale * x), so sums and distances are integers
and don't depend on the order in which tasks add them up.

The nearest centroid is found by equal-average equal-variance search. Centroids
are sorted by the mean of their components. A vector starts at the centroid whose
mean is next to its own and scans outward. For d components,

    d * distance >= (sum of x - sum of c)^2 + (deviation of x - deviation of c)^2

where the deviation is the length of a vector less its mean, times the root of d.
The first term alone ends the scan, both together spare a centroid's distance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.staging import staged
from corvina.sources.tables import read_table

COMPONENTS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
#: Bounds are computed in floating point; a centroid is only rejected if they
#: exceed the best distance by more than this share.
SLACK = 1e-9


class Clustering(NamedTuple):
    """``members``: vec_id, cluster and squared distance to its centroid, for every
    vector. ``centroids``: cluster and centroid, an array of whole numbers."""

    members: DataFrame
    centroids: DataFrame


def largest_component(components: int) -> int:
    """The largest whole number whose squared distances still fit in 64 bits."""
    return int((2**62 / (4 * components)) ** 0.5)


def _deviation(x: np.ndarray, sums: np.ndarray) -> np.ndarray:
    x = x.astype(float)
    return np.sqrt(np.maximum(x.shape[1] * np.einsum("ij,ij->i", x, x) - sums.astype(float) ** 2, 0))


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid and its squared distance. Of several
    equally near centroids the one with the smallest number wins."""
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    centroids, width = centroids[order], x.shape[1]
    means, mean = centroids.sum(axis=1), x.sum(axis=1)
    spreads, spread = _deviation(centroids, means), _deviation(x, mean)
    number = np.full(len(x), len(centroids))
    best = np.full(len(x), np.iinfo(np.int64).max)

    right = np.searchsorted(means, mean)
    left = right - 1
    rows = np.arange(len(x))
    while True:
        below = np.where(left[rows] >= 0, mean[rows] - means[left[rows]], np.inf)
        above = np.where(right[rows] < len(means), means[np.minimum(right[rows], len(means) - 1)]
                         - mean[rows], np.inf)
        gap = np.minimum(below, above)
        limit = width * best[rows].astype(float) * (1 + SLACK)
        open_ = np.isfinite(gap) & (gap ** 2 <= limit)
        rows, down, gap, limit = rows[open_], (below <= above)[open_], gap[open_], limit[open_]
        if not len(rows):
            return number, best
        at = np.where(down, left[rows], right[rows])
        left[rows[down]] -= 1
        right[rows[~down]] += 1
        near = gap ** 2 + (spread[rows] - spreads[at]) ** 2 * (1 - SLACK) <= limit
        asked, at = rows[near], at[near]
        away = x[asked] - centroids[at]
        distance = np.einsum("ij,ij->i", away, away)
        closer = (distance < best[asked]) | ((distance == best[asked]) & (order[at] < number[asked]))
        number[asked[closer]], best[asked[closer]] = order[at[closer]], distance[closer]


def whole_numbers(vectors: pa.Array, components: int, scale: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).astype(
        np.int64).reshape(-1, components)


def _sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, list[int]]:
    """Components of every non-empty cluster's next centroid. Tasks add up their
    vectors; what comes to the driver is one number per cluster and component."""
    k, components = centroids.shape

    def add(batches):
        total, count = np.zeros((k, components), object), np.zeros(k, np.int64)
        for batch in batches:
            x = whole_numbers(batch.column(1), components, scale)
            number, _ = nearest_centroid(x, centroids)
            for cluster in np.unique(number):
                total[cluster] += x[number == cluster].sum(axis=0)
            count += np.bincount(number, minlength=k)
        for cluster in np.flatnonzero(count):
            yield pa.RecordBatch.from_arrays(
                [pa.array([cluster] * components, pa.int32()), pa.array(range(components), pa.int32()),
                 pa.array(list(map(str, total[cluster]))), pa.array([count[cluster]] * components)],
                ["cluster", "component", "total", "n"])

    found = (vectors.mapInArrow(add, "cluster int, component int, total string, n long")
             .groupBy("cluster", "component")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
             .orderBy("cluster", "component").collect())
    means: dict[int, list[int]] = {}
    for r in found:
        means.setdefault(r.cluster, []).append(int(r.total) // r.n)
    return means


def cluster_vectors(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    seed: int = 1) -> Clustering:
    """Group the vectors in ``column`` around ``clusters`` centroids.

    Takes ``vec_id`` and ``column``; others are ignored. Vectors take part if they
    have exactly ``components`` components, none of them null, not finite or so
    large that distances wouldn't fit in 64 bits (see ``largest_component``).

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, those without ``vec_id`` last; fewer vectors give fewer
    clusters, none give no rows. In each round every vector goes to its nearest
    centroid, which then moves to the mean of its vectors, rounded down; without
    vectors it stays. Repeated rows count as often as they occur."""
    limit = largest_component(components)
    fits = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < limit, F.lit(False)))
    kept = (vectors.select(F.col("vec_id").cast("long"), F.col(column).alias("vector"))
            .where((F.size("vector") == components) & fits))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(mark.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(np.array([r.vector for r in first], float).reshape(-1, components)
                         * scale).astype(np.int64)
    for _ in range(rounds if first else 0):
        for cluster, mean in _sums(kept, centroids, scale).items():
            centroids[cluster] = mean

    def assign(batches):
        for batch in batches:
            number, distance = nearest_centroid(
                whole_numbers(batch.column(1), components, scale), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(number, pa.int32()), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    members = staged(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    named = vectors.sparkSession.createDataFrame(
        list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return Clustering(members, named)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, with the sum of squared distances in its
    cluster and in all, to compare runs and find loose clusters."""
    found = cluster_vectors(read_table(spark, base, "embeddings"))
    # one row per cluster
    spread = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.lit(spread.agg(F.sum("cluster_inertia")).first()[0]).cast("long")
    clusters = (found.centroids.join(spread, "cluster").select(
        "cluster", "cluster_inertia", total.alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")))
    return (found.members.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
