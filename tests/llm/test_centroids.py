"""Clustering against a plain version in Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from corvina.llm.centroids import cluster_vectors, embedding_clusters, nearest_centroid


def plain_clusters(rows, width, k, rounds=3):
    """Clusters of (vec_id, vector) rows by the definition, one distance after another."""
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]

    def assign(centroids):
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for _, v in kept]

    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        number = [n for _, n in assign(centroids)]
        for n in set(number):
            own = [v for (_, v), m in zip(kept, number) if m == n]
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (n, d) for (i, _), (d, n) in zip(kept, assign(centroids))}, centroids


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(8)]) for i in range(400)]
    rows += [(1000 + i, [0.5] * 8) for i in range(40)]  # copies: ties everywhere
    odd = [(2000, None), (2001, []), (2002, [math.nan] * 8), (2003, [math.inf] * 8), (2004, [None] * 8),
           (2005, [1.0] * 7), (2006, [1e300] * 8)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                    "vec_id long, embedding array<double>, cluster string")
    members, centroids = cluster_vectors(vectors, components=8, clusters=7)
    wanted, final = plain_clusters(rows, 8, 7)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == wanted
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == final
    few = cluster_vectors(vectors.where("vec_id < 3"), components=8, clusters=7)
    assert {r.distance for r in few.members.collect()} == {0} and few.centroids.count() == 3
    none = cluster_vectors(vectors.where("vec_id >= 2000"), components=8, clusters=7)
    assert none.members.count() == none.centroids.count() == 0


@pytest.mark.parametrize("spread", [1, 3, 1000, 2**27])
def test_search_skips_no_nearer_centroid(spread):
    rng = np.random.default_rng(spread)
    x, centroids = (rng.integers(-spread, spread, (n, 16)) for n in (3000, 40))
    centroids[7] = centroids[3]
    number, distance = nearest_centroid(x, centroids)
    every = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_embedding_clusters(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    got = embedding_clusters(spark, odd).collect()
    wanted, centroids = plain_clusters(rows, 64, 16)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        assert r.inertia == sum(d for _, d in wanted.values())
        assert r.cluster_inertia == sum(d for n, d in wanted.values() if n == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
