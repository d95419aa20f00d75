"""Nearest vectors against brute force, on random rows made for the tests."""

import numpy as np
import pytest

from corvina.llm import vector_search


def test_most_neighbours_are_found_among_many():
    """Clusters of vectors, far more than are compared in any case."""
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((400, 32))[rng.integers(0, 400, 20_000)]
    vectors += 0.5 * rng.standard_normal(vectors.shape)
    index = vector_search.CollisionIndex(np.arange(20_000), vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for query in range(0, 20_000, 400):
        score = unit @ unit[query]
        score[query] = -2
        found += len(set(index.nearest(query, vectors[query], 5)[0]) & set(np.argsort(-score)[:5]))
    assert found >= 0.9 * 5 * 50


def test_repeated_rows_count_once_and_sizes_do_not_matter(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((40, 8))
    sizes = np.where(np.arange(40) % 3 == 0, 1e-200, np.where(np.arange(40) % 3 == 1, 1e200, 1))
    rows = [(i, (x[i] * sizes[i]).tolist()) for i in range(40)]
    vectors = spark.createDataFrame(rows + rows[:20] + rows[:5], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for query in range(0, 40, 10):
        score = unit @ unit[query]
        score[query] = -2
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == list(np.argsort(-score)[:5])
        assert [r.score for r in mine] == pytest.approx(sorted(score)[:-6:-1])
