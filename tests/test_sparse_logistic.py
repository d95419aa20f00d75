"""The sparse logistic regression against what holds at its minimum, on rows made up for
the tests."""

import numpy as np
import pandas as pd
import pytest

from corvina.operators import sparse_logistic
from corvina.operators.sparse_logistic import fit_sparse_logistic


def test_gradients_balance_the_penalty_though_few_features_are_at_work(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.random((600, 400)) < rng.uniform(0.01, 0.3, 400)
    x[:, 7] = x[:, 3]
    label = (x[:, 3] | x[:, 50] | (rng.random(600) < 0.03)).astype(float)
    weight = rng.uniform(0.2, 1, 600)
    penalty = 8 * np.sqrt(x.mean(axis=0) * (1 - x.mean(axis=0)))
    rows = spark.createDataFrame(pd.DataFrame({
        "features": [np.flatnonzero(row).tolist() for row in x], "label": label, "weight": weight}),
        "features array<int>, label double, weight double").repartition(3).cache()
    at_work, sums = [], sparse_logistic._sums

    def counted(rows, weights, active):
        at_work.append(len(active))
        return sums(rows, weights, active)

    monkeypatch.setattr(sparse_logistic, "_sums", counted)
    intercept, weights = fit_sparse_logistic(rows, penalty)
    error = weight * (1 / (1 + np.exp(-intercept - x @ weights)) - label)
    gradient, used = error @ x, weights != 0
    assert weights[3] + weights[7] > 1 and weights[50] > 1
    assert 2 <= used.sum() < 100
    assert error.sum() == pytest.approx(0, abs=0.1)
    assert gradient[used] == pytest.approx(-np.sign(weights[used]) * penalty[used], abs=0.1)
    assert (np.abs(gradient) <= penalty * 1.01 + 0.1).all()
    assert len(at_work) < 30 and max(at_work) < 250


def test_rows_without_features_give_their_share(spark):
    rows = spark.createDataFrame([([], 1.0, 1.0), ([], 0.0, 3.0)],
                                 "features array<int>, label double, weight double")
    intercept, weights = fit_sparse_logistic(rows, np.array([]))
    assert intercept == pytest.approx(np.log(1 / 3), abs=1e-4) and not len(weights)
