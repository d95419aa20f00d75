import numpy as np
import pytest

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from corvina.operators import newton_logistic
from corvina.operators.newton_logistic import Problem, fit_logistic
from corvina.plans import census, income_model
from conftest import spark_rows


def _newton_fit(x, y, iters=60, ridge=1e-9):
    """Unregularised logistic regression by Newton steps (a vanishing ridge
    keeps separated categories finite), on standardised columns."""
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        g = z.T @ (p - y) + ridge * w
        h = (z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w))
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-10:
            break
    return lambda xn: 1 / (1 + np.exp(-(np.hstack([np.ones((len(xn), 1)), (xn - mu) / sd]) @ w)))


@pytest.fixture(scope="module")
def reference_fit(spark, sf):
    feats = census.census_feature_vectors(spark, sf).toPandas().set_index("line_no")
    labels = census.census_label_index(spark, sf).toPandas().set_index("line_no")
    x = np.array(feats.features.tolist())
    y = labels.loc[feats.index, "label"].to_numpy()
    return _newton_fit(x, y)


def test_predictions_match_independent_fit(spark, sf, reference_fit):
    pred = income_model.census_predictions(spark, sf).toPandas().set_index("line_no")
    # Score the same test rows with train codes through the tabular path.
    train = spark.read.parquet(f"{sf}/census_train.parquet").where(census.usable())
    from corvina.operators.indexing import apply_index, frequency_index
    index = frequency_index(train, list(census.CATEGORICAL) + ["salary"])
    sizes = census.vocabulary_sizes(index)
    test = spark.read.parquet(f"{sf}/census_test.parquet").where(census.usable())
    coded = apply_index(test, index, list(census.CATEGORICAL) + ["salary"], suffix="_code",
                        skip_unseen=True)
    rows = coded.select("line_no", census.feature_array(sizes).alias("f"),
                        "salary_code").toPandas().set_index("line_no")
    assert sorted(rows.index) == sorted(pred.index)
    ref = reference_fit(np.array(rows.f.tolist()))
    ref = dict(zip(rows.index, ref))
    probs = pred.probability.to_numpy()
    mine = np.array([ref[i] for i in pred.index])
    assert np.abs(probs - mine).max() <= 0.02
    agree = ((probs > 0.5) == (mine > 0.5)).mean()
    assert agree >= 0.99
    assert ((pred.probability > 0.5) == (pred.prediction == 1.0)).all()
    assert (pred.label == rows.loc[pred.index, "salary_code"]).all()


def test_fit_converges_in_few_passes(spark):
    """Separated and constant features, wide ranges and correlated columns among them."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 6)) * [1, 1e-3, 1e5, 1, 1, 0]
    x[:, 3] = x[:, 0] + 0.01 * x[:, 4]
    y = (rng.random(4000) < 1 / (1 + np.exp(-2 * x[:, 0] - x[:, 2] / 1e5))).astype(float)
    x[:, 4] = (rng.random(4000) < 0.01) & (y == 1)
    rows = spark.createDataFrame([(a, b, i % 3) for i, (a, b) in enumerate(zip(x.tolist(), y.tolist()))],
                                 "features array<double>, label double, fold int")
    fits = fit_logistic(rows, [Problem(), Problem(0.1), Problem(0.0, 2)])
    for fit, used in zip(fits, (slice(None), None, np.arange(4000) % 3 != 2)):
        assert fit.passes <= 20
        if used is not None:
            p = 1 / (1 + np.exp(-(x @ fit.coefficients + fit.intercept)))
            assert np.abs(p - _newton_fit(x[used], y[used])(x)).max() < 0.001
    # the gradient of the penalised loss is zero
    p = 1 / (1 + np.exp(-(x @ fits[1].coefficients + fits[1].intercept)))
    slope = (x.T @ (p - y) / 4000 + 0.1 * x.var(axis=0, ddof=1) * fits[1].coefficients) / np.maximum(x.std(axis=0), 1e-9)
    assert np.abs(slope).max() < 1e-5
    with pytest.raises(ValueError):
        fit_logistic(rows.limit(0), [Problem()])


def test_no_task_of_a_fit_reads_many_cached_rows(spark, sf, monkeypatch):
    monkeypatch.setattr(newton_logistic, "TASK_ROWS", 500)
    train = income_model.usable_rows(spark, sf, "train").coalesce(1)
    assembled = Pipeline(stages=income_model.feature_stages()).fit(train).transform(train)
    rows = newton_logistic.cached_rows(assembled)
    sizes = [n for n, in rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).select("n").collect()]
    assert sum(sizes) == assembled.count() and max(sizes) <= 501
    # one value for each category and number at most
    assert all(len(r.features.indices) <= 14 for r in rows.limit(50).collect())
    rows.unpersist()


def test_accuracy_saves_the_model(spark, odd):
    income_model.census_accuracy(spark, odd)
    path = income_model.saved_path(spark, odd, income_model.usable_rows(spark, odd, "train"))
    saved = PipelineModel.load(f"{path}/model")
    test = income_model.usable_rows(spark, odd, "test")
    assert spark_rows(income_model.predictions(saved, test)) == spark_rows(income_model.census_predictions(spark, odd))


def test_model_selection(spark, sf, tmp_path):
    got = {r.strength: r for r in income_model.census_model_selection(spark, sf, str(tmp_path)).collect()}
    rows = census.census_feature_vectors(spark, sf).join(census.census_label_index(spark, sf), "line_no").toPandas()
    x, y, fold = np.array(rows.features.tolist()), rows.label.to_numpy(), rows.line_no.to_numpy() % 3
    for strength, r in got.items():
        right = 0
        for k in range(3):
            # an independent fit on standardised features
            mean, spread = x[fold != k].mean(0), x[fold != k].std(0, ddof=1)
            z = np.hstack([np.ones((len(x), 1)), (x - mean) / np.where(spread > 0, spread, 1)])
            own, w, ridge = z[fold != k], np.zeros(z.shape[1]), np.eye(z.shape[1]) * max(strength, 1e-9)
            ridge[0, 0] = 0
            for _ in range(40):
                p = 1 / (1 + np.exp(-own @ w))
                w -= np.linalg.solve((own * (p * (1 - p))[:, None]).T @ own / len(own) + ridge + 1e-12 * np.eye(len(w)),
                                     own.T @ (p - y[fold != k]) / len(own) + ridge @ w)
            right += ((z[fold == k] @ w > 0) == (y[fold == k] == 1)).sum()
        assert r.rows == len(x) and abs(r.correct - right) <= 0.005 * len(x) + 2
        assert r.accuracy == r.correct / r.rows
    chosen = max(got.values(), key=lambda r: (r.correct, r.strength))
    assert [r.strength for r in got.values() if r.chosen] == [chosen.strength]
    assert PipelineModel.load(str(tmp_path)).transform(income_model.usable_rows(spark, sf, "test")).count() > 0


def test_accuracy_beats_majority(spark, sf):
    row = income_model.census_accuracy(spark, sf).first()
    assert row.metric == "accuracy"
    pred = income_model.census_predictions(spark, sf).toPandas()
    majority = max(pred.label.mean(), 1 - pred.label.mean())
    assert abs(row.value - (pred.prediction == pred.label).mean()) < 1e-12
    assert row.value > majority
    assert row.test_rows == len(pred)


def test_predictions_do_not_depend_on_other_rows(spark, sf):
    model = income_model.trained_model(spark, sf)
    test = spark.read.parquet(f"{sf}/census_test.parquet").where(census.usable())
    full = income_model.predictions(model, test).toPandas().set_index("line_no")
    half = income_model.predictions(model, test.where("line_no % 2 = 0")).toPandas() \
        .set_index("line_no")
    assert np.allclose(full.loc[half.index, "probability"], half.probability)


def test_coefficients_name_every_slot(spark, sf):
    coefs = income_model.census_logistic_coefficients(spark, sf).toPandas()
    width = census.census_feature_vectors(spark, sf).first().width
    assert (coefs.column_name != "intercept").sum() == width
    assert (coefs.column_name == "intercept").sum() == 1


def test_features_checkpoint_widths_equal(spark, sf, tmp_path):
    out = income_model.census_features_checkpoint(spark, sf, out_path=str(tmp_path / "f"))
    widths = {r.w for r in out.selectExpr("size(features) AS w").distinct().collect()}
    assert len(widths) == 1
    train = census.census_feature_vectors(spark, sf)
    mine = out.where("split = 'train'").select("line_no", "features")
    assert mine.exceptAll(train.select("line_no", "features")).count() == 0


def test_features_checkpoint_matches_sql(spark, sf, tmp_path):
    from conftest import assert_same_rows, duck
    out = income_model.census_features_checkpoint(spark, sf, out_path=str(tmp_path / "g"))
    assert_same_rows(out, duck(sf, census.CENSUS_FEATURES_CHECKPOINT_SQL))


def test_refit_gives_an_accuracy(spark, sf):
    row = income_model.census_accuracy_refit(spark, sf).first()
    assert row.train_width > 14 and row.test_width > 14 and 0 < row.value < 1


def test_model_follows_its_train_rows(spark, sf, tmp_path):
    """Replacing the train table under the same path gives a new model."""
    base = str(tmp_path)
    for split in ("train", "test"):
        spark.read.parquet(f"{sf}/census_{split}.parquet").write.parquet(
            f"{base}/census_{split}.parquet")
    before = spark_rows(income_model.census_logistic_coefficients(spark, base))
    assert spark_rows(income_model.census_logistic_coefficients(spark, base)) == before
    spark.read.parquet(f"{sf}/census_train.parquet").where("line_no % 3 > 0").write.mode(
        "overwrite").parquet(f"{base}/census_train.parquet")
    assert spark_rows(income_model.census_logistic_coefficients(spark, base)) != before


def test_coefficients_reproduce_probabilities(spark, sf):
    """The named coefficients and intercept give back the model's own
    probabilities on the train rows' feature arrays."""
    coefs = income_model.census_logistic_coefficients(spark, sf).toPandas()
    slots = coefs[coefs.column_name != "intercept"].sort_values("slot")
    w = slots.coefficient.to_numpy()
    b = float(coefs[coefs.column_name == "intercept"].coefficient.iloc[0])
    feats = census.census_feature_vectors(spark, sf).toPandas().set_index("line_no")
    model = income_model.trained_model(spark, sf)
    train = spark.read.parquet(f"{sf}/census_train.parquet").where(census.usable())
    probs = income_model.predictions(model, train).toPandas().set_index("line_no")
    x = np.array(feats.loc[probs.index, "features"].tolist())
    mine = 1 / (1 + np.exp(-(x @ w + b)))
    assert np.allclose(mine, probs.probability.to_numpy(), atol=1e-9)


def test_accuracy_by_category_sums_to_the_accuracy(spark, sf):
    scored = income_model.census_predictions(spark, sf).toPandas()
    found = income_model.census_accuracy_by_category(spark, sf).toPandas()
    totals = found.groupby("column_name")[["rows", "correct"]].sum()
    assert set(totals.index) == set(census.CATEGORICAL)
    assert (totals["rows"] == len(scored)).all()
    assert (totals["correct"] == (scored.label == scored.prediction).sum()).all()


def test_threshold_tradeoff_counts_rows_above_each_cut_off(spark):
    rows = [(1.0, 1.0), (1.0, 0.505), (0.0, 0.5), (0.0, 0.2), (1.0, 0.0)]
    scored = spark.createDataFrame(rows, "label double, probability double")
    found = {r.threshold_pct: r for r in income_model.threshold_tradeoff(scored).collect()}
    assert sorted(found) == list(range(101))
    for pct, row in found.items():
        above = [label for label, p in rows if p > pct / 100]
        assert (row.flagged, row.hits) == (len(above), sum(above))
        assert row.precision == (sum(above) / len(above) if above else None)
        assert row.recall == pytest.approx(sum(above) / 3)
    empty = income_model.threshold_tradeoff(scored.limit(0)).collect()
    assert {(r.flagged, r.hits, r.precision, r.recall) for r in empty} == {(0, 0, None, None)}
