"""Binary logistic regression by Newton steps.

One pass over the rows sums up, task by task, the log loss with its first and
second derivatives. The step that they give is solved for on the driver, where
only (features + 1) squared numbers arrive. A fit takes about ten to twenty
passes, also where single features separate the classes. Several fits, such as
those of a cross-validation, share every pass."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 60
#: A fit ends when the next step would lower the total log loss by less than this,
#: or by a share of it that sums of many rows can't tell from rounding.
LEAST_GAIN, LEAST_SHARE = 1e-5, 1e-13
#: Cached rows that a task reads in each pass, about.
TASK_ROWS = 50_000


class Problem(NamedTuple):
    """A fit over all rows but those of one fold. ``strength`` / 2 times the squared
    coefficients of the standardised features is added to the mean log loss."""

    strength: float = 0.0
    without_fold: int | None = None


class Fit(NamedTuple):
    intercept: float
    coefficients: np.ndarray
    passes: int


def feature_matrix(arrays: pa.Array) -> np.ndarray:
    """Rows of features after a column of ones."""
    x = arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    return np.hstack([np.ones((len(x), 1)), x])


def _sums(rows: DataFrame, weights: dict[int, np.ndarray], problems: list[Problem]) -> dict[int, tuple]:
    """Rows, log loss, gradient and second derivatives of each problem at its weights."""
    width = len(next(iter(weights.values())))
    upper = np.triu_indices(width)

    def add(batches):
        total = {k: np.zeros(2 + width + len(upper[0])) for k in weights}
        for batch in batches:
            if not len(batch):
                continue
            x, y = feature_matrix(batch.column(0)), batch.column(1).to_numpy()
            fold = batch.column(2).to_numpy()
            for k, w in weights.items():
                used = fold != problems[k].without_fold if problems[k].without_fold is not None else slice(None)
                z, own = x[used], y[used]
                margin = z @ w
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                total[k] += np.concatenate([
                    [len(z), (np.logaddexp(0, margin) - own * margin).sum()], z.T @ (p - own),
                    ((z * (p * (1 - p))[:, None]).T @ z)[upper]])
        for k, sums in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sums), k, np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)),
                 pa.array(sums)], ["problem", "place", "value"])

    found = (rows.mapInArrow(add, "problem int, place int, value double")
             .groupBy("problem", "place").agg(F.sum("value").alias("value")).toPandas())
    out = {}
    for k, own in found.groupby("problem"):
        sums = own.sort_values("place")["value"].to_numpy()
        second = np.zeros((width, width))
        second[upper] = sums[2 + width:]
        out[k] = sums[0], sums[1], sums[2:2 + width], second + np.triu(second, 1).T
    return out


def _step(gradient: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Newton step, with features brought to one scale and a trace of ridge, so that
    features without any variation stay where they are."""
    scale = np.sqrt(np.maximum(np.diag(second), 1e-300))
    scaled = second / np.outer(scale, scale) + 1e-11 * np.eye(len(scale))
    return np.linalg.lstsq(scaled, gradient / scale, rcond=None)[0] / scale


def fit_logistic(rows: DataFrame, problems: list[Problem], max_passes: int = MAX_PASSES) -> list[Fit]:
    """Fit all ``problems`` at once.

    ``rows``: ``features``, an array of the same length in each row, ``label``, 0 or 1, and
    ``fold``. They are read once per pass, so they should be cached. Raises an error if a
    fit hasn't converged after ``max_passes``, or if there are no rows."""
    first = rows.select(F.size("features")).first()
    if first is None:
        raise ValueError("no rows to fit a model on")
    width = first[0] + 1
    at = {k: np.zeros(width) for k in range(len(problems))}
    done: dict[int, Fit] = {}
    before: dict[int, tuple] = {}
    penalty: dict[int, np.ndarray] = {}
    for passes in range(1, max_passes + 1):
        asked = {k: w for k, w in at.items() if k not in done}
        for k, (n, loss, gradient, second) in _sums(rows, asked, problems).items():
            w = at[k]
            if k not in penalty:
                # without weights the second derivatives are a quarter of the products
                mean, square = 4 * second[0] / n, 4 * np.diag(second) / n
                variance = np.maximum(square - mean ** 2, 0) * n / max(n - 1, 1)
                penalty[k] = problems[k].strength * n * variance * (np.arange(width) > 0)
            loss += (penalty[k] * w ** 2).sum() / 2
            if k in before and loss > before[k][0] * (1 + LEAST_SHARE) + LEAST_GAIN:
                # too far: half the step
                last, start, step = before[k]
                before[k] = last, start, step / 2
                at[k] = start - step / 2
                continue
            gradient = gradient + penalty[k] * w
            step = _step(gradient, second + np.diag(penalty[k]))
            if gradient @ step / 2 < max(LEAST_GAIN, LEAST_SHARE * loss):
                w = w - step
                done[k] = Fit(float(w[0]), w[1:], passes)
                continue
            before[k], at[k] = (loss, w, step), w - step
        if len(done) == len(problems):
            return [done[k] for k in range(len(problems))]
    raise RuntimeError(f"the logistic regression hasn't converged in {max_passes} passes")


class LogisticScores(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, a vector for classes 0 and 1, and ``prediction``: class 1 if its
    probability is above one half."""

    weights = Param(Params._dummy(), "weights", "intercept, then coefficients", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, weights: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.weights)[0]

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights)[1:])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        products = F.zip_with(vector_to_array("features"), F.lit(self.coefficients.toArray().tolist()),
                              lambda x, w: x * w)
        margin = F.aggregate(products, F.lit(self.intercept), lambda total, x: total + x)
        p = 1 / (1 + F.exp(-margin))
        return (dataset.withColumn("probability", array_to_vector(F.array(1 - p, p)))
                .withColumn("prediction", (vector_to_array("probability")[1] > 0.5).cast("double")))


class NewtonLogisticRegression(Estimator):
    """Fits ``label`` to the vectors in ``features``, as a stage of a Spark ML pipeline."""

    def __init__(self, strength: float = 0.0):
        super().__init__()
        self.strength = strength

    def _fit(self, dataset: DataFrame) -> LogisticScores:
        rows = cached_rows(dataset)
        fit, = fit_logistic(fit_rows(rows), [Problem(self.strength)])
        rows.unpersist()
        return LogisticScores(weights=[fit.intercept, *fit.coefficients.tolist()])


def cached_rows(assembled: DataFrame, fold: F.Column | None = None) -> DataFrame:
    """Assembled vectors with ``label`` and ``fold``, cached for the passes of a fit.

    Vectors stay sparse, and rows are dealt to tasks by their number: files that
    take little space can hold millions of rows."""
    tasks = max(1, -(-assembled.count() // TASK_ROWS))
    return (assembled.select("features", F.col("label").cast("double"),
                             (F.lit(0) if fold is None else fold).cast("int").alias("fold"))
            .repartition(tasks).persist())


def fit_rows(cached: DataFrame) -> DataFrame:
    """Rows as ``fit_logistic`` takes them, from those of ``cached_rows``."""
    return cached.withColumn("features", vector_to_array("features"))
