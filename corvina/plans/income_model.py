"""Income model: logistic regression on the census records, as a Spark ML
pipeline.

Stages: one multi-column ``StringIndexer`` for the eight categorical fields
(frequency order, ties by value; a single fit pass counts all columns), a
label ``StringIndexer`` for salary, a ``OneHotEncoder`` (last category
dropped), a ``VectorAssembler`` (eight one-hot blocks, then the six numeric
fields) and an unregularised binary logistic regression.

Every stage is fitted on usable train rows only and applied to test rows;
test rows holding a category or salary value train never saw are skipped by
the indexers rather than failing the job. The fitted pipeline is saved so
that scoring jobs (batch or stream) load it instead of refitting.

Fitting is distributed: the indexers aggregate value counts on the
executors, the encoder reads its sizes from the indexers' metadata, and the
regression takes some fifteen passes over the cached, assembled train rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvina.operators.newton_logistic import (
    LogisticScores, NewtonLogisticRegression, Problem, cached_rows, feature_matrix, fit_logistic, fit_rows)
from corvina.plans.census import read_split, usable
from corvina.session import checkpoint_root, job_dir
from corvina.sources.census_files import CATEGORICAL, NUMERIC
from corvina.sources.tables import read_if_written

INDEXED = [f"{c}_idx" for c in CATEGORICAL]
ENCODED = [f"{c}_vec" for c in CATEGORICAL]

def feature_stages(handle_invalid: str = "skip") -> list:
    """Indexers, encoder and assembler: everything before the classifier."""
    return [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=INDEXED,
                      stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
        StringIndexer(inputCol="salary", outputCol="label",
                      stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
        OneHotEncoder(inputCols=INDEXED, outputCols=ENCODED, dropLast=True),
        VectorAssembler(inputCols=ENCODED + list(NUMERIC), outputCol="features"),
    ]


def income_pipeline(strength: float = 0.0) -> Pipeline:
    return Pipeline(stages=feature_stages() + [NewtonLogisticRegression(strength)])


def usable_rows(spark: SparkSession, base: str, split: str) -> DataFrame:
    return read_split(spark, base, split).where(usable())


def saved_path(spark: SparkSession, base: str, train: DataFrame) -> str:
    """Where the model trained on exactly these rows is kept: the folder is
    named after their number and a hash sum that their order doesn't change."""
    rows = train.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*train.columns).cast("decimal(38,0)")))
    n, total = rows.first()
    return f"{job_dir(spark, 'income_model', base)}/{n}_{total or 0}"


def fit_income_model(train: DataFrame, save_to: str | None = None) -> PipelineModel:
    """Fit every stage on ``train`` (usable rows) and save the pipeline."""
    model = income_pipeline().fit(train)
    if save_to:
        model.write().overwrite().save(save_to)
    return model


def fit_and_keep(train: DataFrame, path: str) -> PipelineModel:
    """Fit the model and keep it under ``path`` for ``trained_model``, which looks for a
    mark that is written last."""
    model = fit_income_model(train, f"{path}/model")
    train.sparkSession.range(1).write.mode("overwrite").parquet(f"{path}/saved")
    return model


def trained_model(spark: SparkSession, base: str) -> PipelineModel:
    """The model fitted on the present train rows: loaded if it was saved in
    full before, fitted and saved if not."""
    train = usable_rows(spark, base, "train")
    path = saved_path(spark, base, train)
    if read_if_written(spark, f"{path}/saved") is not None:
        return PipelineModel.load(f"{path}/model")
    return fit_and_keep(train, path)


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """line_no, label, prediction and probability of label 1 per scored row."""
    scored = model.transform(rows)
    return scored.select("line_no", "label", "prediction",
                         vector_to_array("probability")[1].alias("probability"))


def census_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Label, predicted class and probability of the higher-income class for every usable
    test row, from the model fitted on train (loaded when saved)."""
    model = trained_model(spark, base)
    return predictions(model, usable_rows(spark, base, "test"))


def census_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Fit the income model on train, save it for the scoring jobs, and return the share of
    usable test rows whose predicted class equals the label."""
    train = usable_rows(spark, base, "train")
    model = fit_and_keep(train, saved_path(spark, base, train))
    train_rows = train.count()
    scored = predictions(model, usable_rows(spark, base, "test"))
    out = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("value"),
                     F.count(F.lit(1)).alias("test_rows"))
    return out.select(F.lit("accuracy").alias("metric"), "value",
                      F.lit(train_rows).cast("long").alias("train_rows"), "test_rows")


#: Regularisation strengths that are compared, and the number of folds.
STRENGTHS = (0.0, 0.001, 0.01, 0.1)
FOLDS = 3


def compare_strengths(rows: DataFrame, strengths=STRENGTHS, folds: int = FOLDS) -> DataFrame:
    """Right predictions per regularisation strength when every fold is predicted by a model
    of the others. ``rows``: ``features``, ``label`` and ``fold``. The strength with the most is
    chosen, on ties the greatest. All fits share their passes over the rows."""
    problems = [Problem(strength, fold) for strength in strengths for fold in range(folds)]
    fits = fit_logistic(rows, problems)
    weights = np.array([[f.intercept, *f.coefficients] for f in fits]).reshape(len(strengths), folds, -1)

    def count(batches):
        right, n = np.zeros(len(strengths), np.int64), 0
        for batch in batches:
            if len(batch):
                x, y, fold = feature_matrix(batch.column(0)), batch.column(1).to_numpy(), batch.column(2).to_numpy()
                n += len(x)
                right += (((x * weights[:, fold]).sum(axis=2) > 0) == (y == 1)).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(strengths), pa.array([n] * len(strengths)), pa.array(right)],
                                         ["strength", "rows", "correct"])

    counts = (rows.mapInArrow(count, "strength double, rows long, correct long").groupBy("strength")
              .agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct")))
    # one row per strength
    best = F.max(F.struct("correct", "strength")).over(Window.partitionBy())
    return counts.select("strength", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"),
                         (F.col("strength") == best["strength"]).alias("chosen"))


def census_model_selection(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Choose the income model's regularisation strength by cross-validation on train, and
    save the model refitted on all usable rows with it, encoders included."""
    train = usable_rows(spark, base, "train")
    encoders = Pipeline(stages=feature_stages()).fit(train)
    cached = cached_rows(encoders.transform(train), F.pmod("line_no", F.lit(FOLDS)))
    rows = fit_rows(cached)
    checkpoint_root(spark)
    compared = compare_strengths(rows).checkpoint()
    fit, = fit_logistic(rows, [Problem(compared.where("chosen").first().strength)])
    cached.unpersist()
    scores = LogisticScores(weights=[fit.intercept, *fit.coefficients.tolist()])
    path = model_dir or job_dir(spark, "selected_income_model", base)
    PipelineModel([*encoders.stages, scores]).write().overwrite().save(path)
    return compared


def refit_accuracy(train: DataFrame, test: DataFrame) -> DataFrame:
    """Accuracy on ``test`` when every indexer is fitted again on it.

    Codes then follow each split's own frequencies, so categories whose rank
    differs between splits are mixed up. The one-hot blocks are as wide as the
    split with more categories needs, so that the model fits both."""
    indexers = Pipeline(stages=feature_stages("error")[:2])
    fitted = [indexers.fit(rows) for rows in (train, test)]
    widths = [sum(len(labels) - 1 for labels in model.stages[0].labelsArray) + len(NUMERIC)
              for model in fitted]
    # without their metadata, which names one split's categories only
    coded = [model.transform(rows).select(*NUMERIC, "label",
                                          *[F.col(c).alias(c, metadata={}) for c in INDEXED])
             for model, rows in zip(fitted, (train, test))]
    encoder, assembler = feature_stages("error")[2:]
    encoder = encoder.fit(coded[0].select(INDEXED).union(coded[1].select(INDEXED)))
    ready = [assembler.transform(encoder.transform(rows)) for rows in coded]
    model = NewtonLogisticRegression().fit(ready[0])
    return model.transform(ready[1]).agg(
        F.lit("accuracy_refit").alias("metric"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("value"),
        F.lit(widths[0]).alias("train_width"), F.lit(widths[1]).alias("test_width"),
        F.count(F.lit(1)).alias("test_rows"))


def census_accuracy_refit(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy when indexers, encoder and label indexer are fitted on each
    split separately, with the feature width of either split."""
    return refit_accuracy(usable_rows(spark, base, "train"), usable_rows(spark, base, "test"))


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per feature slot (column, category value or numeric field)
    with its coefficient, plus the intercept. Built from the fitted stages:
    its size is the feature width, not the data."""
    cat_indexer, label_indexer = model.stages[0], model.stages[1]
    lr = model.stages[-1]
    names = []
    for col, labels in zip(CATEGORICAL, cat_indexer.labelsArray):
        names += [(col, value) for value in labels[:-1]]
    names += [(col, None) for col in NUMERIC]
    coefs = lr.coefficients.toArray().tolist()
    rows = [(i, col, value, float(c)) for i, ((col, value), c) in enumerate(zip(names, coefs))]
    rows.append((None, "intercept", None, float(lr.intercept)))
    schema = T.StructType([T.StructField("slot", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("value", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    positive = label_indexer.labels[1] if len(label_indexer.labels) > 1 else None
    return spark.createDataFrame(rows, schema).withColumn("positive_label", F.lit(positive))


def census_logistic_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """The fitted model's coefficient per feature slot, named by column and category
    value, plus its intercept."""
    return coefficient_table(spark, trained_model(spark, base))


def census_features_checkpoint(spark: SparkSession, base: str,
                               out_path: str | None = None) -> DataFrame:
    """Assembled features and labels of usable train rows and of usable test
    rows whose values all occur in train, with train codes for both, written
    once as a table partitioned by split (replaced on rerun) so model fits
    read it instead of the raw records."""
    train = usable_rows(spark, base, "train")
    features = Pipeline(stages=feature_stages()).fit(train)

    def assembled(rows: DataFrame, split: str) -> DataFrame:
        return features.transform(rows).select(
            F.lit(split).alias("split"), "line_no",
            vector_to_array("features").alias("features"), "label")

    table = assembled(train, "train").unionByName(
        assembled(usable_rows(spark, base, "test"), "test"))
    path = out_path or job_dir(spark, "census_features", base)
    table.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("split", "line_no", "features", "label")


def accuracy_by_category(scored: DataFrame) -> DataFrame:
    """Rows and right predictions for every value of each categorical field.
    ``scored``: rows with their ``label`` and ``prediction``."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                       for c in CATEGORICAL])
    right = F.col("label") == F.col("prediction")
    return (scored.select(right.alias("right"), F.inline(values))
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("rows"), F.count_if("right").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def census_accuracy_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The income model's test accuracy by every value of each categorical field, to show
    where it errs."""
    model = trained_model(spark, base)
    return accuracy_by_category(model.transform(usable_rows(spark, base, "test")))


def threshold_tradeoff(scored: DataFrame) -> DataFrame:
    """Precision and recall at every cut-off from 0 to 100 per cent.

    ``scored``: ``label`` and ``probability``. Rows are counted by the number of
    cut-offs they exceed; running sums over these at most 101 counts do the rest."""
    exceeded = F.ceil(F.col("probability") * 100).cast("int").alias("threshold_pct")
    none = F.lit(0).cast("long")
    counts = (scored.groupBy(exceeded)
              .agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positive"))
              .union(scored.sparkSession.range(101).select(F.col("id").cast("int"), none, none))
              .groupBy("threshold_pct").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")))
    above = (Window.orderBy(F.desc("threshold_pct"))
             .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("positive").over(Window.partitionBy())
    return (counts.select("threshold_pct", F.coalesce(F.sum("n").over(above), none).alias("flagged"),
                          F.coalesce(F.sum("positive").over(above), none).alias("hits"),
                          total.alias("total"))
            .select("threshold_pct", "flagged", "hits",
                    F.try_divide("hits", "flagged").alias("precision"),
                    F.try_divide("hits", "total").alias("recall")))


def census_threshold_tradeoff(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the income model on test for every probability cut-off, to
    choose another than 0.5."""
    return threshold_tradeoff(census_predictions(spark, base))
