"""Scoring census test records as they arrive, with the income model fitted
once on the train split.

The model is fitted (or loaded) once before the stream starts; scoring is a
row-wise transform, so no state is kept. Predictions go to a Parquet file
sink: with its commit log and the checkpoint, a restart resumes after the
last committed batch and neither loses nor repeats a record."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corvina.plans.census import usable
from corvina.plans.income_model import predictions, trained_model
from corvina.sources.tables import read_table, table_path
from corvina.streaming.sources import read_stream, stream_dirs


def start_scoring_stream(model: PipelineModel, records: DataFrame, out_path: str,
                         checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    scored = predictions(model, records.where(usable()))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def census_streaming_scoring(spark: SparkSession, base: str, source_path: str | None = None,
                             max_files_per_trigger: int | None = None,
                             out_path: str | None = None,
                             checkpoint_path: str | None = None,
                             model_path: str | None = None) -> DataFrame:
    """Score census test records from a stream with the model fitted on train (resuming
    after the last committed batch) and return all predictions written."""
    source = source_path or table_path(base, "census_test")
    default_out, default_ckpt = stream_dirs(spark, "census_streaming_scoring_v1", source)
    out_path, checkpoint_path = out_path or default_out, checkpoint_path or default_ckpt
    model = PipelineModel.load(model_path) if model_path else trained_model(spark, base)
    schema = read_table(spark, base, "census_test").schema
    records = read_stream(spark, source, schema, max_files_per_trigger)
    start_scoring_stream(model, records, out_path, checkpoint_path).awaitTermination()
    return spark.read.parquet(out_path)
