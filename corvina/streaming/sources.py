"""Streaming reads of Parquet data sets and helpers shared by the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvina.session import job_dir


def _glob_of(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source then lists
    the matched file (a single-file data set) or the files of the matched
    folder, and picks up files added later."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob_of(path))


def stream_dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a stream reading ``source``.

    Both live under the shared checkpoint folder and are named after the job
    (with a version suffix that changes when the stream's state or output
    changes shape) and the source, so a restarted stream resumes where it
    stopped and a stream over another source never mixes with it."""
    root = job_dir(spark, job, source)
    return f"{root}/output", f"{root}/checkpoint"


def write_new_rows(batch: DataFrame, key: str, path: str, number: int) -> DataFrame:
    """The rows of a batch whose ``key`` no earlier batch had.

    They are written to a folder of the batch under ``path``, by ``month``, and
    read back. Only the months that the batch has are searched."""
    spark = batch.sparkSession
    schema = T.StructType([*batch.schema.fields, T.StructField("batch", T.IntegerType())])
    if number:
        earlier = spark.read.schema(schema).parquet(path).where(F.col("batch") < number)
        months = batch.select("month").distinct()
        batch = batch.join(earlier.join(months, "month", "left_semi").select(key), key, "left_anti")
    own = f"{path}/batch={number}"
    batch.write.mode("overwrite").partitionBy("month").parquet(own)
    return spark.read.schema(batch.schema).parquet(own)
