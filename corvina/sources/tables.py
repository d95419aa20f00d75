"""Parquet data sets by name: one folder (or file) per table under a base path."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STAR_TABLES = ("store_sales", "item_dim", "store_dim", "date_dim", "inventory")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet data set ``<base>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan because every job
    selects and filters on the returned DataFrame lazily."""
    return spark.read.parquet(table_path(base, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data set at ``path``, or None if nothing is there. Any other
    failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def register_tables(spark: SparkSession, base: str,
                    names: Iterable[str] = STAR_TABLES) -> dict[str, DataFrame]:
    """Open each data set and register it as a temporary view of its name."""
    frames = {}
    for name in names:
        df = read_table(spark, base, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
