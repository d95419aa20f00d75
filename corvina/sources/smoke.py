"""Cluster smoke check: count a generated integer range.

Exercises scheduling, code generation and a partial/final aggregation without
reading any data; useful right after a cluster comes up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_count(spark: SparkSession, n: int = 10**9) -> DataFrame:
    """One row: the number of ids in ``spark.range(n)``."""
    return spark.range(n).agg(F.count(F.lit(1)).alias("count"))
