"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.operators.interval_lookup import DEFAULT_MAX_BROADCAST_ROWS, row_count_at_most


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows;
    otherwise unchanged, so the join falls back to a shuffle join (with AQE
    splitting skewed partitions)."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
