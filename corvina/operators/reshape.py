"""Reshaping operators: unpivot to long form and indicator (one-hot) columns.

Both are single projections: no shuffle, no aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], values: dict[str, str],
            name_col: str, value_col: str) -> DataFrame:
    """One output row per input row and entry of ``values`` (column -> label):
    the id columns, the label in ``name_col`` and the column's value in
    ``value_col``. Repeated input rows stay repeated."""
    pairs = F.array(*[F.struct(F.lit(label).alias(name_col), F.col(col).alias(value_col))
                      for col, label in values.items()])
    return df.select(*ids, F.inline(pairs))


def indicator_columns(df: DataFrame, col: str, indicators: dict[str, str],
                      drop_source: bool = True) -> DataFrame:
    """Replace ``col`` by one 0/1 int column per entry of ``indicators``
    (output column -> value); none is dropped."""
    flags = [F.when(F.col(col) == F.lit(value), 1).otherwise(0).cast("int").alias(name)
             for name, value in indicators.items()]
    kept = [c for c in df.columns if not (drop_source and c == col)]
    return df.select(*kept, *flags)
