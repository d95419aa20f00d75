"""Categorical frequency index and one-hot arrays as DataFrame operators.

The index of a column ranks its values by row count, descending, ties by the
value in ascending binary order; the code is the rank from 0, as double (the
order Spark ML's ``StringIndexer`` uses with ``frequencyDesc``).

Fitting counts all columns in one pass: the row is turned into
(column_name, value) pairs by a generator and counted by one group-by with
map-side partial aggregation, so a column where one value holds most rows
costs no more than any other. The ranking window is per column over its
distinct values, never over rows.

Applying joins the index back once per column. The index is as large as the
vocabularies, not the data; it is broadcast after a row-count check and
joined by a shuffle past the limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvina.operators.interval_lookup import DEFAULT_MAX_BROADCAST_ROWS, row_count_at_most
from corvina.session import checkpoint_root


def to_pairs(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, value) for every row and column in ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(*keep, F.inline(pairs))


def frequency_index(df: DataFrame, cols: Sequence[str],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., column_name, value, rows, code) for every non-null value of
    every column in ``cols``, fitted separately per ``group_cols``.

    The fitted index is checkpointed: it is as small as the vocabularies,
    and every later use (size check, broadcast, vocabulary sizes) then reads
    it instead of counting the rows again."""
    counts = (to_pairs(df, cols, group_cols).where(F.col("value").isNotNull())
              .groupBy(*group_cols, "column_name", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy(*group_cols, "column_name").orderBy(F.col("rows").desc(), F.col("value"))
    checkpoint_root(df.sparkSession)
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("double")) \
        .checkpoint(eager=True)


def index_sizes(index: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number of values k per (group..., column_name)."""
    return index.groupBy(*group_cols, "column_name").agg(F.count(F.lit(1)).alias("k"))


_SEP = "\u0001"


def _key(*parts: F.Column) -> F.Column:
    """Composite lookup key; null when any part is null (never matches)."""
    known = F.lit(True)
    for p in parts:
        known = known & p.isNotNull()
    return F.when(known, F.concat_ws(_SEP, *parts))


def apply_index(df: DataFrame, index: DataFrame, cols: Sequence[str],
                group_cols: Sequence[str] = (), suffix: str = "_index",
                skip_unseen: bool = False,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``<col><suffix>`` codes for every column in ``cols``, fitted per
    ``group_cols``. Values absent from the index (and nulls) get a null code,
    or drop the row with ``skip_unseen``.

    Every column probes the same lookup table, keyed by (group..., column
    name, value), so the plan broadcasts it once and reuses that exchange for
    all columns."""
    lookup = index.select(
        _key(*[F.col(g).cast("string") for g in group_cols], F.col("column_name"),
             F.col("value")).alias("_ix_key"),
        F.col("code").alias("_ix_code"))
    if row_count_at_most(index, max_broadcast_rows):
        lookup = F.broadcast(lookup)
    out = df
    for c in cols:
        probe = _key(*[F.col(g).cast("string") for g in group_cols], F.lit(c),
                     F.col(c).cast("string"))
        out = (out.withColumn("_ix_probe", probe)
               .join(lookup, F.col("_ix_probe") == F.col("_ix_key"),
                     "inner" if skip_unseen else "left")
               .withColumnRenamed("_ix_code", f"{c}{suffix}")
               .drop("_ix_probe", "_ix_key"))
    return out


def one_hot_array(code: F.Column, k: F.Column) -> F.Column:
    """Array of k-1 doubles with 1.0 at ``code`` (the last value, code k-1,
    is all zeros): Spark ML's one-hot layout with the last category dropped."""
    width = F.greatest(k - 1, F.lit(0)).cast("int")
    return F.transform(F.array_repeat(F.lit(0.0), width),
                       lambda _, i: F.when(i == code.cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)))
