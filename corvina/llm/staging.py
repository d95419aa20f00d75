"""Small helpers the operators share for cutting lineage and for input
columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvina.session import checkpoint_root


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    What follows reads the kept rows, also after executors were lost. Spark
    removes the files once nothing refers to them (see
    ``corvina.session.build_session``)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def hash_share(column: str, modulus: int) -> Column:
    """Remainder of crc32 of the column as text: a stable random split."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus
