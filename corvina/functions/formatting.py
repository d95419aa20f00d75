"""Text rendering of numbers for user-facing messages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def two_decimals(x: Column) -> Column:
    """Fixed two-decimal text, correctly rounded from the double (halves to
    even), without grouping separators."""
    return F.call_function("format_number", x, F.lit("0.00"))


@F.pandas_udf(T.StringType())
def shortest_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back to the same double (the
    round-trip form Python prints). Arrow-batched; the JVM's own double to
    text conversion is not always shortest on every JDK."""
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))
