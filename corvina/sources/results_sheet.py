"""The benchmark results sheet: one line per configuration with runtimes and
costs typed by hand as decimal-comma text (``523,41``).

Two entry points: :func:`read_sheet_file` reads the semicolon file as typed,
and :func:`parse_sheet` types a sheet whose number columns are still text
(the stored table). Both fail the job if a number does not parse, so the
advisor never answers from a half-read sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvina.functions.columns import decimal_comma_to_double, plain_number

CONFIG_COLUMNS = ("inst", "core", "ram")
TIME_COLUMNS = ("time_q64", "time_q70", "time_q82", "time_avg")
COST_COLUMNS = ("cost_q64", "cost_q70", "cost_q82", "cost_avg")
NUMBER_COLUMNS = TIME_COLUMNS + COST_COLUMNS

# Header of the semicolon sheet file, in file order.
FILE_HEADER = ("INST", "CORE", "RAM", "Time-q64-v2.4", "Time-q70-v2.4", "Time-q82-v2.4",
               "Time-Avg", "Cost-q64-v2.4", "Cost-q70-v2.4", "Cost-q82-v2.4", "Cost-Avg")

# Fixed 11-column schema of the file: configuration as integers, numbers as
# text until their decimal comma is resolved.
FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in CONFIG_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in NUMBER_COLUMNS])


def parse_sheet(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Type the eight number columns as doubles; every line is kept.

    A missing number stays null. With ``strict`` a text that is not a decimal-comma
    number raises at run time (``raise_error`` inside the projection, no extra pass)."""
    cols = [F.col(c).cast("int").alias(c) for c in CONFIG_COLUMNS]
    for c in NUMBER_COLUMNS:
        parsed = decimal_comma_to_double(F.col(c))
        if strict:
            parsed = F.when(
                parsed.isNull() & F.col(c).isNotNull(),
                F.raise_error(F.concat(F.lit(f"results sheet: {c} is not a decimal-comma number: "),
                                       F.col(c).cast("string")))
            ).otherwise(parsed)
        cols.append(parsed.cast("double").alias(c))
    return raw.select(*cols)


def read_sheet_file(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the semicolon file with header, binding columns by position to the
    fixed schema, then resolve decimal commas."""
    raw = (spark.read.schema(FILE_SCHEMA)
           .option("header", True).option("sep", ";")
           .option("enforceSchema", True).option("mode", "PERMISSIVE")
           .csv(path))
    return parse_sheet(raw, strict=strict)


def write_sheet_file(sheet: DataFrame, path: str) -> None:
    """Write a typed sheet as one semicolon file under ``path``, replacing an earlier
    one. Numbers keep all their digits, without an exponent; null is an empty field."""
    cols = [F.col(c).cast("string").alias(h) for c, h in zip(CONFIG_COLUMNS, FILE_HEADER)]
    cols += [F.translate(plain_number(F.col(c)), ".", ",").alias(h)
             for c, h in zip(NUMBER_COLUMNS, FILE_HEADER[len(CONFIG_COLUMNS):])]
    # one row per configuration, so one task can write them all
    (sheet.select(*cols).coalesce(1).write.mode("overwrite")
     .option("header", True).option("sep", ";").csv(path))
