"""Census person records as comma files: the fixed 15-field raw schema of the
headerless files, the 23-field schema of the indexed files (raw fields then
eight category indexes), and their readers and writers.

Fields bind by position: a header line, when present, is skipped, not
matched. A field that doesn't parse reads as null and leaves the others as they
are. Values may be quoted, with quotes in them doubled, and then hold commas and
line breaks; for that a file is read by one task, so large deliveries should come
in several files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvina.functions.columns import plain_number

# The 15 raw fields in file order, snake_case names, with their types.
RAW_FIELDS = (
    ("age", T.IntegerType()),
    ("workclass", T.StringType()),
    ("fnlwgt", T.FloatType()),
    ("education", T.StringType()),
    ("education_num", T.FloatType()),
    ("marital_status", T.StringType()),
    ("occupation", T.StringType()),
    ("relationship", T.StringType()),
    ("race", T.StringType()),
    ("sex", T.StringType()),
    ("capital_gain", T.FloatType()),
    ("capital_loss", T.FloatType()),
    ("hours_per_week", T.FloatType()),
    ("native_country", T.StringType()),
    ("salary", T.StringType()),
)
FIELD_NAMES = tuple(n for n, _ in RAW_FIELDS)
STRING_FIELDS = tuple(n for n, t in RAW_FIELDS if isinstance(t, T.StringType))
CATEGORICAL = ("workclass", "education", "marital_status", "occupation", "relationship",
               "race", "sex", "native_country")
NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
INDEX_COLUMNS = tuple(f"{c}_index" for c in CATEGORICAL)

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
INDEXED_SCHEMA = T.StructType(list(RAW_SCHEMA.fields)
                              + [T.StructField(c, T.FloatType(), True) for c in INDEX_COLUMNS])


_QUOTED = {"quote": '"', "escape": '"', "multiLine": True, "mode": "PERMISSIVE"}
_BLANKS_KEPT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def read_raw(spark: SparkSession, path: str, line_column: str | None = None) -> DataFrame:
    """Headerless comma files with the fixed 15-field schema. Leading blanks
    of string fields are kept, as they are part of the stored values.

    ``line_column`` adds the text of lines that have other than 15 fields or a field
    that doesn't parse, null for the rest."""
    reader = spark.read.schema(RAW_SCHEMA).options(header=False, **_QUOTED, **_BLANKS_KEPT)
    if line_column:
        fields = [*RAW_SCHEMA.fields, T.StructField(line_column, T.StringType())]
        reader = reader.schema(T.StructType(fields)).option("columnNameOfCorruptRecord", line_column)
    return reader.csv(path)


def write_indexed(df: DataFrame, path: str, header: bool) -> None:
    """Write the 23 indexed fields as comma files in a folder per ``split``, replacing
    earlier output. Strings lose blanks at both ends, nulls and empty strings are
    empty fields, numbers are plain decimals."""
    text = [F.regexp_replace(f.name, _EDGE_BLANKS, "") if f.name in STRING_FIELDS
            else plain_number(F.col(f.name)) for f in INDEXED_SCHEMA.fields]
    (df.select(*[column.alias(f.name) for column, f in zip(text, INDEXED_SCHEMA.fields)], "split")
     .write.mode("overwrite").partitionBy("split")
     .options(header=header, emptyValue="", nullValue="", escape='"').csv(path))


def read_indexed(spark: SparkSession, path: str, header: bool = True, typed: bool = True) -> DataFrame:
    """Read indexed comma files binding fields by position to the 23-field
    schema (indexes as float); an empty field reads as null. ``typed=False`` leaves
    every field as the text that the file holds."""
    schema = INDEXED_SCHEMA if typed else T.StructType(
        [T.StructField(f.name, T.StringType()) for f in INDEXED_SCHEMA.fields])
    return (spark.read.schema(schema).options(header=header, enforceSchema=True, **_QUOTED, **_BLANKS_KEPT)
            .csv(path))
