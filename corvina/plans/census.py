"""Census person records: quality reports, the keep rule, per-split category
indexing (job one of the income model) and the comma-file hand-over to job
two.

Rows are independent in every job here except the frequency index, which is
a group-by over (column, value) pairs; all checks are projections that fan a
row out into its broken rules, so they scale with the rows and never shuffle
the records themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.operators.indexing import (
    apply_index, frequency_index, index_sizes, one_hot_array, to_pairs)
from corvina.session import job_dir
from corvina.sources.census_files import (
    CATEGORICAL, FIELD_NAMES, INDEX_COLUMNS, INDEXED_SCHEMA, NUMERIC, STRING_FIELDS,
    read_indexed, read_raw, write_indexed)
from corvina.sources.tables import read_table

# The one country value dropped by the keep rule, exactly as stored (with its
# leading blank): it occurs in the train split only.
EXCLUDED_COUNTRY = " Holand-Netherlands"
UNKNOWN_MARKER = "?"
SPLITS = ("train", "test")


def read_split(spark: SparkSession, base: str, split: str) -> DataFrame:
    return read_table(spark, base, f"census_{split}")


def both_splits(spark: SparkSession, base: str) -> DataFrame:
    """Both splits with a ``split`` column, one scan each."""
    return (read_split(spark, base, "train").withColumn("split", F.lit("train"))
            .unionByName(read_split(spark, base, "test").withColumn("split", F.lit("test"))))


def _with_split_first(df: DataFrame, *rest: str) -> DataFrame:
    return df.select("split", "line_no", *rest)


# --------------------------------------------------------------------------
# row rules
# --------------------------------------------------------------------------

def country_kept() -> F.Column:
    """Country present and not the excluded value (exact text)."""
    country = F.col("native_country")
    return country.isNotNull() & (country != F.lit(EXCLUDED_COUNTRY))


def categories_present() -> F.Column:
    cond = F.lit(True)
    for c in CATEGORICAL:
        cond = cond & F.col(c).isNotNull() & (F.trim(F.col(c)) != F.lit(""))
    return cond


def kept() -> F.Column:
    """The keep rule of job one: country kept and every category present."""
    return country_kept() & categories_present()


def usable() -> F.Column:
    """Kept rows whose six numeric fields and salary are present: the rows a
    model can train or be scored on."""
    cond = kept() & F.col("salary").isNotNull()
    for c in NUMERIC:
        cond = cond & F.col(c).isNotNull()
    return cond


def all_null() -> F.Column:
    cond = F.lit(True)
    for c in FIELD_NAMES:
        cond = cond & F.col(c).isNull()
    return cond


# --------------------------------------------------------------------------
# filters
# --------------------------------------------------------------------------

def census_country_filter(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose country is present and not the excluded value (exact text)."""
    return _with_split_first(both_splits(spark, base).where(country_kept()), *FIELD_NAMES)


def census_exclude_values(spark: SparkSession, base: str) -> DataFrame:
    """Drop rows whose trimmed country is the excluded name or unknown;
    rows without a country stay."""
    t = F.trim(F.col("native_country"))
    drop = t.isin(EXCLUDED_COUNTRY.strip(), UNKNOWN_MARKER)
    out = both_splits(spark, base).where(F.col("native_country").isNull() | ~drop)
    return _with_split_first(out, "native_country")


def census_complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of both splits with all 15 fields present."""
    cond = F.lit(True)
    for c in FIELD_NAMES:
        cond = cond & F.col(c).isNotNull()
    return _with_split_first(both_splits(spark, base).where(cond))


def census_drop_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Rows of both splits except malformed lines (all 15 fields null)."""
    return _with_split_first(both_splits(spark, base).where(~all_null()))


def trim_strings(df: DataFrame) -> DataFrame:
    """Spaces removed from both ends of every string field; inner spaces,
    case and nulls kept."""
    return df.select(*[F.trim(F.col(c)).alias(c) if c in STRING_FIELDS else F.col(c)
                       for c in df.columns])


def census_trim_strings(spark: SparkSession, base: str) -> DataFrame:
    """Rows of both splits with blanks removed from both ends of every string field."""
    return _with_split_first(trim_strings(both_splits(spark, base)), *FIELD_NAMES)


# --------------------------------------------------------------------------
# reports
# --------------------------------------------------------------------------

def census_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split and salary label with their share of the split: the label skew."""
    counts = both_splits(spark, base).groupBy("split", "salary").agg(
        F.count(F.lit(1)).alias("rows"))
    # The window runs over the few (split, salary) groups, not over rows.
    total = F.sum("rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("rows") / total)


def census_distinct_countries(spark: SparkSession, base: str) -> DataFrame:
    """Countries per split as stored, with row counts."""
    return both_splits(spark, base).groupBy("split", "native_country").agg(
        F.count(F.lit(1)).alias("rows"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Nulls, empty strings and unknown markers per split and field: one
    aggregate over the rows, then the small result unpivoted."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in FIELD_NAMES:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}"))
        if c in STRING_FIELDS:
            aggs.append(F.sum((F.trim(F.col(c)) == F.lit("")).cast("long")).alias(f"e_{c}"))
            aggs.append(F.sum((F.trim(F.col(c)) == F.lit(UNKNOWN_MARKER)).cast("long"))
                        .alias(f"u_{c}"))
    per_split = df.groupBy("split").agg(*aggs)
    zero = F.lit(0).cast("long")
    entries = F.array(*[F.struct(
        F.lit(c).alias("field"),
        F.coalesce(F.col(f"n_{c}"), zero).alias("nulls"),
        (F.coalesce(F.col(f"e_{c}"), zero) if c in STRING_FIELDS else zero).alias("empties"),
        (F.coalesce(F.col(f"u_{c}"), zero) if c in STRING_FIELDS else zero).alias("unknowns"))
        for c in FIELD_NAMES])
    return per_split.select("split", "rows", F.inline(entries)).select(
        "split", "field", "rows", "nulls", "empties", "unknowns")


def census_missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, empty strings and unknown markers per split and field."""
    return missing_counts(both_splits(spark, base))


def rule_violations(df: DataFrame) -> DataFrame:
    """(split, line_no, field, reason) per broken rule: 'all_null' for a row
    of nulls (field null), otherwise 'null_field', 'empty_field' and
    'unknown_value' per field. A row fans out into its violations in one
    projection."""
    checks = []
    for c in FIELD_NAMES:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("field"),
                                                          F.lit("null_field").alias("reason"))))
        if c in STRING_FIELDS:
            t = F.trim(F.col(c))
            checks.append(F.when(t == F.lit(""), F.struct(F.lit(c).alias("field"),
                                                          F.lit("empty_field").alias("reason"))))
            checks.append(F.when(t == F.lit(UNKNOWN_MARKER),
                                 F.struct(F.lit(c).alias("field"),
                                          F.lit("unknown_value").alias("reason"))))
    per_field = F.filter(F.array(*checks), lambda s: s.isNotNull())
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"),
                             F.lit("all_null").alias("reason")))
    found = F.when(all_null(), whole).otherwise(per_field)
    return df.select("split", "line_no", F.inline(found))


def census_validate(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Every broken rule of every raw row, written to a quarantine table."""
    flagged = rule_violations(both_splits(spark, base))
    path = out_path or job_dir(spark, "census_quarantine_rules", base)
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def numeric_quantiles(df: DataFrame, probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the six numeric fields per split: one
    aggregate with one mergeable sketch per field (no row fan-out), then the
    small result unpivoted."""
    ps = list(probabilities)
    aggs = []
    for c in NUMERIC:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), ps, accuracy).alias(f"q_{c}"))
        aggs.append(F.count(F.col(c)).alias(f"n_{c}"))
    per_split = df.groupBy("split").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.lit(p).alias("p"),
                                 F.col(f"q_{c}")[i].alias("value"), F.col(f"n_{c}").alias("n"))
                        for c in NUMERIC for i, p in enumerate(ps)])
    return per_split.select("split", F.inline(entries)).where(F.col("n") > 0)


def census_numeric_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of the six numeric fields
    per split, with exact non-null counts."""
    return numeric_quantiles(both_splits(spark, base))


def category_drift(df: DataFrame) -> DataFrame:
    """Values of each categorical column present in one split only, plus a
    summary row per column: train distinct count minus test distinct count."""
    pairs = to_pairs(df, CATEGORICAL, ["split"]).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("train_rows"),
        F.sum((F.col("split") == "test").cast("long")).alias("test_rows"))
    one_side = counts.where((F.col("train_rows") == 0) | (F.col("test_rows") == 0)).select(
        "column_name", "value",
        F.when(F.col("test_rows") == 0, F.lit("train")).otherwise(F.lit("test")).alias("only_in"),
        F.greatest("train_rows", "test_rows").alias("rows"))
    summary = counts.groupBy("column_name").agg(
        (F.sum((F.col("train_rows") > 0).cast("long"))
         - F.sum((F.col("test_rows") > 0).cast("long"))).alias("rows")).select(
        "column_name", F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("string").alias("only_in"), "rows")
    return one_side.unionByName(summary)


def census_category_drift(spark: SparkSession, base: str) -> DataFrame:
    """Categorical values present in only one split (the cause of unequal encoder widths),
    plus a per-column difference of distinct counts."""
    return category_drift(both_splits(spark, base).where(kept()))


# --------------------------------------------------------------------------
# category index, one-hot, label, features (tabular form)
# --------------------------------------------------------------------------

def census_category_index(spark: SparkSession, base: str) -> DataFrame:
    """Frequency index of every categorical value, fitted on kept train rows."""
    train = read_split(spark, base, "train").where(kept())
    return frequency_index(train, CATEGORICAL).select("column_name", "value", "rows", "code")


def vocabulary_sizes(index: DataFrame) -> dict[str, int]:
    """Number of values k per column: one small integer per categorical
    column, read to the driver as model parameters (as Spark ML's own
    encoders do)."""
    return {r.column_name: r.k for r in index_sizes(index).collect()}


def census_index_unseen(spark: SparkSession, base: str) -> DataFrame:
    """Train codes applied to every test row; unseen, null or blank values
    get the reserved code k, and ``unseen`` counts them per row. No test row
    is dropped."""
    index = frequency_index(read_split(spark, base, "train").where(kept()), CATEGORICAL)
    sizes = vocabulary_sizes(index)
    # A blank value is never in the index (the keep rule drops blanks), so
    # the lookup alone already sends it to the reserved code.
    coded = apply_index(read_split(spark, base, "test"), index, CATEGORICAL, suffix="_hit")
    codes = [F.coalesce(F.col(f"{c}_hit"), F.lit(float(sizes.get(c, 0)))).alias(f"{c}_index")
             for c in CATEGORICAL]
    misses = sum((F.col(f"{c}_hit").isNull().cast("int") for c in CATEGORICAL), F.lit(0))
    return coded.select("line_no", *codes, misses.cast("int").alias("unseen"))


def one_hot_frame(rows: DataFrame, index: DataFrame) -> DataFrame:
    """line_no and one ``<col>_vec`` array per categorical column."""
    sizes = vocabulary_sizes(index)
    coded = apply_index(rows, index, CATEGORICAL, suffix="_code")
    vecs = [one_hot_array(F.col(f"{c}_code"), F.lit(sizes.get(c, 0))).alias(f"{c}_vec")
            for c in CATEGORICAL]
    return coded.select("line_no", *vecs)


def census_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """One array of k-1 doubles per categorical column for kept train rows."""
    train = read_split(spark, base, "train").where(kept())
    return one_hot_frame(train, frequency_index(train, CATEGORICAL))


def census_label_index(spark: SparkSession, base: str) -> DataFrame:
    """Salary text of usable train rows to the numeric label by frequency."""
    rows = read_split(spark, base, "train").where(usable())
    index = frequency_index(rows, ["salary"])
    return apply_index(rows, index, ["salary"], suffix="_label").select(
        "line_no", "salary", F.col("salary_label").alias("label"))


def feature_array(sizes: dict[str, int]) -> F.Column:
    """The model's feature layout as a plain array: the eight one-hot blocks
    (from ``<col>_code`` columns) in column order, then the six numerics."""
    blocks = [one_hot_array(F.col(f"{c}_code"), F.lit(sizes.get(c, 0))) for c in CATEGORICAL]
    numerics = F.array(*[F.col(c).cast("double") for c in NUMERIC])
    return F.concat(*blocks, numerics)


def coded_usable_train(spark: SparkSession, base: str,
                       first: int | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Usable train rows with category codes and label, all fitted on those
    rows, plus the vocabulary sizes. With ``first``, only that many rows are
    coded, by line_no."""
    rows = read_split(spark, base, "train").where(usable())
    index = frequency_index(rows, list(CATEGORICAL) + ["salary"])
    sizes = vocabulary_sizes(index)
    if first is not None:
        rows = rows.orderBy("line_no").limit(first)
    coded = apply_index(rows, index, list(CATEGORICAL) + ["salary"], suffix="_code")
    return coded, sizes


def census_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The model's feature array per usable train row: eight one-hot blocks, then six
    numeric fields."""
    coded, sizes = coded_usable_train(spark, base)
    features = feature_array(sizes)
    return coded.select("line_no", features.alias("features"),
                        F.size(features).cast("int").alias("width"))


def census_preview(spark: SparkSession, base: str) -> DataFrame:
    """The five usable train rows with the smallest line_no, with features
    and label."""
    coded, sizes = coded_usable_train(spark, base, first=5)
    return (coded.select("line_no", feature_array(sizes).alias("features"),
                         F.col("salary_code").alias("label"))
            .orderBy("line_no"))


# --------------------------------------------------------------------------
# job one: keep, index per split, write; and the comma-file hand-over
# --------------------------------------------------------------------------

INDEXED_COLUMNS = ("split", "line_no", *FIELD_NAMES, *INDEX_COLUMNS)


def index_per_split(rows: DataFrame) -> DataFrame:
    """Category codes fitted on each split's own rows, as job one hands them
    to job two (one category may get different codes in train and test)."""
    index = frequency_index(rows, CATEGORICAL, ["split"])
    return apply_index(rows, index, CATEGORICAL, ["split"], suffix="_index") \
        .select(*INDEXED_COLUMNS)


def preprocess_rows(spark: SparkSession, base: str) -> DataFrame:
    return index_per_split(both_splits(spark, base).where(kept()))


def raw_splits(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Both splits from headerless comma files, by split name. Files hold no
    record numbers; rows are numbered in reading order, with gaps."""
    return reduce(DataFrame.unionByName, [
        read_raw(spark, path).withColumn("line_no", F.monotonically_increasing_id())
        .withColumn("split", F.lit(split)) for split, path in files.items()])


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Rows dropped because a categorical field is null or blank."""
    return (rows.where(~categories_present())
            .select("split", "line_no", F.lit("null_or_empty_category").alias("reason")))


def census_preprocess(spark: SparkSession, base: str, out_path: str | None = None,
                      files: dict[str, str] | None = None) -> DataFrame:
    """Job one of the income model: keep rule, per-split index, both splits
    written as one Parquet table partitioned by split (replaced on rerun),
    quarantined rows written beside it. Returns the written table. ``files``
    names raw comma files to read instead of the stored tables, by split."""
    rows = raw_splits(spark, files) if files else both_splits(spark, base)
    root = out_path or job_dir(spark, "census_preprocess", base)
    index_per_split(rows.where(kept())).write.mode("overwrite").partitionBy("split") \
        .parquet(f"{root}/indexed")
    quarantine_rows(rows).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/indexed").select(*INDEXED_COLUMNS)


def written_splits(spark: SparkSession, root: str, header: bool, typed: bool) -> DataFrame:
    """The records of the comma files that ``write_indexed`` wrote to ``root``."""
    return reduce(DataFrame.unionByName, [
        read_indexed(spark, f"{root}/split={split}", header, typed).withColumn("split", F.lit(split))
        for split in SPLITS])


def census_csv_export(spark: SparkSession, base: str, header: bool = True,
                      out_path: str | None = None) -> DataFrame:
    """Write the indexed splits as comma files and return the records that the files
    hold, each as its fields joined by commas."""
    root = out_path or job_dir(spark, "census_csv_export", base)
    write_indexed(preprocess_rows(spark, base), root, header)
    fields = [F.coalesce(f.name, F.lit("")) for f in INDEXED_SCHEMA.fields]
    return written_splits(spark, root, header, typed=False).select(
        "split", F.concat_ws(",", *fields).alias("line"))


def census_indexed_read(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write the indexed splits as headed comma files, read them back by position with
    the 23-field schema, and return the rows job two receives."""
    root = out_path or job_dir(spark, "census_indexed_csv", base)
    write_indexed(preprocess_rows(spark, base), root, header=True)
    return written_splits(spark, root, header=True, typed=True).select(
        "split", *[f.name for f in INDEXED_SCHEMA.fields])


def load_census_files(spark: SparkSession, files: dict[str, str], out_path: str) -> DataFrame:
    """Load raw comma files into typed tables and return their rows.

    ``files`` names a file or folder for each split. A line of which no field can be
    read is kept as it stands, under ``<out_path>/readable=false``; all others go to
    ``<out_path>/readable=true/split=<name>``. Both are replaced on rerun. A blank line
    isn't a record."""
    readable = ~all_null()
    rows = reduce(DataFrame.unionByName, [
        read_raw(spark, path, "line").withColumn("split", F.lit(split)) for split, path in files.items()])
    # a line of empty fields parses and has no text of its own
    line = F.when(~readable, F.coalesce("line", F.lit("," * (len(FIELD_NAMES) - 1))))
    loaded = rows.select(*FIELD_NAMES, line.alias("line"), readable.alias("readable"), "split")
    loaded.write.mode("overwrite").partitionBy("readable", "split").parquet(out_path)
    return (spark.read.schema(loaded.schema).parquet(out_path).where("readable")
            .select("split", *FIELD_NAMES))


def unreadable_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """``split`` and ``line`` of what ``load_census_files`` couldn't read."""
    schema = "line string, readable boolean, split string"
    return spark.read.schema(schema).parquet(out_path).where("not readable").select("split", "line")


# --------------------------------------------------------------------------
# reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_BOTH = ("both_splits AS (SELECT 'train' AS split, * FROM census_train "
         "UNION ALL SELECT 'test' AS split, * FROM census_test)")
_KEPT = (" AND ".join(["native_country IS NOT NULL",
                       "native_country <> ' Holand-Netherlands'"]
                      + [f"{c} IS NOT NULL AND trim({c}) <> ''" for c in CATEGORICAL]))
_USABLE = _KEPT + " AND salary IS NOT NULL AND " + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC)
_FIELDS = ", ".join(FIELD_NAMES)


def _pairs_sql(source: str, cols, keep: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {keep}'{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {source}"
        for c in cols)


def _index_sql(source: str, cols, group: str = "") -> str:
    keep = f"{group}, " if group else ""
    part = f"{group}, column_name" if group else "column_name"
    return f"""(SELECT {keep}column_name, value, count(*) AS rows,
         CAST(row_number() OVER (PARTITION BY {part} ORDER BY count(*) DESC, value) - 1 AS DOUBLE)
           AS code
  FROM ({_pairs_sql(source, cols, keep)}) p
  WHERE value IS NOT NULL GROUP BY {keep}column_name, value)"""


def _code_sql(idx: str, c: str, row: str, group: str = "") -> str:
    extra = f" AND i.{group} = {row}.{group}" if group else ""
    return (f"(SELECT i.code FROM {idx} i WHERE i.column_name = '{c}' "
            f"AND i.value = CAST({row}.{c} AS VARCHAR){extra})")


def _k_sql(idx: str, c: str) -> str:
    return f"(SELECT count(*) FROM {idx} i WHERE i.column_name = '{c}')"


def _one_hot_sql(c: str) -> str:
    """One-hot list from ``<c>_code`` and ``<c>_k`` columns of a coded row."""
    return (f"list_transform(range({c}_k - 1), "
            f"lambda i: CAST(CASE WHEN i = {c}_code THEN 1 ELSE 0 END AS DOUBLE))")


def _features_sql() -> str:
    expr = f"[{', '.join(f'CAST({c} AS DOUBLE)' for c in NUMERIC)}]"
    for c in reversed(CATEGORICAL):
        expr = f"list_concat({_one_hot_sql(c)}, {expr})"
    return expr


def _coded_sql(idx: str, source: str, cols) -> str:
    """Rows of ``source`` with ``<c>_code`` and ``<c>_k`` per column."""
    parts = [f"{_code_sql(idx, c, 't')} AS {c}_code, {_k_sql(idx, c)} AS {c}_k" for c in cols]
    return f"(SELECT t.*, {', '.join(parts)} FROM {source} t)"


# Reference SQL: rows whose country is present and not the excluded value.
CENSUS_COUNTRY_FILTER_SQL = f"""WITH {_BOTH}
SELECT split, line_no, {_FIELDS} FROM both_splits
WHERE native_country IS NOT NULL AND native_country <> ' Holand-Netherlands'"""

# Reference SQL: rows without the excluded or unknown country.
CENSUS_EXCLUDE_VALUES_SQL = f"""WITH {_BOTH}
SELECT split, line_no, native_country FROM both_splits
WHERE native_country IS NULL OR trim(native_country) NOT IN ('Holand-Netherlands', '?')"""

# Reference SQL: rows with all 15 fields present.
CENSUS_COMPLETE_ROWS_SQL = f"""WITH {_BOTH}
SELECT split, line_no FROM both_splits
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FIELD_NAMES)}"""

# Reference SQL: rows that are not wholly null.
CENSUS_DROP_MALFORMED_SQL = f"""WITH {_BOTH}
SELECT split, line_no FROM both_splits
WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in FIELD_NAMES)})"""

# Reference SQL: string fields trimmed.
CENSUS_TRIM_STRINGS_SQL = f"""WITH {_BOTH}
SELECT split, line_no, {", ".join(f"trim({c}) AS {c}" if c in STRING_FIELDS else c
                                  for c in FIELD_NAMES)}
FROM both_splits"""

# Reference SQL: rows per split and salary label.
CENSUS_CLASS_BALANCE_SQL = f"""WITH {_BOTH}
SELECT split, salary, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM both_splits GROUP BY split, salary"""

# Reference SQL: countries per split.
CENSUS_DISTINCT_COUNTRIES_SQL = f"""WITH {_BOTH}
SELECT split, native_country, count(*) AS rows FROM both_splits GROUP BY split, native_country"""

# Reference SQL: missing values per split and field.
CENSUS_MISSING_COUNTS_SQL = f"WITH {_BOTH} " + " UNION ALL ".join(
    f"""SELECT split, '{c}' AS field, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       {f"count(*) FILTER (WHERE trim({c}) = '')" if c in STRING_FIELDS else "0"} AS empties,
       {f"count(*) FILTER (WHERE trim({c}) = '?')" if c in STRING_FIELDS else "0"} AS unknowns
FROM both_splits GROUP BY split""" for c in FIELD_NAMES)

# Reference SQL: broken rules per row and field.
CENSUS_VALIDATE_SQL = f"""WITH {_BOTH},
flags AS (SELECT *, ({" AND ".join(f"{c} IS NULL" for c in FIELD_NAMES)}) AS all_null
          FROM both_splits)
SELECT split, line_no, NULL AS field, 'all_null' AS reason FROM flags WHERE all_null
""" + "".join(
    f"UNION ALL SELECT split, line_no, '{c}', 'null_field' FROM flags "
    f"WHERE NOT all_null AND {c} IS NULL\n" for c in FIELD_NAMES) + "".join(
    f"UNION ALL SELECT split, line_no, '{c}', 'empty_field' FROM flags "
    f"WHERE NOT all_null AND trim({c}) = ''\n"
    f"UNION ALL SELECT split, line_no, '{c}', 'unknown_value' FROM flags "
    f"WHERE NOT all_null AND trim({c}) = '?'\n" for c in STRING_FIELDS)

# Reference SQL: categorical values present in one split only.
CENSUS_CATEGORY_DRIFT_SQL = f"""WITH {_BOTH},
k AS (SELECT * FROM both_splits WHERE {_KEPT}),
p AS ({_pairs_sql("k", CATEGORICAL, "split, ")}),
c AS (SELECT column_name, value,
             count(*) FILTER (WHERE split = 'train') AS tr,
             count(*) FILTER (WHERE split = 'test') AS te
      FROM p WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, CASE WHEN te = 0 THEN 'train' ELSE 'test' END AS only_in,
       greatest(tr, te) AS rows
FROM c WHERE tr = 0 OR te = 0
UNION ALL
SELECT column_name, NULL, NULL, count(*) FILTER (WHERE tr > 0) - count(*) FILTER (WHERE te > 0)
FROM c GROUP BY column_name"""

# Reference SQL: train category index.
CENSUS_CATEGORY_INDEX_SQL = f"""WITH kt AS (SELECT * FROM census_train WHERE {_KEPT})
SELECT column_name, value, rows, code FROM {_index_sql("kt", CATEGORICAL)} i"""

# Reference SQL: train codes on test rows, reserved code for unseen values.
CENSUS_INDEX_UNSEEN_SQL = f"""WITH kt AS (SELECT * FROM census_train WHERE {_KEPT}),
idx AS {_index_sql("kt", CATEGORICAL)}
SELECT line_no, {", ".join(f"coalesce({_code_sql('idx', c, 't')}, {_k_sql('idx', c)}) AS {c}_index"
                           for c in CATEGORICAL)},
       CAST({" + ".join(f"CASE WHEN {_code_sql('idx', c, 't')} IS NULL THEN 1 ELSE 0 END"
                        for c in CATEGORICAL)} AS INTEGER) AS unseen
FROM census_test t"""

# Reference SQL: one-hot arrays of kept train rows.
CENSUS_ONE_HOT_SQL = f"""WITH kt AS (SELECT * FROM census_train WHERE {_KEPT}),
idx AS {_index_sql("kt", CATEGORICAL)},
coded AS {_coded_sql("idx", "kt", CATEGORICAL)}
SELECT line_no, {", ".join(f"{_one_hot_sql(c)} AS {c}_vec" for c in CATEGORICAL)}
FROM coded"""

# Reference SQL: feature arrays of usable train rows.
CENSUS_FEATURE_VECTORS_SQL = f"""WITH ut AS (SELECT * FROM census_train WHERE {_USABLE}),
idx AS {_index_sql("ut", CATEGORICAL)},
coded AS {_coded_sql("idx", "ut", CATEGORICAL)},
f AS (SELECT line_no, {_features_sql()} AS features FROM coded)
SELECT line_no, features, CAST(len(features) AS INTEGER) AS width FROM f"""

# Reference SQL: salary label of usable train rows.
CENSUS_LABEL_INDEX_SQL = f"""WITH ut AS (SELECT * FROM census_train WHERE {_USABLE}),
idx AS {_index_sql("ut", ["salary"])}
SELECT line_no, salary, {_code_sql("idx", "salary", "t")} AS label FROM ut t"""

# Reference SQL: first five usable train rows with features and label.
CENSUS_PREVIEW_SQL = f"""WITH ut AS (SELECT * FROM census_train WHERE {_USABLE}),
idx AS {_index_sql("ut", list(CATEGORICAL) + ["salary"])},
coded AS {_coded_sql("idx", "ut", list(CATEGORICAL) + ["salary"])}
SELECT line_no, {_features_sql()} AS features, salary_code AS label
FROM coded ORDER BY line_no LIMIT 5"""

_PREPROCESS_CTES = f"""{_BOTH},
k AS (SELECT * FROM both_splits WHERE {_KEPT}),
idx AS {_index_sql("k", CATEGORICAL, "split")},
pre AS (SELECT split, line_no, {_FIELDS},
               {", ".join(f"{_code_sql('idx', c, 't', 'split')} AS {c}_index" for c in CATEGORICAL)}
        FROM k t)"""

# Reference SQL: job one's indexed splits.
CENSUS_PREPROCESS_SQL = f"WITH {_PREPROCESS_CTES} SELECT * FROM pre"


def _csv_field_sql(c: str) -> str:
    if c in STRING_FIELDS:
        return f"coalesce(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"
    return f"coalesce(CAST({c} AS VARCHAR), '')"


# Reference SQL: records of the indexed comma files.
CENSUS_CSV_EXPORT_SQL = f"""WITH {_PREPROCESS_CTES}
SELECT split, {" || ',' || ".join(_csv_field_sql(f.name) for f in INDEXED_SCHEMA.fields)} AS line
FROM pre"""

# Reference SQL: the indexed splits as read back from headed comma files.
CENSUS_INDEXED_READ_SQL = f"""WITH {_PREPROCESS_CTES}
SELECT split, {", ".join(
    f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '') AS {c}" if c in STRING_FIELDS
    else c for c in FIELD_NAMES)},
       {", ".join(f"CAST({c} AS FLOAT) AS {c}" for c in INDEX_COLUMNS)}
FROM pre"""

# Reference SQL: assembled features and labels of both splits with train codes.
CENSUS_FEATURES_CHECKPOINT_SQL = f"""WITH ut AS (SELECT * FROM census_train WHERE {_USABLE}),
vt AS (SELECT * FROM census_test WHERE {_USABLE}),
idx AS {_index_sql("ut", list(CATEGORICAL) + ["salary"])},
ct AS {_coded_sql("idx", "ut", list(CATEGORICAL) + ["salary"])},
cv AS {_coded_sql("idx", "vt", list(CATEGORICAL) + ["salary"])}
SELECT 'train' AS split, line_no, {_features_sql()} AS features, salary_code AS label FROM ct
UNION ALL
SELECT 'test', line_no, {_features_sql()}, salary_code FROM cv
WHERE {" AND ".join(f"{c}_code IS NOT NULL" for c in list(CATEGORICAL) + ["salary"])}"""


def repeated_records(rows: DataFrame) -> DataFrame:
    """Records of both splits that equal another one in all 15 fields, nulls
    included, with the number of such records in either split."""
    records = rows.where(~all_null()).select("split", "line_no",
                                             F.struct(*FIELD_NAMES).alias("record"))
    counts = records.groupBy("record").agg(
        *[F.count(F.when(F.col("split") == split, 1)).alias(f"{split}_rows") for split in SPLITS])
    repeated = counts.where(F.col("train_rows") + F.col("test_rows") > 1)
    return records.join(repeated, "record").select("split", "line_no", "train_rows", "test_rows")


def census_repeated_records(spark: SparkSession, base: str) -> DataFrame:
    """Identical records within and across the splits: test persons already seen in training
    flatter the accuracy."""
    return repeated_records(both_splits(spark, base))


# Reference SQL: identical records within and across the splits.
CENSUS_REPEATED_RECORDS_SQL = f"""WITH {_BOTH}
SELECT split, line_no, train_rows, test_rows FROM (
  SELECT split, line_no, count(*) FILTER (split = 'train') OVER same AS train_rows,
         count(*) FILTER (split = 'test') OVER same AS test_rows
  FROM both_splits WHERE coalesce({", ".join(f"CAST({c} AS VARCHAR)" for c in FIELD_NAMES)}) IS NOT NULL
  WINDOW same AS (PARTITION BY {_FIELDS}))
WHERE train_rows + test_rows > 1"""
