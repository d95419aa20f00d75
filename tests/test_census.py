import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from corvina.plans import census
from conftest import assert_same_rows, duck, spark_rows

CASES = [
    (census.census_country_filter, census.CENSUS_COUNTRY_FILTER_SQL),
    (census.census_exclude_values, census.CENSUS_EXCLUDE_VALUES_SQL),
    (census.census_complete_rows, census.CENSUS_COMPLETE_ROWS_SQL),
    (census.census_drop_malformed, census.CENSUS_DROP_MALFORMED_SQL),
    (census.census_trim_strings, census.CENSUS_TRIM_STRINGS_SQL),
    (census.census_class_balance, census.CENSUS_CLASS_BALANCE_SQL),
    (census.census_distinct_countries, census.CENSUS_DISTINCT_COUNTRIES_SQL),
    (census.census_missing_counts, census.CENSUS_MISSING_COUNTS_SQL),
    (census.census_validate, census.CENSUS_VALIDATE_SQL),
    (census.census_category_drift, census.CENSUS_CATEGORY_DRIFT_SQL),
    (census.census_category_index, census.CENSUS_CATEGORY_INDEX_SQL),
    (census.census_index_unseen, census.CENSUS_INDEX_UNSEEN_SQL),
    (census.census_one_hot, census.CENSUS_ONE_HOT_SQL),
    (census.census_feature_vectors, census.CENSUS_FEATURE_VECTORS_SQL),
    (census.census_label_index, census.CENSUS_LABEL_INDEX_SQL),
    (census.census_preview, census.CENSUS_PREVIEW_SQL),
    (census.census_preprocess, census.CENSUS_PREPROCESS_SQL),
    (census.census_csv_export, census.CENSUS_CSV_EXPORT_SQL),
    (census.census_indexed_read, census.CENSUS_INDEXED_READ_SQL),
    (census.census_repeated_records, census.CENSUS_REPEATED_RECORDS_SQL),
]


@pytest.mark.parametrize("base_name", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_census_queries_match_sql(spark, request, base_name, query, sql):
    base = request.getfixturevalue(base_name)
    assert_same_rows(query(spark, base), duck(base, sql))


@pytest.mark.parametrize("base_name", ["sf", "odd"])
def test_numeric_quantiles_within_rank_error(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    got = census.census_numeric_quantiles_approx(spark, base).collect()
    values = {}
    for split in ("train", "test"):
        for field in census.NUMERIC:
            col = duck(base, f"SELECT CAST({field} AS DOUBLE) AS v FROM census_{split} "
                             f"WHERE {field} IS NOT NULL ORDER BY v")
            values[(split, field)] = list(col.v)
    assert len(got) == 5 * len(values)
    for row in got:
        d = values[(row.split, row.field)]
        n = len(d)
        assert row.n == n
        ranks = [i + 1 for i, x in enumerate(d) if x == row.value]
        assert ranks and min(abs(r - row.p * n) for r in ranks) <= max(0.01 * n, 1), row


def test_one_hot_rows_sum_to_at_most_one(spark, odd):
    out = census.census_one_hot(spark, odd)
    for r in out.limit(200).collect():
        for c in census.CATEGORICAL:
            assert sum(r[f"{c}_vec"]) in (0.0, 1.0)


def test_csv_export_without_header_is_rerunnable(spark, odd, tmp_path):
    path = str(tmp_path / "csv")
    # the rows are read from the files, which the second run replaces
    first = spark_rows(census.census_csv_export(spark, odd, header=False, out_path=path))
    second = spark_rows(census.census_csv_export(spark, odd, header=False, out_path=path))
    assert first == second
    import glob
    lines = [ln for f in glob.glob(f"{path}/split=*/part-*") for ln in open(f).read().splitlines()]
    assert len(lines) == len(first)
    assert not any(ln.startswith("age,") for ln in lines)


def _census_rows(spark, odd, tmp_path):
    """Stored rows, with a quote, a comma and a large number put in for the test."""
    for split in census.SPLITS:
        rows = spark.read.parquet(f"{odd}/census_{split}.parquet")
        rows.withColumn("fnlwgt", F.when(F.col("line_no") % 5 == 0, F.lit(12345678.0)).otherwise(
            F.col("fnlwgt")).cast("float")).withColumn("workclass", F.when(
                F.col("line_no") % 7 == 0, F.lit(' Own "shop", small')).otherwise(
                F.col("workclass"))).write.parquet(str(tmp_path / f"census_{split}.parquet"))
    return str(tmp_path)


def test_comma_files_keep_quotes_commas_and_large_numbers(spark, odd, tmp_path):
    base = _census_rows(spark, odd, tmp_path)
    rows = census.preprocess_rows(spark, base)
    lines = census.census_csv_export(spark, base, out_path=str(tmp_path / "csv"))
    assert_same_rows(lines, duck(base, census.CENSUS_CSV_EXPORT_SQL))
    assert not lines.where(F.col("line").contains(',Own "shop", small,12345678.0,')).isEmpty()
    back = census.census_indexed_read(spark, base, out_path=str(tmp_path / "csv2"))
    assert_same_rows(back, duck(base, census.CENSUS_INDEXED_READ_SQL))
    assert lines.count() == back.count() == rows.count()


# Records made up for the test: commas, quotes and line breaks inside values, short and
# long lines, fields that don't parse, and lines without any field.
FILE_LINES = {
    '39, State-gov,77516.0,"a, b",13, Never,"say ""hi""","two\nlines", White, Male,2174,0,40, Avaloria, <=50K':
        (39, " State-gov", 77516.0, "a, b", 13.0, " Never", 'say "hi"', "two\nlines", " White", " Male", 2174.0,
         0.0, 40.0, " Avaloria", " <=50K"),
    "x, Private,1e3,,y": (None, " Private", 1000.0, *[None] * 12),
    "40" + ",b" * 20: (40, "b", None, "b", None, "b", "b", "b", "b", "b", None, None, None, "b", "b"),
    "|no record": None, '"unfit, ""too"""': None, "," * 14: None}


@pytest.mark.parametrize("per_file", [1, 2, 12])
def test_files_load_every_line_once(spark, tmp_path, per_file):
    lines = list(FILE_LINES) * 2
    (tmp_path / "raw").mkdir()
    for i in range(0, len(lines), per_file):
        (tmp_path / "raw" / f"{i}.csv").write_text("\n".join(lines[i:i + per_file]) + "\n")
    files = {split: str(tmp_path / "raw") for split in census.SPLITS}
    for _ in range(2):
        got = census.load_census_files(spark, files, str(tmp_path / "out"))
    wanted = [(split, *row) for row in FILE_LINES.values() if row for split in census.SPLITS] * 2
    assert sorted(map(str, got.collect())) == sorted(str(got.schema and _row(got, r)) for r in wanted)
    aside = census.unreadable_lines(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, aside)) == sorted(
        (split, line) for line, row in FILE_LINES.items() if not row for split in census.SPLITS * 2)


def _row(df, values):
    return Row(**dict(zip(df.columns, values)))


def test_preprocess_reads_raw_files(spark, tmp_path):
    good = "39, State-gov,77516, Bachelors,13, Never-married, Adm, Not-in-family, White, Male," \
           "2174,0,40, Avaloria, <=50K\n"
    files = {}
    for split in census.SPLITS:
        files[split] = str(tmp_path / f"{split}.data")
        (tmp_path / f"{split}.data").write_text("malformed\n" + good + good.replace("77516", "x1"))
    got = census.census_preprocess(spark, "", str(tmp_path / "out"), files).collect()
    assert sorted((r.split, r.fnlwgt is None) for r in got) == [
        ("test", False), ("test", True), ("train", False), ("train", True)]
