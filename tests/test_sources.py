import re

from pyspark.sql import functions as F

from corvina.functions.columns import plain_number
from corvina.operators.reshape import indicator_columns, unpivot
from corvina.plans import advisor
from corvina.sources import census_files, results_sheet
from corvina.sources.smoke import range_count


def test_raw_census_reader_keeps_blanks_and_nulls_malformed(spark, tmp_path):
    # Made-up records for the test: a malformed first line, a leading blank,
    # an unknown marker and a value that does not parse as a number.
    text = "\n".join([
        "|1x1x0xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family,"
        " White, Male, 2174, 0, 40, United-States, <=50K",
        "50, ?, 83311, Bachelors, 13, Married, Exec, Husband, White, Male, 0, 0, 13,"
        " Holand-Netherlands, >50K",
        "abc, Private, 1, HS, 9, Married, Sales, Husband, White, Male, 0, 0, 40, , >50K",
    ])
    path = tmp_path / "adult.data"
    path.write_text(text + "\n")
    rows = census_files.read_raw(spark, str(path)).collect()
    assert len(rows) == 4
    assert all(rows[0][f] is None for f in census_files.FIELD_NAMES)
    assert rows[1].workclass == " State-gov" and rows[1].age == 39
    assert rows[2].native_country == " Holand-Netherlands"
    assert rows[3].age is None and rows[3].native_country == " "


def test_indexed_schema_is_positional(spark, tmp_path):
    header = ",".join(f"col{i}" for i in range(23))
    line = ",".join(["25", "Private", "1.0", "HS", "9.0", "M", "S", "H", "W", "Male", "0.0",
                     "0.0", "40.0", "US", ">50K", "0.0", "1.0", "2.0", "3.0", "4.0", "5.0",
                     "6.0", "7.0"])
    path = tmp_path / "indexed"
    path.mkdir()
    (path / "part-0.csv").write_text(header + "\n" + line + "\n")
    row = census_files.read_indexed(spark, str(path)).first()
    assert row.age == 25 and row.workclass == "Private" and row.native_country_index == 7.0


def test_unpivot_and_indicators(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (1, 2.0, 3.0)], "id int, a double, b double")
    long = unpivot(df, ["id"], {"a": "A", "b": "B"}, "name", "value")
    assert sorted(tuple(r) for r in long.collect()) == [(1, "A", 2.0), (1, "A", 2.0),
                                                        (1, "B", 3.0), (1, "B", 3.0)]
    flags = indicator_columns(long, "name", {"is_A": "A", "is_B": "B"})
    assert flags.columns == ["id", "value", "is_A", "is_B"]
    assert all(r.is_A + r.is_B == 1 for r in flags.collect())


def test_range_count(spark):
    assert range_count(spark, 12345).first()[0] == 12345


def test_cost_with_ram_per_worker(spark, sf):
    long = advisor.long_form(advisor.read_sheet(spark, sf))
    a = advisor.priced(long).where("inst = 3").select(F.sum("cost")).first()[0]
    b = advisor.priced(long, ram_per_worker=True).where("inst = 3").select(F.sum("cost")).first()[0]
    assert b > a


def test_indexed_writer_round_trip(spark, tmp_path):
    # Made-up indexed record: blanks around strings, an empty string, a null.
    row = (37, " Private ", 1.5, "", 9.0, " Married", None, "Husband", "White", "Male",
           0.0, 0.0, 40.0, " Avaloria", " >50K", 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)
    df = spark.createDataFrame([row], census_files.INDEXED_SCHEMA).withColumn("split", F.lit("train"))
    path = str(tmp_path / "out")
    census_files.write_indexed(df, path, header=True)
    census_files.write_indexed(df, path, header=True)
    back = census_files.read_indexed(spark, path).collect()
    assert len(back) == 1
    got = back[0]
    assert got.workclass == "Private" and got.education is None and got.occupation is None
    assert got.native_country == "Avaloria" and got.salary == ">50K"
    assert got.fnlwgt == 1.5 and got.native_country_index == 7.0


def test_plain_numbers_read_back_unchanged(spark):
    values = [0.0, 1.5, -7.5e-5, 1.2345678e7, 1e22, -1.2e8, 123456789.125, 1.7976931348623157e308, 5e-324,
              0.1 + 0.2, 1e7, 9999999.0, 3.00e-10, 1.0e-3, 0.00099]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r.t for r in rows.select(plain_number(F.col("x")).alias("t")).collect()]
    assert [float(t) for t in texts] == values and all(re.fullmatch(r"-?\d+\.\d+", t) for t in texts)
    halves = spark.createDataFrame([(16777216.0,), (1.1,)], "x float").select(plain_number(F.col("x")))
    assert [r[0] for r in halves.collect()] == ["16777216.0", "1.1"]


def test_sheet_file_keeps_digits_and_nulls(spark, tmp_path):
    row = (1, 2, 3, 1234567.890123, None, 8.0e7, 0.1 + 0.2, 7.5123456789012e-5, None, 1e-9, 2.0)
    sheet = spark.createDataFrame([row], results_sheet.parse_sheet(
        spark.createDataFrame([], results_sheet.FILE_SCHEMA)).schema)
    results_sheet.write_sheet_file(sheet, str(tmp_path))
    assert tuple(results_sheet.read_sheet_file(spark, str(tmp_path)).first()) == row


def test_index_lookup_without_broadcast_matches(spark, odd):
    from corvina.operators.indexing import apply_index, frequency_index
    rows = spark.read.parquet(f"{odd}/census_test.parquet").withColumn("split", F.lit("test"))
    index = frequency_index(rows, census_files.CATEGORICAL, ["split"])
    cols = ["line_no"] + [f"{c}_index" for c in census_files.CATEGORICAL]
    fast = apply_index(rows, index, census_files.CATEGORICAL, ["split"]).select(*cols)
    slow = apply_index(rows, index, census_files.CATEGORICAL, ["split"],
                       max_broadcast_rows=0).select(*cols)
    a = sorted(tuple(r) for r in fast.collect())
    assert a == sorted(tuple(r) for r in slow.collect()) and len(a) == rows.count()


def test_command_line_runs_a_job(spark, sf, tmp_path):
    from corvina.__main__ import main, resolve
    assert resolve("star.q70_state_county_rollup").__name__ == "q70_state_county_rollup"
    out = str(tmp_path / "rollup")
    main(["star.q70_state_county_rollup", sf, out])
    assert spark.read.parquet(out).count() > 0


def test_message_number_formats(spark):
    from corvina.functions.formatting import shortest_text, two_decimals
    # Values chosen for rounding traps: exact binary halves (0.125, 2.5),
    # decimal halves that are not exact in binary (1.005, 2.675), long tails.
    values = [0.125, 2.5, 1.005, 2.675, 0.135, 523.405, 0.1 + 0.2, 1234567.891, 0.0024,
              0.012345678901234567, 350.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", two_decimals(F.col("x")).alias("t"),
                     shortest_text(F.col("x")).alias("s")).collect()
    for r in rows:
        assert r.t == f"{r.x:.2f}", r
        assert r.s == repr(r.x) and float(r.s) == r.x, r
