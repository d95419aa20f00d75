import pytest
from pyspark.sql import functions as F

from corvina.sources import parts


def _rows(spark, n, start=0, sign="a"):
    return spark.createDataFrame([(i, f"{sign}{i}") for i in range(start, start + n)], "id long, text string")


def _stored(spark, path):
    return sorted(tuple(r) for r in parts.read_parts(spark, path).collect())


def _scattered(spark, path, rows):
    parts.replace_parts(spark, rows.withColumn("store_part", (F.col("id") % 3).cast("string"))
                        .withColumn("store_file", F.col("id") % 7), path)


def test_upsert_keeps_one_row_per_key(spark, tmp_path):
    path = str(tmp_path)
    parts.upsert(spark, _rows(spark, 50), "id", path, 8)
    parts.upsert(spark, _rows(spark, 20, 40, "b"), "id", path, 8)
    parts.upsert(spark, _rows(spark, 0), "id", path, 8)
    assert _stored(spark, path) == sorted(
        [(i, f"a{i}") for i in range(40)] + [(i, f"b{i}") for i in range(40, 60)])
    _, before = parts.used_slots(spark, path)
    parts.upsert(spark, _rows(spark, 1), "id", path, 8)
    _, after = parts.used_slots(spark, path)
    assert sum(before[p] != after[p] for p in before) == 1


def test_compacting_keeps_rows_and_readers(spark, tmp_path):
    path = str(tmp_path)
    # equal rows stay as many as they are
    rows = _rows(spark, 100).union(_rows(spark, 100))
    _scattered(spark, path, rows)
    reader = parts.read_parts(spark, path)
    wanted = sorted(map(tuple, rows.collect()))
    for files in (7, 1):
        sizes = parts.compact(spark, path).collect()
        assert {(r.files_before, r.files_after) for r in sizes} == {(files, 1)}
        assert sum(r.rows for r in sizes) == 200
        assert _stored(spark, path) == wanted == sorted(map(tuple, reader.collect()))


@pytest.mark.parametrize("most", [7, 33, 34, 66, 68])
def test_files_are_as_few_as_the_limit_allows(spark, tmp_path, most):
    path = str(tmp_path)
    rows = _rows(spark, 100).union(_rows(spark, 100))
    _scattered(spark, path, rows)
    for r in parts.compact(spark, path, most).collect():
        assert r.files_after == min(7, -(-r.rows // most))
    assert _stored(spark, path) == sorted(map(tuple, rows.collect()))


def test_a_change_that_fails_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    _scattered(spark, path, _rows(spark, 30))
    wanted = _stored(spark, path)

    def stop(rows):
        assert rows.count() == 5
        raise RuntimeError("stopped")

    few = _rows(spark, 5, sign="b").withColumn("store_part", F.lit("1")).withColumn("store_file", F.lit(0))
    with pytest.raises(RuntimeError, match="stopped"):
        parts.replace_parts(spark, few, path, stop)
    assert _stored(spark, path) == wanted
    # rows lost on the way are noticed before they count
    monkeypatch.setattr(parts, "_numbered_files", lambda rows, *_: rows.where("id > 3").withColumn("store_file", F.lit(0)))
    with pytest.raises(RuntimeError, match="other rows"):
        parts.compact(spark, path)
    assert _stored(spark, path) == wanted
    monkeypatch.undo()
    parts.compact(spark, path)
    assert _stored(spark, path) == wanted
    assert parts.compact(spark, str(tmp_path / "none")).count() == 0 and parts.read_parts(spark, str(tmp_path / "none")) is None
