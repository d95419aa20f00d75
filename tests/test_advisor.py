from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.operators.interval_lookup import bucket_bounds, interval_join, lookup_points
from corvina.plans import advisor
from corvina.sources.results_sheet import FILE_HEADER
from conftest import assert_same_rows, duck

CASES = [
    (advisor.bench_results_read, advisor.BENCH_RESULTS_READ_SQL),
    (advisor.bench_long_form, advisor.BENCH_LONG_FORM_SQL),
    (advisor.load_type_indicators, advisor.LOAD_TYPE_INDICATORS_SQL),
    (advisor.config_cost, advisor.CONFIG_COST_SQL),
    (advisor.scaled_cost_table, advisor.SCALED_COST_TABLE_SQL),
    (advisor.load_type_label, advisor.LOAD_TYPE_LABEL_SQL),
    (advisor.advisor_best_within_budget, advisor.ADVISOR_BEST_WITHIN_BUDGET_SQL),
    (advisor.advisor_lookup_intervals, advisor.ADVISOR_LOOKUP_INTERVALS_SQL),
    (advisor.advisor_config_for_runtime, advisor.ADVISOR_CONFIG_FOR_RUNTIME_SQL),
    (advisor.advisor_config_for_cost, advisor.ADVISOR_CONFIG_FOR_COST_SQL),
    (advisor.advisor_runtime_for_config, advisor.ADVISOR_RUNTIME_FOR_CONFIG_SQL),
    (advisor.advisor_answer_requests, advisor.ADVISOR_ANSWER_REQUESTS_SQL),
    (advisor.advisor_messages, advisor.ADVISOR_MESSAGES_SQL),
    (advisor.advisor_runtime_tree, advisor.ADVISOR_RUNTIME_TREE_SQL),
    (advisor.advisor_requests_validate, advisor.ADVISOR_REQUESTS_VALIDATE_SQL),
    (advisor.bench_results_validate, advisor.BENCH_RESULTS_VALIDATE_SQL),
    (advisor.cheapest_config_per_load, advisor.CHEAPEST_CONFIG_PER_LOAD_SQL),
    (advisor.config_speedup, advisor.CONFIG_SPEEDUP_SQL),
    (advisor.advisor_requests_by_load_and_size, advisor.ADVISOR_REQUESTS_BY_LOAD_AND_SIZE_SQL),
    (advisor.advisor_unmeetable_budgets, advisor.ADVISOR_UNMEETABLE_BUDGETS_SQL),
]


@pytest.mark.parametrize("base_name", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_advisor_queries_match_sql(spark, request, base_name, query, sql):
    base = request.getfixturevalue(base_name)
    assert_same_rows(query(spark, base), duck(base, sql))


def test_strict_sheet_rejects_bad_number(spark):
    # Made-up sheet line with a number that is not a decimal-comma number.
    raw = spark.createDataFrame(
        [(1, 1, 1, "1,5", "2,5", "x", "3,0", "0,1", "0,1", "0,1", "0,1")],
        "inst int, core int, ram int, time_q64 string, time_q70 string, time_q82 string, "
        "time_avg string, cost_q64 string, cost_q70 string, cost_q82 string, cost_avg string")
    from corvina.sources.results_sheet import parse_sheet
    with pytest.raises(Exception, match="decimal-comma"):
        parse_sheet(raw).collect()
    assert parse_sheet(raw, strict=False).first().time_q82 is None


def test_sheet_file_round_trip(spark, sf, tmp_path):
    from corvina.sources.results_sheet import read_sheet_file, write_sheet_file
    sheet = advisor.read_sheet(spark, sf)
    write_sheet_file(sheet, str(tmp_path / "sheet"))
    text = open(next((tmp_path / "sheet").glob("part-*.csv"))).read().splitlines()
    assert text[0].startswith("INST;CORE;RAM;Time-q64-v2.4")
    back = read_sheet_file(spark, str(tmp_path / "sheet"))
    assert back.exceptAll(sheet).count() == 0 and sheet.exceptAll(back).count() == 0


def _brute_force(points, group, q):
    """Nearest point as a fully grown one-feature tree answers: the first
    point whose upper midpoint is at or above q."""
    xs = sorted(p for g, p in points if g == group)
    for i, x in enumerate(xs):
        if i == len(xs) - 1 or q <= (x + xs[i + 1]) / 2:
            return x
    return None


@pytest.mark.parametrize("force_buckets", [False, True])
def test_interval_join_matches_brute_force(spark, force_buckets):
    import random
    rnd = random.Random(7)
    points = [(g, round(rnd.uniform(0, 100), 2)) for g in "ab" for _ in range(30)]
    points += [("a", 50.0), ("a", 50.0)]
    # Requests: random values, exact midpoints, points themselves, nulls.
    qs = [(i, rnd.choice("abc"), rnd.uniform(-10, 110)) for i in range(300)]
    xs_a = sorted({p for g, p in points if g == "a"})
    qs += [(1000 + i, "a", (xs_a[i] + xs_a[i + 1]) / 2) for i in range(len(xs_a) - 1)]
    qs += [(2000 + i, "a", x) for i, x in enumerate(xs_a)]
    qs += [(3000, "a", None), (3001, None, 5.0)]
    pdf = spark.createDataFrame(points, "g string, x double").withColumn("y", F.col("x") * 2)
    pts = lookup_points(pdf, ["g"], "x", ["y"])
    req = spark.createDataFrame(qs, "id int, g string, q double")
    out = interval_join(req, pts, ["g"], "q",
                        max_broadcast_rows=0 if force_buckets else 1000,
                        buckets_per_group=7 if force_buckets else None)
    got = {r.id: r.x for r in out.select("id", "x").collect()}
    assert len(got) == len(qs)
    for i, g, q in qs:
        want = _brute_force(points, g, q) if (q is not None and g in ("a", "b")) else None
        assert got[i] == want, (i, g, q)


def test_buckets_stay_even_with_an_outlier(spark):
    points = (spark.range(5000).select(F.lit("a").alias("g"), (F.col("id") / 7).alias("x"))
              .union(spark.createDataFrame([("a", 1e9), ("b", 1.0)], "g string, x double")))
    bounds = {r.g: r._bounds for r in bucket_bounds(points, ["g"], 20).collect()}
    sizes = Counter(sum(b < r.x for b in bounds["a"]) for r in points.where("g = 'a'").collect())
    assert len(sizes) == 20 and max(sizes.values()) <= 2 * 5001 / 20
    lookup = lookup_points(points.withColumn("y", F.col("x")), ["g"], "x", ["y"])
    asked = spark.createDataFrame([("a", 3.0), ("a", 9e8), ("a", 714.2), ("b", -5.0)], "g string, q double")
    got = interval_join(asked, lookup, ["g"], "q", max_broadcast_rows=0, buckets_per_group=20)
    assert sorted((r.q, r.x) for r in got.collect()) == [(-5.0, 1.0), (3.0, 3.0), (714.2, 4999 / 7), (9e8, 1e9)]


@pytest.mark.parametrize("buckets", [None, 3, 50])
def test_bucketed_lookup_equals_broadcast_with_scaling(spark, odd, buckets):
    sheet = advisor.priced(advisor.long_form(advisor.read_sheet(spark, odd)))
    points = advisor.lookup_intervals(sheet).select("measure", "load", "x", "prev_x", "next_x",
                                                    "inst_mean")
    req = advisor.with_load(advisor.distinct_requests(
        spark.read.parquet(f"{odd}/advisor_requests.parquet")))
    req = req.withColumn("measure", F.when(F.col("input_kind") == "Cost", "cost")
                         .otherwise("time"))
    cols = ["request_id", "x", "inst_mean"]
    fast = interval_join(req, points, ["measure", "load"], "constraint_value", "dataset_size")
    slow = interval_join(req, points, ["measure", "load"], "constraint_value", "dataset_size",
                         max_broadcast_rows=0, buckets_per_group=buckets)
    a = sorted(tuple(r) for r in fast.select(*cols).collect())
    b = sorted(tuple(r) for r in slow.select(*cols).collect())
    assert a == b and len(a) == req.count()


def test_answers_merge_replaces_only_given_requests(spark, odd, tmp_path):
    path = str(tmp_path / "answers")
    sheet = advisor.validated_priced_sheet(spark, odd)
    req = advisor.distinct_requests(spark.read.parquet(f"{odd}/advisor_requests.parquet"))
    first = req.where("request_id % 2 = 0")
    advisor.merge_answers(spark, advisor.answer_requests(first, sheet), path)
    # Second run: every request, with a changed budget for a few of them.
    changed = req.withColumn("constraint_value", F.when(
        F.col("request_id") % 7 == 0, F.lit(0.0)).otherwise(F.col("constraint_value")))
    advisor.merge_answers(spark, advisor.answer_requests(changed.where("request_id % 3 = 0"),
                                                         sheet), path)
    table = advisor.current_answers(spark, path)
    assert table.count() == table.select("request_id").distinct().count()
    expected_ids = {r[0] for r in req.where("request_id % 2 = 0 OR request_id % 3 = 0")
                    .select("request_id").collect()}
    assert {r[0] for r in table.select("request_id").collect()} == expected_ids
    again = {r.request_id: r.constraint_value for r in
             table.where("request_id % 3 = 0 AND request_id % 7 = 0").collect()}
    assert again and all(v == 0.0 for v in again.values())
    original = {r.request_id: r.constraint_value for r in req.collect()}
    untouched = table.where("request_id % 3 != 0").select("request_id", "constraint_value")
    assert all(r.constraint_value == original[r.request_id] or
               (r.constraint_value is None and original[r.request_id] is None)
               for r in untouched.collect())


def test_answers_of_this_run_only_and_one_per_request(spark, odd, tmp_path):
    """Requests asked again in another month, and fewer of them."""
    base, path = str(tmp_path), str(tmp_path / "answers")
    spark.read.parquet(f"{odd}/bench_results.parquet").write.parquet(f"{base}/bench_results.parquet")
    req = advisor.distinct_requests(spark.read.parquet(f"{odd}/advisor_requests.parquet"))
    req.write.parquet(f"{base}/advisor_requests.parquet")
    n = advisor.advisor_answer_requests(spark, base, path).count()
    again = req.where("request_id % 2 = 0").withColumn(
        "asked_at", F.col("asked_at") + F.expr("INTERVAL 40 DAYS"))
    later = f"{base}/later"
    again.write.parquet(f"{later}/advisor_requests.parquet")
    spark.read.parquet(f"{odd}/bench_results.parquet").write.parquet(f"{later}/bench_results.parquet")
    assert 0 < advisor.advisor_answer_requests(spark, later, path).count() == again.count() < n
    table = advisor.current_answers(spark, path)
    assert table.count() == table.select("request_id").distinct().count() == n


def test_unreadable_answers_are_an_error(spark, odd, tmp_path):
    (tmp_path / "answers" / "state").mkdir(parents=True)
    (tmp_path / "answers" / "state" / "part-0.parquet").write_text("not a table")
    answers = spark.createDataFrame([(1,)], "request_id long")
    with pytest.raises(Exception):
        advisor.merge_answers(spark, answers, str(tmp_path / "answers"))
    assert (tmp_path / "answers" / "state" / "part-0.parquet").exists()


def test_runtime_tree_where_no_single_split_helps(spark):
    rows = [("Balanced", 1, 1, 1, 10.0), ("Balanced", 1, 2, 1, 20.0),
            ("Balanced", 2, 1, 1, 20.0), ("Balanced", 2, 2, 1, 10.0)]
    long = reduce(DataFrame.union, [
        spark.createDataFrame([(load, *r[1:]) for r in rows],
                              "load string, inst int, core int, ram int, time double")
        for load in advisor.LOADS])
    for load, model in advisor.fit_runtime_trees(long).items():
        got = model.transform(advisor.tree_features(long.where(F.col("load") == load)))
        assert all(r.prediction == r.time for r in got.collect())


def test_results_sheet_from_a_file(spark, tmp_path):
    good = "1;1;1;10;20;30;20;1,5;2;3;2,25\n"
    (tmp_path / "sheet.csv").write_text(";".join(FILE_HEADER) + "\n" + good)
    row = advisor.bench_results_read(spark, "", str(tmp_path / "sheet.csv")).first()
    assert row.inst == 1 and row.cost_q64 == 1.5 and row.cost_avg == 2.25
    (tmp_path / "bad.csv").write_text(";".join(FILE_HEADER) + "\n" + good.replace("1,5", "1,5x"))
    with pytest.raises(Exception, match="decimal-comma"):
        advisor.bench_results_read(spark, "", str(tmp_path / "bad.csv")).collect()
