import re

import pytest

from corvina.plans import advisor, bench
from corvina.sources.results_sheet import FILE_HEADER
from conftest import assert_same_rows, duck

CASES = [
    (bench.bench_runs_dedup, bench.BENCH_RUNS_DEDUP_SQL),
    (bench.bench_results_from_runs, bench.BENCH_RESULTS_FROM_RUNS_SQL),
    (bench.bench_sheet_publish, bench.BENCH_SHEET_PUBLISH_SQL),
    (bench.bench_run_stats, bench.BENCH_RUN_STATS_SQL),
    (bench.bench_failure_counts, bench.BENCH_FAILURE_COUNTS_SQL),
    (bench.config_grid_coverage, bench.CONFIG_GRID_COVERAGE_SQL),
    (bench.bench_sheet_drift, bench.BENCH_SHEET_DRIFT_SQL),
    (bench.bench_scaling_check, bench.BENCH_SCALING_CHECK_SQL),
]


@pytest.mark.parametrize("base_name", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_bench_queries_match_sql(spark, request, base_name, query, sql):
    base = request.getfixturevalue(base_name)
    assert_same_rows(query(spark, base), duck(base, sql))


def test_published_sheet_is_one_plain_file(spark, odd, tmp_path):
    path = tmp_path / "sheet"
    first = bench.bench_sheet_publish(spark, odd, str(path)).collect()
    assert sorted(first) == sorted(bench.bench_sheet_publish(spark, odd, str(path)).collect())
    files = list(path.glob("part-*"))
    lines = files[0].read_text().splitlines()
    assert len(files) == 1 and lines[0] == ";".join(FILE_HEADER) and len(lines) == len(first) + 1
    assert all(re.fullmatch(r"\d*(,\d+)?", value) for line in lines[1:] for value in line.split(";"))


@pytest.mark.parametrize("base_name", ["sf", "odd"])
def test_sheet_change_impact(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    got = bench.advisor_sheet_change_impact(spark, base)
    columns = ["request_id", "load", "dataset_size", "constraint_value"]
    answered = advisor.advisor_config_for_runtime(spark, base).union(advisor.advisor_config_for_cost(spark, base))
    assert_same_rows(got.select(*columns, "old_inst", "old_core", "old_ram"), answered.toPandas())
    for r in got.collect():
        assert r.changed == ((r.old_inst, r.old_core, r.old_ram) != (r.new_inst, r.new_core, r.new_ram))
    # the sheet that gives the new answers gives them as old ones too
    runs = bench.bench_results_from_runs(spark, base)
    requests = advisor.distinct_requests(spark.read.parquet(f"{base}/advisor_requests.parquet"))
    same = bench.sheet_change_impact(requests, runs, runs)
    assert same.where("changed").count() == 0
    new = ["request_id", "new_inst", "new_core", "new_ram"]
    assert_same_rows(same.select(new), got.select(new).toPandas())


def test_dedup_is_idempotent(spark, odd):
    runs = spark.read.parquet(f"{odd}/bench_runs.parquet")
    once = bench.distinct_runs(runs)
    twice = bench.distinct_runs(once)
    assert once.count() == twice.count() == runs.select("run_id").distinct().count()


@pytest.mark.parametrize("base_name", ["sf", "odd"])
def test_duration_quantiles_within_rank_error(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    got = bench.bench_duration_quantiles_approx(spark, base).collect()
    durations = duck(base, """
        SELECT inst, core, ram, query, scale_gb, list(duration_s ORDER BY duration_s) AS d
        FROM (SELECT DISTINCT * FROM bench_runs)
        WHERE lower(trim(status)) = 'completed' AND duration_s IS NOT NULL
        GROUP BY ALL""")
    by_group = {(r.inst, r.core, r.ram, r.query, r.scale_gb): list(r.d)
                for r in durations.itertuples()}
    assert len(got) == len(by_group)
    for row in got:
        d = by_group[(row.inst, row.core, row.ram, row.query, row.scale_gb)]
        n = len(d)
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks, (row, p)
            assert min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1), (row, p)


@pytest.mark.parametrize("base_name", ["sf", "odd"])
def test_arrival_delay_within_rank_error(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    delays = duck(base, """
        SELECT CAST(recorded_at AS DATE) AS day,
               list((epoch_us(recorded_at) - epoch_us(started_at)) / 1000000) AS d
        FROM (SELECT DISTINCT * FROM bench_runs) GROUP BY day""")
    by_day = {r.day.date(): sorted(r.d) for r in delays.itertuples()}
    got = bench.bench_runs_arrival_delay(spark, base).collect()
    assert {row.day for row in got} == by_day.keys()
    for row in got:
        d = by_day[row.day]
        assert (row.records, row.max_s) == (len(d), d[-1])
        for p, value in ((0.5, row.p50_s), (0.95, row.p95_s), (0.99, row.p99_s)):
            ranks = [i for i, x in enumerate(d, 1) if x == value]
            assert min(abs(i - p * len(d)) for i in ranks) <= 0.01 * len(d) + 1
