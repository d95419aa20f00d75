"""Plan-shape checks: the physical plans keep the properties that matter at
scale (one scan of the fact table, broadcast lookups, hash aggregation for
de-duplication, no shuffle of census records)."""

from corvina.plans import advisor, bench, census, star
from corvina.sources.tables import read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _tree(plan: str) -> str:
    """The operator tree of a formatted plan (before the per-node details)."""
    return plan.split("\n\n")[0]


def _scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines()
               if line.startswith("Location:") and f"{table}.parquet" in line)


def test_query_64_scans_fact_table_once(spark, sf, capsys):
    plan = _plan(star.q64_cross_year_item_store(spark, sf), capsys)
    assert _scans_of(plan, "store_sales") == 1
    assert "SortMergeJoin" not in plan


def test_query_82_probes_fact_table_once_with_broadcast_keys(spark, sf, capsys):
    plan = _plan(star.q82_price_band_items(spark, sf), capsys)
    assert _scans_of(plan, "store_sales") == 1
    assert "BroadcastHashJoin LeftSemi" in plan


def test_query_70_reads_fact_table_once(spark, sf, capsys):
    # The county aggregate is checkpointed at build time; the returned plan
    # reads the checkpoint, never the fact table.
    plan = _plan(star.q70_top5_states(spark, sf), capsys)
    assert _scans_of(plan, "store_sales") == 0


def test_request_dedup_is_hash_aggregate(spark, sf, capsys):
    plan = _plan(advisor.distinct_requests(read_table(spark, sf, "advisor_requests")), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_advisor_lookups_are_broadcast(spark, sf, capsys):
    sheet = advisor.validated_priced_sheet(spark, sf)
    req = advisor.distinct_requests(read_table(spark, sf, "advisor_requests"))
    plan = _plan(advisor.answer_requests(req, sheet), capsys)
    assert _tree(plan).count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_census_indexing_does_not_shuffle_records(spark, sf, capsys):
    plan = _plan(census.preprocess_rows(spark, sf), capsys)
    assert "SortMergeJoin" not in plan
    assert _tree(plan).count("BroadcastHashJoin") == len(census.CATEGORICAL)


def test_census_rule_check_is_a_projection(spark, sf, capsys):
    plan = _plan(census.rule_violations(census.both_splits(spark, sf)), capsys)
    assert "Exchange" not in _tree(plan) and "Aggregate" not in _tree(plan)


def test_request_validation_is_hash_aggregate(spark, sf, capsys):
    plan = _plan(advisor.validate_requests(read_table(spark, sf, "advisor_requests")), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_star_schema_checks_scan_fact_table_twice(spark, sf, capsys):
    # once for all foreign keys, once for lines loaded twice
    plan = _plan(star.star_schema_validate(spark, sf), capsys)
    assert _scans_of(plan, "store_sales") == 2


def test_run_reports_leave_error_texts_unread(spark, sf, capsys):
    plan = _plan(bench.bench_run_stats(spark, sf), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and not any("error_message" in line for line in schemas)
