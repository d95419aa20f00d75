import pytest

from corvina.plans import star
from conftest import assert_same_rows, duck


@pytest.mark.parametrize("base_name", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", [
    (star.q70_state_county_rollup, star.STATE_COUNTY_ROLLUP_SQL),
    (star.q70_top5_states, star.TOP5_STATES_ROLLUP_SQL),
    (star.q82_price_band_items, star.PRICE_BAND_ITEMS_SQL),
    (star.q64_cross_year_item_store, star.CROSS_YEAR_ITEM_STORE_SQL),
    (star.q67_category_top_groups, star.CATEGORY_TOP_GROUPS_SQL),
    (star.q98_class_revenue_share, star.CLASS_REVENUE_SHARE_SQL),
    (star.q47_monthly_sales_swings, star.MONTHLY_SALES_SWINGS_SQL),
    (star.star_schema_scan, star.STAR_SCHEMA_SCAN_SQL),
    (star.star_schema_validate, star.STAR_SCHEMA_VALIDATE_SQL),
])
def test_star_queries_match_sql(spark, request, base_name, query, sql):
    base = request.getfixturevalue(base_name)
    assert_same_rows(query(spark, base), duck(base, sql))


def test_q70_written_form_keeps_every_state(spark, sf):
    out = star.q70_state_county_rollup(spark, sf)
    states = {r.s_state for r in out.where("lochierarchy = 1").collect()}
    expected = duck(sf, """
        SELECT DISTINCT s_state FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk
        JOIN store_dim ON ss_store_sk = s_store_sk
        WHERE d_month_seq BETWEEN 1428 AND 1439 AND s_state IS NOT NULL""")
    assert states == set(expected.s_state)


def test_partitioned_write_round_trip(spark, odd, tmp_path):
    # Lines of about thirty sale dates plus every line without a date, with
    # the table's repeated lines: enough to exercise the row cap, one date
    # per file and the null-date folder without writing every date.
    full = spark.read.parquet(f"{odd}/store_sales.parquet")
    src = full.where("ss_sold_date_sk IS NULL OR ss_sold_date_sk % 60 = 0")
    assert src.where("ss_sold_date_sk IS NULL").count() > 0
    assert src.count() > src.distinct().count()
    path = str(tmp_path / "by_date")
    star.write_partitioned_by_date(src, path, max_rows_per_file=50)
    star.write_partitioned_by_date(src, path, max_rows_per_file=50)
    back = star.read_partitioned_by_date(spark, path)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    import pyarrow.parquet as pq
    import os
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                meta = pq.ParquetFile(os.path.join(root, f)).metadata
                assert meta.num_rows <= 50
                assert os.path.basename(root).startswith("ss_sold_date_sk=")
    null_folder = os.path.join(path, "ss_sold_date_sk=__HIVE_DEFAULT_PARTITION__")
    assert len([f for f in os.listdir(null_folder) if f.endswith(".parquet")]) > 1


def test_benchmark_timings_written_and_returned(spark, odd, tmp_path):
    path = str(tmp_path / "timings")
    out = star.benchmark_query_timings(spark, odd, iterations=2, out_path=path)
    rows = out.collect()
    assert sorted((r.query, r.iteration) for r in rows) == sorted(
        (q, i) for q in ("q64", "q70", "q82") for i in (1, 2))
    assert all(r.seconds > 0 for r in rows)
    assert spark.read.parquet(path).count() == 6
