"""Properties the reports must satisfy whatever the data: row-count
identities, idempotence, gap-free ranks, shares that sum to one."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from corvina.plans import advisor, census, star


def test_long_form_has_four_rows_per_sheet_line(spark, odd):
    sheet = advisor.bench_results_read(spark, odd)
    assert advisor.bench_long_form(spark, odd).count() == 4 * sheet.count()


def test_indicators_sum_to_one(spark, odd):
    out = advisor.load_type_indicators(spark, odd)
    total = F.col("is_q64") + F.col("is_q70") + F.col("is_q82") + F.col("is_avg")
    assert out.where(total != 1).count() == 0


def test_scaling_keeps_size_ten_and_multiplies_rows(spark, odd):
    priced = advisor.config_cost(spark, odd)
    scaled = advisor.scaled_cost_table(spark, odd)
    assert scaled.count() == 4 * priced.count()
    at_ten = scaled.where("scale = 10").drop("scale")
    assert at_ten.exceptAll(priced.select(*at_ten.columns)).count() == 0


def test_cheapest_positions_gap_free_and_scale_independent(spark, odd):
    small = advisor.cheapest_config_per_load(spark, odd, scale=10)
    large = advisor.cheapest_config_per_load(spark, odd, scale=10000)
    gaps = small.groupBy("load").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"))
    assert gaps.where("n != m").count() == 0
    key = ["load", "inst", "core", "ram", "position"]
    assert small.select(*key).exceptAll(large.select(*key)).count() == 0


def test_base_configuration_speedup_is_one(spark, odd):
    base = advisor.config_speedup(spark, odd).where("inst = 1 AND core = 1 AND ram = 1")
    assert base.count() > 0 and base.where("abs(speedup - 1) > 1e-12").count() == 0


def test_class_shares_sum_to_one(spark, odd):
    sums = census.census_class_balance(spark, odd).groupBy("split").agg(F.sum("share").alias("s"))
    assert sums.where("abs(s - 1) > 1e-9").count() == 0


def test_category_codes_are_gap_free(spark, odd):
    idx = census.census_category_index(spark, odd)
    per_col = idx.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"),
                                              F.max("code").alias("m"),
                                              F.countDistinct("code").alias("d"))
    assert per_col.where("m != k - 1 OR d != k").count() == 0


def test_trimming_twice_equals_once(spark, odd):
    once = census.census_trim_strings(spark, odd)
    twice = census.trim_strings(once)
    assert once.exceptAll(twice).count() == 0


def test_malformed_first_test_line_is_dropped(spark, sf):
    kept = census.census_drop_malformed(spark, sf)
    first = spark.read.parquet(f"{sf}/census_test.parquet").agg(F.min("line_no")).first()[0]
    assert kept.where((F.col("split") == "test") & (F.col("line_no") == first)).count() == 0


def test_feature_width_is_constant(spark, odd):
    widths = census.census_feature_vectors(spark, odd).select("width").distinct().count()
    assert widths == 1


def test_scan_counts_equal_direct_reads(spark, odd):
    counts = {r.table_name: r.row_count for r in star.star_schema_scan(spark, odd).collect()}
    for name, n in counts.items():
        assert spark.read.parquet(f"{odd}/{name}.parquet").count() == n


def test_rank_within_parent_starts_at_one(spark, odd):
    out = star.q70_top5_states(spark, odd)
    parent = F.when(F.col("lochierarchy") == 0, F.col("s_state"))
    firsts = out.withColumn("r", F.min("rank_within_parent").over(
        Window.partitionBy("lochierarchy", parent)))
    assert firsts.where("r != 1").count() == 0
