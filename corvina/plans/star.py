"""Star-schema benchmark workload on store sales: the shapes of benchmark
queries 64, 70 and 82, the scan and integrity checks that precede them, the
date-partitioned fact write, and the timing harness.

Plan notes that hold at any size:

- every query scans ``store_sales`` once (query 70 checkpoints its small
  county-level aggregate, which two branches read); the dimensions (calendar, stores,
  filtered items) are joined with Spark's own size-checked broadcast choice, so
  a dimension that outgrows the threshold falls back to a shuffle join;
- aggregates over the fact table are decomposable, so partial aggregation on the
  map side absorbs hot items (one item sits on about a tenth of all lines);
- the second level of every query (ranking, rollup, year-over-year self join)
  runs on aggregated rows, not on lines.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvina.session import checkpoint_root, job_dir
from corvina.sources.tables import STAR_TABLES, read_table, register_tables

# Fiscal window of the query-70 shape: months 1428-1439 of d_month_seq (2019).
Q70_MONTH_SEQ = (1428, 1439)
# Query-82 shape: price band, manufacturers, stock band and 60-day window.
Q82_PRICE_BAND = ("30.00", "60.00")
Q82_MANUFACTURERS = (3, 11, 24, 37)
Q82_STOCK_BAND = (100, 500)
Q82_DATE_WINDOW = ("2020-05-21", "2020-07-20")
# Query-64 shape: the two years compared.
Q64_YEARS = (2019, 2020)


# --------------------------------------------------------------------------
# query 70 shape
# --------------------------------------------------------------------------

def _county_profit(store_sales: DataFrame, date_dim: DataFrame,
                   store_dim: DataFrame) -> DataFrame:
    """Net profit of the fiscal year per (state, county): the only scan of the
    fact table. State totals and the rollup are both derived from it, so it is
    checkpointed once (it has at most one row per store); otherwise filter
    push-down gives the two consumers different plans and the fact table is
    scanned twice."""
    lo, hi = Q70_MONTH_SEQ
    days = (date_dim.where(F.col("d_month_seq").between(lo, hi))
            .select(F.col("d_date_sk")))
    stores = store_dim.select("s_store_sk", "s_state", "s_county")
    lines = (store_sales.select("ss_sold_date_sk", "ss_store_sk", "ss_net_profit")
             .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
             .join(stores, F.col("ss_store_sk") == F.col("s_store_sk")))
    checkpoint_root(store_sales.sparkSession)
    return (lines.groupBy("s_state", "s_county")
            .agg(F.sum("ss_net_profit").alias("profit"))
            .checkpoint(eager=True))


def _kept_states(county_profit: DataFrame, across_states: bool) -> DataFrame:
    """States whose profit rank is at most 5.

    ``across_states=False`` is the benchmark's written form: the rank is taken
    within each state's own partition, so every state with lines is kept.
    ``across_states=True`` ranks the states against each other."""
    totals = (county_profit.where(F.col("s_state").isNotNull())
              .groupBy("s_state").agg(F.sum("profit").alias("state_profit")))
    order = Window.orderBy(F.col("state_profit").desc())
    if not across_states:
        order = Window.partitionBy("s_state").orderBy(F.col("state_profit").desc())
    # The unpartitioned window runs over one row per state, never over lines.
    return (totals.withColumn("r", F.rank().over(order))
            .where(F.col("r") <= 5).select("s_state"))


def _rollup_ranked(county_profit: DataFrame, kept: DataFrame) -> DataFrame:
    rolled = (county_profit.join(kept, "s_state", "left_semi")
              .rollup("s_state", "s_county")
              .agg(F.sum("profit").cast("decimal(19,2)").alias("total_sum"),
                   F.grouping("s_state").alias("g_state"),
                   F.grouping("s_county").alias("g_county")))
    rolled = rolled.withColumn(
        "lochierarchy", (F.col("g_state") + F.col("g_county")).cast("int"))
    parent = F.when(F.col("g_county") == 0, F.col("s_state"))
    w = Window.partitionBy("lochierarchy", parent).orderBy(F.col("total_sum").desc())
    ranked = rolled.withColumn("rank_within_parent", F.rank().over(w).cast("int"))
    return (ranked
            .orderBy(F.col("lochierarchy").desc(),
                     F.when(F.col("lochierarchy") == 0, F.col("s_state")).asc_nulls_first(),
                     F.col("rank_within_parent"), F.col("s_state"), F.col("s_county"))
            .limit(100)
            .select("total_sum", "s_state", "s_county", "lochierarchy",
                    "rank_within_parent"))


def state_county_rollup(store_sales: DataFrame, date_dim: DataFrame,
                        store_dim: DataFrame, top_states_only: bool = False) -> DataFrame:
    """Profit of the fiscal year rolled up by (state, county), ranked within
    each parent level; ``top_states_only`` restricts to the five most
    profitable states (ties share a rank)."""
    county = _county_profit(store_sales, date_dim, store_dim)
    return _rollup_ranked(county, _kept_states(county, across_states=top_states_only))


def q70_state_county_rollup(spark: SparkSession, base: str) -> DataFrame:
    """2019 store profit rolled up by state and county and ranked within each parent level,
    for the states of the ranking subquery in its written form (every state with sales)."""
    return state_county_rollup(read_table(spark, base, "store_sales"),
                               read_table(spark, base, "date_dim"),
                               read_table(spark, base, "store_dim"))


def q70_top5_states(spark: SparkSession, base: str) -> DataFrame:
    """As the state/county rollup, restricted to the five most profitable states of 2019
    (ties share a rank, so more than five states can be kept)."""
    return state_county_rollup(read_table(spark, base, "store_sales"),
                               read_table(spark, base, "date_dim"),
                               read_table(spark, base, "store_dim"),
                               top_states_only=True)


_Q70_SQL_TEMPLATE = """
WITH lines AS (
  SELECT s.s_state, s.s_county, ss.ss_net_profit
  FROM store_sales ss
  JOIN date_dim d ON ss.ss_sold_date_sk = d.d_date_sk
  JOIN store_dim s ON ss.ss_store_sk = s.s_store_sk
  WHERE d.d_month_seq BETWEEN 1428 AND 1439),
kept AS (
  SELECT s_state FROM (
    SELECT s_state, rank() OVER ({partition} ORDER BY sum(ss_net_profit) DESC) AS r
    FROM lines WHERE s_state IS NOT NULL GROUP BY s_state) t
  WHERE r <= 5),
rolled AS (
  SELECT sum(ss_net_profit) AS total_sum, s_state, s_county,
         grouping(s_state) + grouping(s_county) AS lochierarchy,
         grouping(s_county) AS g_county
  FROM lines WHERE s_state IN (SELECT s_state FROM kept)
  GROUP BY ROLLUP (s_state, s_county))
SELECT CAST(total_sum AS DECIMAL(19,2)) AS total_sum, s_state, s_county,
       CAST(lochierarchy AS INTEGER) AS lochierarchy,
       CAST(rank() OVER (PARTITION BY lochierarchy,
                         CASE WHEN g_county = 0 THEN s_state END
                         ORDER BY total_sum DESC) AS INTEGER) AS rank_within_parent
FROM rolled
ORDER BY lochierarchy DESC, CASE WHEN lochierarchy = 0 THEN s_state END NULLS FIRST,
         rank_within_parent, s_state, s_county
LIMIT 100
"""

# Reference SQL of the query-70 shape, written form (rank within each state).
STATE_COUNTY_ROLLUP_SQL = _Q70_SQL_TEMPLATE.format(partition="PARTITION BY s_state")
# Reference SQL of the variant that ranks states against each other.
TOP5_STATES_ROLLUP_SQL = _Q70_SQL_TEMPLATE.format(partition="")


# --------------------------------------------------------------------------
# query 82 shape
# --------------------------------------------------------------------------

def price_band_items(item_dim: DataFrame, inventory: DataFrame, date_dim: DataFrame,
                     store_sales: DataFrame) -> DataFrame:
    """Items in the price band from the chosen makers, moderately stocked in the
    60-day window and sold in stores.

    The fact table is reduced to its distinct item keys before anything is
    joined to it, so an item on many lines costs no more than another."""
    lo, hi = Q82_PRICE_BAND
    candidates = item_dim.where(
        F.col("i_current_price").between(F.lit(lo).cast("decimal(7,2)"),
                                         F.lit(hi).cast("decimal(7,2)"))
        & F.col("i_manufact_id").isin(*Q82_MANUFACTURERS))
    keys = candidates.select(F.col("i_item_sk").alias("item_sk"))
    d0, d1 = Q82_DATE_WINDOW
    days = date_dim.where(F.col("d_date").between(F.lit(d0).cast("date"),
                                                  F.lit(d1).cast("date"))).select("d_date_sk")
    q0, q1 = Q82_STOCK_BAND
    stocked = (inventory.where(F.col("inv_quantity_on_hand").between(q0, q1))
               .join(days, F.col("inv_date_sk") == F.col("d_date_sk"), "left_semi")
               .join(keys, F.col("inv_item_sk") == F.col("item_sk"), "left_semi")
               .select(F.col("inv_item_sk").alias("item_sk")).distinct())
    sold = (store_sales.select("ss_item_sk").distinct()
            .join(keys, F.col("ss_item_sk") == F.col("item_sk"), "left_semi")
            .select(F.col("ss_item_sk").alias("item_sk")))
    hits = (candidates
            .join(stocked, F.col("i_item_sk") == F.col("item_sk"), "left_semi")
            .join(sold, F.col("i_item_sk") == F.col("item_sk"), "left_semi")
            .select("i_item_id", "i_item_desc", "i_current_price").distinct())
    return (hits.orderBy(F.col("i_item_id").asc_nulls_first(),
                         F.col("i_item_desc").asc_nulls_first(),
                         F.col("i_current_price").asc_nulls_first())
            .limit(100))


def q82_price_band_items(spark: SparkSession, base: str) -> DataFrame:
    """Items priced 30-60 from four makers, stocked 100-500 units in a 60-day window of 2020
    and sold in stores: distinct (id, description, price), first 100 by id."""
    return price_band_items(read_table(spark, base, "item_dim"),
                            read_table(spark, base, "inventory"),
                            read_table(spark, base, "date_dim"),
                            read_table(spark, base, "store_sales"))


# Reference SQL of the query-82 shape.
PRICE_BAND_ITEMS_SQL = """
SELECT DISTINCT i.i_item_id, i.i_item_desc, i.i_current_price
FROM item_dim i
WHERE i.i_current_price BETWEEN 30.00 AND 60.00
  AND i.i_manufact_id IN (3, 11, 24, 37)
  AND EXISTS (SELECT 1 FROM inventory inv JOIN date_dim d ON inv.inv_date_sk = d.d_date_sk
              WHERE inv.inv_item_sk = i.i_item_sk
                AND inv.inv_quantity_on_hand BETWEEN 100 AND 500
                AND d.d_date BETWEEN DATE '2020-05-21' AND DATE '2020-07-20')
  AND EXISTS (SELECT 1 FROM store_sales ss WHERE ss.ss_item_sk = i.i_item_sk)
ORDER BY i_item_id NULLS FIRST, i_item_desc NULLS FIRST, i_current_price NULLS FIRST
LIMIT 100
"""


# --------------------------------------------------------------------------
# query 64 shape
# --------------------------------------------------------------------------

def cross_year_item_store(store_sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Item/store pairs sold in both years, with counts and sums per year, kept
    where the later year's line count is not higher.

    One scan and one aggregation: lines (with their year from the broadcast
    calendar) are grouped by (item, store) into per-year conditional counts
    and sums plus all-dates revenue and coupon totals. The item filter
    (revenue above twice the coupons, over all dates and stores) is a window
    per item over those aggregated rows, at most one row per store, so the
    hot item costs no more than others and the two years never meet in a
    self join."""
    y1, y2 = Q64_YEARS
    years = date_dim.select("d_date_sk", "d_year")
    lines = (store_sales
             .select("ss_item_sk", "ss_store_sk", "ss_sold_date_sk", "ss_wholesale_cost",
                     "ss_list_price", "ss_coupon_amt", "ss_ext_sales_price")
             .join(years, F.col("ss_sold_date_sk") == F.col("d_date_sk"), "left"))

    def in_year(year: int, col: str) -> F.Column:
        return F.sum(F.when(F.col("d_year") == year, F.col(col)))

    def count_in(year: int) -> F.Column:
        return F.sum(F.when(F.col("d_year") == year, 1).otherwise(0)).cast("long")

    pairs = lines.groupBy("ss_item_sk", "ss_store_sk").agg(
        count_in(y1).alias("cnt1"), in_year(y1, "ss_wholesale_cost").alias("s11"),
        in_year(y1, "ss_list_price").alias("s21"), in_year(y1, "ss_coupon_amt").alias("s31"),
        count_in(y2).alias("cnt2"), in_year(y2, "ss_wholesale_cost").alias("s12"),
        in_year(y2, "ss_list_price").alias("s22"), in_year(y2, "ss_coupon_amt").alias("s32"),
        F.sum("ss_ext_sales_price").alias("ext"), F.sum("ss_coupon_amt").alias("coupon"))
    per_item = Window.partitionBy("ss_item_sk")
    kept = (pairs
            .withColumn("item_ext", F.sum("ext").over(per_item))
            .withColumn("item_coupon", F.sum("coupon").over(per_item))
            .where(F.col("ss_store_sk").isNotNull() & (F.col("cnt1") > 0) & (F.col("cnt2") > 0)
                   & (F.col("cnt2") <= F.col("cnt1"))
                   & (F.col("item_ext") > F.col("item_coupon") * 2)))
    return (kept.select("ss_item_sk", "ss_store_sk", "cnt1", "s11", "s21", "s31",
                        "cnt2", "s12", "s22", "s32")
            .orderBy("ss_item_sk", "ss_store_sk", "cnt2"))


def q64_cross_year_item_store(spark: SparkSession, base: str) -> DataFrame:
    """Item/store pairs sold in both 2019 and 2020 with per-year line counts and sums, where
    the later year's count is not higher, for items whose revenue exceeds twice the coupons."""
    return cross_year_item_store(read_table(spark, base, "store_sales"),
                                 read_table(spark, base, "date_dim"))


# Reference SQL of the query-64 shape.
CROSS_YEAR_ITEM_STORE_SQL = """
WITH kept AS (
  SELECT ss_item_sk FROM store_sales GROUP BY ss_item_sk
  HAVING sum(ss_ext_sales_price) > 2 * sum(ss_coupon_amt)),
cs AS (
  SELECT ss.ss_item_sk, ss.ss_store_sk, d.d_year, count(*) AS cnt,
         sum(ss_wholesale_cost) AS s1, sum(ss_list_price) AS s2, sum(ss_coupon_amt) AS s3
  FROM store_sales ss JOIN date_dim d ON ss.ss_sold_date_sk = d.d_date_sk
  WHERE ss.ss_item_sk IN (SELECT ss_item_sk FROM kept) AND ss.ss_store_sk IS NOT NULL
  GROUP BY ss.ss_item_sk, ss.ss_store_sk, d.d_year)
SELECT a.ss_item_sk, a.ss_store_sk,
       a.cnt AS cnt1, CAST(a.s1 AS DECIMAL(17,2)) AS s11, CAST(a.s2 AS DECIMAL(17,2)) AS s21,
       CAST(a.s3 AS DECIMAL(19,2)) AS s31,
       b.cnt AS cnt2, CAST(b.s1 AS DECIMAL(17,2)) AS s12, CAST(b.s2 AS DECIMAL(17,2)) AS s22,
       CAST(b.s3 AS DECIMAL(19,2)) AS s32
FROM cs a JOIN cs b ON a.ss_item_sk = b.ss_item_sk AND a.ss_store_sk = b.ss_store_sk
WHERE a.d_year = 2019 AND b.d_year = 2020 AND b.cnt <= a.cnt
ORDER BY a.ss_item_sk, a.ss_store_sk, b.cnt
"""


# --------------------------------------------------------------------------
# scan, integrity checks, partitioned write, timings
# --------------------------------------------------------------------------

def star_schema_scan(spark: SparkSession, base: str) -> DataFrame:
    """Register every star-schema data set under its name and count its rows.

    The counts run as one job: a union of five single-row aggregates that read
    no columns."""
    frames = register_tables(spark, base, STAR_TABLES)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in frames.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL of the star-schema row counts.
STAR_SCHEMA_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STAR_TABLES)


def _key_checks(fact: DataFrame, table: str, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Null and orphan counts of several foreign keys of one fact table.

    The fact is scanned once and reduced to one count per key before it meets
    the dimensions, so a key that many lines share costs no more than others."""
    def entry(column: str, key: F.Column, n: int) -> F.Column:
        return F.struct(F.lit(column).alias("column_name"), key.cast("long").alias("key"),
                        F.lit(n).cast("long").alias("n"))

    lines = fact.select(F.inline(F.array(*[entry(c, F.col(c), 1) for c, _, _ in checks])))
    blank = fact.sparkSession.range(1).select(
        F.inline(F.array(*[entry(c, F.lit(None), 0) for c, _, _ in checks])))
    counts = lines.union(blank).groupBy("column_name", "key").agg(F.sum("n").alias("n"))
    known = reduce(DataFrame.union, [
        dim.select(F.lit(c).alias("column_name"), F.col(key).cast("long").alias("key"))
        for c, dim, key in checks]).distinct().withColumn("known", F.lit(True))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    return (counts.join(known, ["column_name", "key"], "left").groupBy("column_name")
            .agg(F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
                 F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "null_rows", "orphan_rows"))


def star_schema_validate(spark: SparkSession, base: str) -> DataFrame:
    """Null keys, keys without a dimension row, and fact lines loaded twice.

    Lines loaded twice are identical rows, and identical rows are exactly the
    rows sharing (ss_item_sk, ss_ticket_number); the repeat count therefore
    needs only those two columns shuffled, not all thirteen."""
    ss = read_table(spark, base, "store_sales")
    inv = read_table(spark, base, "inventory")
    item = read_table(spark, base, "item_dim")
    store = read_table(spark, base, "store_dim")
    date = read_table(spark, base, "date_dim")
    sales_checks = _key_checks(ss, "store_sales", [
        ("ss_sold_date_sk", date, "d_date_sk"),
        ("ss_item_sk", item, "i_item_sk"),
        ("ss_store_sk", store, "s_store_sk")])
    inv_checks = _key_checks(inv, "inventory", [
        ("inv_date_sk", date, "d_date_sk"),
        ("inv_item_sk", item, "i_item_sk")])
    repeats = (ss.groupBy("ss_item_sk", "ss_ticket_number").count()
               .agg(F.sum(F.col("count") - 1).alias("null_rows"))
               .select(F.lit("store_sales").alias("table_name"),
                       F.lit(None).cast("string").alias("column_name"),
                       F.coalesce(F.col("null_rows"), F.lit(0)).cast("long").alias("null_rows"),
                       F.lit(0).cast("long").alias("orphan_rows")))
    return sales_checks.unionByName(inv_checks).unionByName(repeats)


# Reference SQL of the star-schema integrity checks.
STAR_SCHEMA_VALIDATE_SQL = """
SELECT 'store_sales' AS table_name, 'ss_sold_date_sk' AS column_name,
       count(*) FILTER (WHERE ss_sold_date_sk IS NULL) AS null_rows,
       count(*) FILTER (WHERE ss_sold_date_sk IS NOT NULL
                        AND ss_sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim)) AS orphan_rows
FROM store_sales
UNION ALL
SELECT 'store_sales', 'ss_item_sk',
       count(*) FILTER (WHERE ss_item_sk IS NULL),
       count(*) FILTER (WHERE ss_item_sk IS NOT NULL
                        AND ss_item_sk NOT IN (SELECT i_item_sk FROM item_dim))
FROM store_sales
UNION ALL
SELECT 'store_sales', 'ss_store_sk',
       count(*) FILTER (WHERE ss_store_sk IS NULL),
       count(*) FILTER (WHERE ss_store_sk IS NOT NULL
                        AND ss_store_sk NOT IN (SELECT s_store_sk FROM store_dim))
FROM store_sales
UNION ALL
SELECT 'inventory', 'inv_date_sk',
       count(*) FILTER (WHERE inv_date_sk IS NULL),
       count(*) FILTER (WHERE inv_date_sk IS NOT NULL
                        AND inv_date_sk NOT IN (SELECT d_date_sk FROM date_dim))
FROM inventory
UNION ALL
SELECT 'inventory', 'inv_item_sk',
       count(*) FILTER (WHERE inv_item_sk IS NULL),
       count(*) FILTER (WHERE inv_item_sk IS NOT NULL
                        AND inv_item_sk NOT IN (SELECT i_item_sk FROM item_dim))
FROM inventory
UNION ALL
SELECT 'store_sales', NULL,
       (SELECT count(*) FROM store_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_sales)),
       0
"""


STORE_SALES_SCHEMA = T.StructType([
    T.StructField("ss_sold_date_sk", T.IntegerType()),
    T.StructField("ss_item_sk", T.LongType()),
    T.StructField("ss_customer_sk", T.LongType()),
    T.StructField("ss_store_sk", T.IntegerType()),
    T.StructField("ss_ticket_number", T.LongType()),
    T.StructField("ss_quantity", T.IntegerType()),
    T.StructField("ss_wholesale_cost", T.DecimalType(7, 2)),
    T.StructField("ss_list_price", T.DecimalType(7, 2)),
    T.StructField("ss_sales_price", T.DecimalType(7, 2)),
    T.StructField("ss_ext_sales_price", T.DecimalType(9, 2)),
    T.StructField("ss_coupon_amt", T.DecimalType(9, 2)),
    T.StructField("ss_net_paid", T.DecimalType(9, 2)),
    T.StructField("ss_net_profit", T.DecimalType(9, 2)),
])


def write_partitioned_by_date(store_sales: DataFrame, path: str,
                              max_rows_per_file: int = 30_000_000) -> None:
    """Write the fact table as Parquet folders by ``ss_sold_date_sk`` (null
    dates in their own folder), at most ``max_rows_per_file`` rows per file,
    replacing the earlier data set.

    The rebalance hint groups rows of one date into few tasks so each writes
    few files, while AQE still splits a busy date over several tasks instead
    of sending it all to one."""
    (store_sales.hint("rebalance", "ss_sold_date_sk")
     .write.mode("overwrite")
     .partitionBy("ss_sold_date_sk")
     .option("maxRecordsPerFile", max_rows_per_file)
     .parquet(path))


def read_partitioned_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read the date-partitioned data set back with the declared column types
    and order (partition discovery alone would infer the date key's type)."""
    df = spark.read.schema(STORE_SALES_SCHEMA).parquet(path)
    return df.select(*[f.name for f in STORE_SALES_SCHEMA.fields])


def store_sales_partitioned_write(spark: SparkSession, base: str,
                                  max_rows_per_file: int = 30_000_000,
                                  out_path: str | None = None) -> DataFrame:
    """Write the fact table partitioned by sale date with a row cap per file (replacing
    the earlier data set) and return the written rows as read back."""
    path = out_path or job_dir(spark, "store_sales_by_date", base)
    write_partitioned_by_date(read_table(spark, base, "store_sales"), path, max_rows_per_file)
    return read_partitioned_by_date(spark, path)


# Reference SQL of the partitioned write: the data set holds exactly the fact rows.
STORE_SALES_ROWS_SQL = "SELECT * FROM store_sales"


def benchmark_query_timings(spark: SparkSession, base: str, iterations: int = 3,
                            out_path: str | None = None) -> DataFrame:
    """Run the three benchmark query shapes ``iterations`` times each, record
    wall-clock seconds per run, and write the timings to a result folder.

    Each run executes the full plan into Spark's no-op sink, so the time covers
    scanning, joining and aggregating but not moving rows to the driver."""
    shapes = {
        "q64": q64_cross_year_item_store,
        "q70": q70_state_county_rollup,
        "q82": q82_price_band_items,
    }
    records = []
    for iteration in range(1, iterations + 1):
        for name, build in shapes.items():
            start = time.perf_counter()
            build(spark, base).write.format("noop").mode("overwrite").save()
            records.append((name, iteration, time.perf_counter() - start))
    schema = "query string, iteration int, seconds double"
    timings = spark.createDataFrame(records, schema)
    path = out_path or job_dir(spark, "benchmark_query_timings", base)
    timings.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


# --------------------------------------------------------------------------
# query 67 shape
# --------------------------------------------------------------------------

Q67_LEVELS = ("i_category", "i_class", "i_brand", "i_product_name", "d_year", "d_qoy", "d_moy",
              "s_store_id")
Q67_GROUPS = 100


def category_top_groups(store_sales: DataFrame, date_dim: DataFrame, store_dim: DataFrame,
                        item_dim: DataFrame) -> DataFrame:
    """Sales of the fiscal year rolled up over item, date and store columns: the
    hundred largest groups of each category, more on ties.

    Lines are summed by item, store and month before the items are joined, so
    a hot item is a few rows there."""
    months = (date_dim.where(F.col("d_month_seq").between(*Q70_MONTH_SEQ))
              .select("d_date_sk", "d_year", "d_qoy", "d_moy"))
    sales = F.col("ss_sales_price") * F.coalesce("ss_quantity", F.lit(0))
    sums = (store_sales.select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", sales.alias("sales"))
            .join(months, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
            .groupBy("ss_item_sk", "ss_store_sk", "d_year", "d_qoy", "d_moy")
            .agg(F.sum("sales").alias("sales")))
    named = (sums.join(store_dim.select("s_store_sk", "s_store_id"),
                       F.col("ss_store_sk") == F.col("s_store_sk"))
             .join(item_dim.select("i_item_sk", *Q67_LEVELS[:4]),
                   F.col("ss_item_sk") == F.col("i_item_sk")))
    level = reduce(Column.__add__, [F.grouping(c).cast("int") for c in Q67_LEVELS])
    rolled = named.rollup(*Q67_LEVELS).agg(
        level.alias("level"), F.sum("sales").cast("decimal(28,2)").alias("sumsales"))
    largest = Window.partitionBy("i_category").orderBy(F.desc("sumsales"))
    return rolled.withColumn("rk", F.rank().over(largest)).where(F.col("rk") <= Q67_GROUPS)


def q67_category_top_groups(spark: SparkSession, base: str) -> DataFrame:
    """2019 store sales rolled up over eight item, date and store columns: each category's
    hundred largest groups."""
    return category_top_groups(*[read_table(spark, base, name) for name in
                                 ("store_sales", "date_dim", "store_dim", "item_dim")])


# Reference SQL of the query-67 shape.
CATEGORY_TOP_GROUPS_SQL = f"""
WITH rolled AS (
  SELECT {", ".join(Q67_LEVELS)}, {" + ".join(f"grouping({c})" for c in Q67_LEVELS)} AS level,
         sum(ss_sales_price * coalesce(ss_quantity, 0)) AS sumsales
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk
  JOIN store_dim ON ss_store_sk = s_store_sk JOIN item_dim ON ss_item_sk = i_item_sk
  WHERE d_month_seq BETWEEN 1428 AND 1439
  GROUP BY ROLLUP ({", ".join(Q67_LEVELS)}))
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY i_category ORDER BY sumsales DESC) AS rk
               FROM rolled)
WHERE rk <= 100"""


# --------------------------------------------------------------------------
# query 98 shape
# --------------------------------------------------------------------------

Q98_CATEGORIES = ("Sports", "Books", "Home")
Q98_DATE_WINDOW = ("2019-02-22", "2019-03-24")


def class_revenue_share(store_sales: DataFrame, item_dim: DataFrame,
                        date_dim: DataFrame) -> DataFrame:
    """Revenue of each item of the categories in the window, and its share of
    the revenue of its class. Lines are summed by item before the join."""
    days = (date_dim.where(F.col("d_date").between(*[F.lit(d).cast("date") for d in Q98_DATE_WINDOW]))
            .select("d_date_sk"))
    revenue = (store_sales.select("ss_sold_date_sk", "ss_item_sk", "ss_ext_sales_price")
               .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
               .groupBy("ss_item_sk").agg(F.sum("ss_ext_sales_price").alias("revenue")))
    items = (revenue.join(item_dim.where(F.col("i_category").isin(*Q98_CATEGORIES)),
                          F.col("ss_item_sk") == F.col("i_item_sk"))
             .groupBy("i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price")
             .agg(F.sum("revenue").cast("decimal(19,2)").alias("itemrevenue")))
    of_class = F.sum("itemrevenue").over(Window.partitionBy("i_class")).cast("double")
    share = F.try_divide(F.col("itemrevenue").cast("double") * 100, of_class)
    return (items.withColumn("revenueratio", share)
            .orderBy("i_category", "i_class", "i_item_id", "i_item_desc", "revenueratio"))


def q98_class_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of each item in three categories over 30 days of 2019, and its share of the
    item class's revenue."""
    return class_revenue_share(*[read_table(spark, base, name) for name in
                                 ("store_sales", "item_dim", "date_dim")])


# Reference SQL of the query-98 shape.
CLASS_REVENUE_SHARE_SQL = """
WITH items AS (
  SELECT i_item_id, i_item_desc, i_category, i_class, i_current_price,
         sum(ss_ext_sales_price) AS itemrevenue
  FROM store_sales JOIN item_dim ON ss_item_sk = i_item_sk
  JOIN date_dim ON ss_sold_date_sk = d_date_sk
  WHERE i_category IN ('Sports', 'Books', 'Home')
    AND d_date BETWEEN DATE '2019-02-22' AND DATE '2019-03-24'
  GROUP BY ALL)
SELECT *, 100 * CAST(itemrevenue AS DOUBLE)
          / nullif(CAST(sum(itemrevenue) OVER (PARTITION BY i_class) AS DOUBLE), 0) AS revenueratio
FROM items ORDER BY i_category, i_class, i_item_id, i_item_desc, revenueratio"""


# Query 47: the year, and its dates with a month on either side.
Q47_YEAR = 2019
Q47_DATE_WINDOW = ("2018-12-01", "2020-01-31")


def monthly_sales_swings(store_sales: DataFrame, item_dim: DataFrame, store_dim: DataFrame,
                         date_dim: DataFrame) -> DataFrame:
    """Months of the year in which the sales of a brand in a store stray more than a tenth
    from their monthly average, with the months before and after.

    Lines are summed by item, store and month before the dimensions join; windows run
    over months. Averages are compared as sums of whole cents, so exactly."""
    months = (date_dim.where(F.col("d_date").between(*[F.lit(d).cast("date") for d in Q47_DATE_WINDOW]))
              .select("d_date_sk", "d_year", "d_moy"))
    sums = (store_sales.select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_sales_price")
            .join(months, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
            .groupBy("ss_item_sk", "ss_store_sk", "d_year", "d_moy").agg(F.sum("ss_sales_price").alias("price")))
    series = ["i_category", "i_brand", "s_store_name"]
    monthly = (sums.join(item_dim.select("i_item_sk", "i_category", "i_brand"), F.col("ss_item_sk") == F.col("i_item_sk"))
               .join(store_dim.select("s_store_sk", "s_store_name"), F.col("ss_store_sk") == F.col("s_store_sk"))
               .where("i_category is not null")
               .groupBy(*series, "d_year", "d_moy").agg(F.sum("price").cast("decimal(17,2)").alias("sum_sales")))
    by_month, whole = Window.partitionBy(*series).orderBy("d_year", "d_moy"), Window.partitionBy(*series)
    of_year = F.when(F.col("d_year") == Q47_YEAR, F.col("sum_sales"))
    strays = F.abs(F.col("sum_sales") * F.col("n") - F.col("total")) * 10 > F.col("total")
    return (monthly.withColumns({"psum": F.lag("sum_sales").over(by_month), "nsum": F.lead("sum_sales").over(by_month),
                                 "total": F.sum(of_year).over(whole), "n": F.count(of_year).over(whole)})
            .where((F.col("d_year") == Q47_YEAR) & F.col("psum").isNotNull() & F.col("nsum").isNotNull()
                   & (F.col("total") > 0) & strays)
            .select(*series, "d_year", "d_moy", (F.col("total").cast("double") / F.col("n")).alias("avg_monthly_sales"),
                    "sum_sales", "psum", "nsum"))


def q47_monthly_sales_swings(spark: SparkSession, base: str) -> DataFrame:
    """Months of 2019 in which a brand's sales in a store stray over 10% from its monthly
    average, with neighbouring months."""
    return monthly_sales_swings(*[read_table(spark, base, name)
                                  for name in ("store_sales", "item_dim", "store_dim", "date_dim")])


# Reference SQL: months that stray from the average.
MONTHLY_SALES_SWINGS_SQL = """
WITH m AS (
  SELECT i_category, i_brand, s_store_name, d_year, d_moy, sum(ss_sales_price) AS sum_sales
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN store_dim ON ss_store_sk = s_store_sk
  JOIN item_dim ON ss_item_sk = i_item_sk
  WHERE d_date BETWEEN DATE '2018-12-01' AND DATE '2020-01-31' AND i_category IS NOT NULL GROUP BY ALL),
w AS (
  SELECT *, lag(sum_sales) OVER s AS psum, lead(sum_sales) OVER s AS nsum,
         sum(sum_sales) FILTER (d_year = 2019) OVER p AS total, count(*) FILTER (d_year = 2019) OVER p AS n
  FROM m WINDOW s AS (PARTITION BY i_category, i_brand, s_store_name ORDER BY d_year, d_moy),
                p AS (PARTITION BY i_category, i_brand, s_store_name))
SELECT i_category, i_brand, s_store_name, d_year, d_moy, total / n AS avg_monthly_sales, sum_sales, psum, nsum
FROM w WHERE d_year = 2019 AND psum IS NOT NULL AND nsum IS NOT NULL AND total > 0
  AND abs(sum_sales * n - total) * 10 > total"""
