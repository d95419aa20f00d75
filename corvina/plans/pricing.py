"""Prices that change: which price list holds on a day, what benchmark runs and
planned clusters cost by it, and which list the results sheet was priced with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.functions.columns import load_for_label, scale_to_size, utc_day
from corvina.operators.regression_boxes import in_box, regression_boxes
from corvina.plans.advisor import TIME_COLUMN_OF_LOAD, long_form, read_sheet
from corvina.plans.bench import distinct_runs
from corvina.session import job_dir
from corvina.sources.tables import read_table

CONFIG = ("inst", "core", "ram")


def list_price(prices: Column, inst: Column, core: Column, ram: Column) -> Column:
    """Price per second of a configuration by a price list, whose columns ``prices`` holds."""
    memory = F.when(prices["ram_per_worker"], ram * inst).otherwise(ram)
    return inst * core * prices["vcpu_second"] + memory * prices["gb_second"]


def with_prices(rows: DataFrame, day: str, lists: DataFrame) -> DataFrame:
    """``rows`` with the price list in force on ``day`` as the column ``prices``, null if
    none is. Of several lists for a day the one published last counts, then the one
    with the highest ``list_id``.

    Lists are looked up once per day that occurs, so rows only join by day."""
    days = rows.select(F.col(day).alias("priced_day")).where("priced_day is not null").distinct()
    covers = (F.col("valid_from") <= F.col("priced_day")) & (
        F.col("valid_to").isNull() | (F.col("priced_day") <= F.col("valid_to")))
    found = (days.join(lists, covers).groupBy("priced_day")
             .agg(F.max_by(F.struct(*lists.columns), F.struct("published_at", "list_id")).alias("prices")))
    return rows.join(found, F.col(day) == F.col("priced_day"), "left").drop("priced_day")


def run_costs(runs: DataFrame, lists: DataFrame) -> DataFrame:
    """Every run once, with the price list in force when it started and its cost."""
    runs = distinct_runs(runs.select("run_id", *CONFIG, "started_at", "duration_s"))
    priced = with_prices(runs.withColumn("started_on", utc_day(F.col("started_at"))), "started_on", lists)
    price = list_price(F.col("prices"), *map(F.col, CONFIG))
    return priced.select("run_id", "started_on", F.col("prices.list_id").alias("list_id"),
                         (F.col("duration_s") * price).alias("cost"))


def bench_run_costs(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Price every benchmark run by the list in force when it started. The priced runs are
    written as a table; ``unpriced_days`` reports those without a list."""
    path = out_path or job_dir(spark, "bench_run_costs", base)
    costs = run_costs(read_table(spark, base, "bench_runs"), read_table(spark, base, "price_list"))
    costs.write.mode("overwrite").parquet(f"{path}/costs")
    costs = spark.read.parquet(f"{path}/costs")
    unpriced_days(costs).write.mode("overwrite").parquet(f"{path}/unpriced_days")
    return costs


def unpriced_days(costs: DataFrame) -> DataFrame:
    """Days on which runs started that no price list covers, with their number."""
    return (costs.where("list_id is null").groupBy("started_on")
            .agg(F.count("*").alias("runs")))


def plan_quotes(plans: DataFrame, long: DataFrame, lists: DataFrame, boxes_path: str) -> DataFrame:
    """Runtime and cost of every planned cluster.

    ``long``: measured times by ``load`` and configuration. A configuration that was
    measured gets its mean time, any other the estimate of the load's regression tree.
    The trees' boxes are kept at ``boxes_path``."""
    plans = plans.distinct().withColumn("load", load_for_label(F.col("load_type"))).drop("load_type")
    own = [F.col(name) for name in ("workers", "cores", "ram")]
    boxes = regression_boxes(long, "load", CONFIG, "time", boxes_path)
    boxes = boxes.select(*[F.col(name).alias(f"box_{name}") for name in boxes.columns])
    held = F.col("load") == F.col("box_load")
    for name, value in zip(CONFIG, own):
        held &= in_box(value, f"box_{name}")
    measured = F.lit(True)
    for name, value in zip(CONFIG, own):
        measured &= F.col(f"box_{name}") == value
    quoted = (plans.join(boxes, held, "left")
              .withColumn("estimated", ~F.coalesce(measured, F.lit(False)))
              .withColumn("time", scale_to_size(F.col("box_time"), F.col("dataset_size"))))
    priced = with_prices(quoted, "planned_on", lists)
    return priced.select(
        "plan_id", "load", "workers", "cores", "ram", "dataset_size", "planned_on", "estimated", "time",
        F.col("prices.list_id").alias("list_id"),
        (F.col("time") * list_price(F.col("prices"), *own)).alias("cost"))


def cluster_plan_quotes(spark: SparkSession, base: str, boxes_path: str | None = None) -> DataFrame:
    """Quote runtime and cost for every planned cluster, also for configurations that the
    results sheet lacks, saying which answers are estimates."""
    return plan_quotes(read_table(spark, base, "cluster_plans"), long_form(read_sheet(spark, base)),
                       read_table(spark, base, "price_list"),
                       boxes_path or job_dir(spark, "runtime_boxes", base))


#: Typed costs have six decimals.
COST_DIGIT = 0.000001


def cost_origin(sheet: DataFrame, lists: DataFrame) -> DataFrame:
    """The price list that each typed cost of the results sheet follows, if any.

    Of several lists that explain a cost within its last digit, the one that explains
    most costs of the sheet counts, then the one with the highest ``list_id``. Both tables
    have a few dozen rows."""
    costs = F.array(*[F.struct(F.lit(load).alias("load"), F.col(time).alias("time"),
                               F.col(time.replace("time", "cost")).alias("typed_cost"))
                      for time, load in TIME_COLUMN_OF_LOAD.items()])
    typed = sheet.select(*CONFIG, F.inline(costs)).distinct()
    prices = F.struct(*lists.columns)
    wanted = F.col("time") * list_price(prices, *map(F.col, CONFIG))
    # rounding to the digits that count keeps a difference of exactly one digit
    explains = F.round(F.abs(F.col("typed_cost") - wanted), 12) <= COST_DIGIT
    found = typed.join(lists, explains, "left").select(*typed.columns, "list_id")
    found = found.withColumn("explained", F.count("list_id").over(Window.partitionBy("list_id")))
    return found.groupBy(*typed.columns).agg(F.max_by("list_id", F.struct("explained", "list_id")).alias("list_id"))


def bench_sheet_cost_origin(spark: SparkSession, base: str) -> DataFrame:
    """Explain the typed cost columns of the results sheet by price lists; a cost without a
    list was mistyped or its list is missing."""
    return cost_origin(read_sheet(spark, base), read_table(spark, base, "price_list"))


# Reference SQL: benchmark runs priced by the list in force.
BENCH_RUN_COSTS_SQL = """
WITH runs AS (SELECT DISTINCT run_id, inst, core, ram, duration_s, CAST(started_at AS DATE) AS started_on
              FROM bench_runs),
found AS (SELECT r.*, p.* EXCLUDE (published_at, valid_from, valid_to), row_number() OVER (
            PARTITION BY run_id ORDER BY published_at DESC NULLS LAST, list_id DESC) AS n
          FROM runs r LEFT JOIN price_list p
            ON started_on >= valid_from AND (valid_to IS NULL OR started_on <= valid_to))
SELECT run_id, started_on, list_id,
       duration_s * (inst * core * vcpu_second
                     + CASE WHEN ram_per_worker THEN ram * inst ELSE ram END * gb_second) AS cost
FROM found WHERE n = 1"""

# Reference SQL: price lists behind the typed costs.
BENCH_SHEET_COST_ORIGIN_SQL = """
WITH typed AS (SELECT DISTINCT inst, core, ram, l.load,
    CAST(replace(CASE l.load WHEN 'q64-v2.4' THEN time_q64 WHEN 'q70-v2.4' THEN time_q70
                 WHEN 'q82-v2.4' THEN time_q82 ELSE time_avg END, ',', '.') AS DOUBLE) AS time,
    CAST(replace(CASE l.load WHEN 'q64-v2.4' THEN cost_q64 WHEN 'q70-v2.4' THEN cost_q70
                 WHEN 'q82-v2.4' THEN cost_q82 ELSE cost_avg END, ',', '.') AS DOUBLE) AS typed_cost
  FROM bench_results, (SELECT unnest(['q64-v2.4', 'q70-v2.4', 'q82-v2.4', 'Avg']) AS load) l),
found AS (SELECT t.*, p.list_id FROM typed t JOIN price_list p
  ON round(abs(typed_cost - time * (inst * core * vcpu_second
     + CASE WHEN ram_per_worker THEN ram * inst ELSE ram END * gb_second)), 12) <= 0.000001),
sized AS (SELECT *, count(*) OVER (PARTITION BY list_id) AS explained FROM found),
best AS (SELECT *, row_number() OVER (PARTITION BY inst, core, ram, load
                                      ORDER BY explained DESC, list_id DESC) AS n FROM sized)
SELECT t.*, b.list_id FROM typed t LEFT JOIN best b
  ON b.inst = t.inst AND b.core = t.core AND b.ram = t.ram AND b.load = t.load AND b.n = 1"""
