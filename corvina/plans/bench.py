"""Benchmark runs: the raw record of every benchmark query execution on a
cluster configuration, and the reports built from it (the results sheet the
advisor reads, run statistics, runtime quantiles, failure classes, grid
coverage).

Records may be delivered twice (identical rows, same run_id), so every report
starts from one row per run_id. All reports are group-bys with partial
aggregation on the map side; the grouping keys (configuration, query, size)
are few, so the shuffles carry pre-aggregated rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.functions.columns import (
    COST_KIND, RUNTIME_KIND, config_price, in_grid, is_completed, is_failed, utc_day)
from corvina.plans.advisor import (
    answer_budgets, config_grid, distinct_requests, long_form, lookup_intervals, priced, read_sheet, with_load)
from corvina.session import checkpoint_root, job_dir
from corvina.sources.results_sheet import (
    COST_COLUMNS, TIME_COLUMNS, parse_sheet, read_sheet_file, write_sheet_file)
from corvina.sources.tables import read_table

QUERIES = ("q64-v2.4", "q70-v2.4", "q82-v2.4")
GROUP = ("inst", "core", "ram", "query", "scale_gb")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id. Re-delivered records are identical rows, so
    removing identical rows is enough, and stays a hash aggregation with
    copies dropped map-side."""
    return runs.distinct()


def measured_runs(runs: DataFrame) -> DataFrame:
    """What the reports need of each run, once per run_id. Without the long
    error texts, which they would otherwise read and shuffle."""
    return distinct_runs(runs.select("run_id", *GROUP, "status", "duration_s"))


def bench_runs_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per benchmark run (re-delivered records removed)."""
    return distinct_runs(read_table(spark, base, "bench_runs"))


def completed_with_duration() -> F.Column:
    return is_completed(F.col("status")) & F.col("duration_s").isNotNull()


def sheet_from_runs(runs: DataFrame) -> DataFrame:
    """The wide results sheet from raw runs: mean runtime per configuration
    and query over completed size-10 runs in the form's grid, their average
    (null if a query has no run), and the number of runs used."""
    used = measured_runs(runs).where(
        completed_with_duration() & (F.col("scale_gb") == 10)
        & in_grid(F.col("inst"), F.col("core"), F.col("ram")))
    means = [F.avg(F.when(F.col("query") == F.lit(q), F.col("duration_s"))).alias(f"time_{q[:3]}")
             for q in QUERIES]
    sheet = used.groupBy("inst", "core", "ram").agg(*means, F.count(F.lit(1)).alias("runs"))
    avg = (F.col("time_q64") + F.col("time_q70") + F.col("time_q82")) / 3
    return sheet.select("inst", "core", "ram", "time_q64", "time_q70", "time_q82",
                        avg.alias("time_avg"), "runs")


def bench_results_from_runs(spark: SparkSession, base: str,
                            out_path: str | None = None) -> DataFrame:
    """Build the sheet and write it as a table, replaced on rerun."""
    sheet = sheet_from_runs(read_table(spark, base, "bench_runs"))
    path = out_path or job_dir(spark, "bench_results_from_runs", base)
    sheet.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bench_sheet_publish(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Turn the benchmark runs into the semicolon file that the advisor loads, with the
    cost of every time, and return the file as read back."""
    sheet = sheet_from_runs(read_table(spark, base, "bench_runs"))
    price = config_price(F.col("inst"), F.col("core"), F.col("ram"))
    costs = {cost: F.col(time) * price for time, cost in zip(TIME_COLUMNS, COST_COLUMNS)}
    path = out_path or job_dir(spark, "bench_sheet_file", base)
    write_sheet_file(sheet.withColumns(costs), path)
    return read_sheet_file(spark, path)


def sheet_change_impact(requests: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Each budget request with the configuration that either results sheet answers.

    ``old`` and ``new``: sheets with a time per benchmark query; missing times answer nothing."""
    config = ("inst", "core", "ram")
    answers = with_load(requests).where(F.col("input_kind").isin(RUNTIME_KIND, COST_KIND)).drop(*config)
    for name, sheet in (("old", old), ("new", new)):
        answers = answer_budgets(answers, lookup_intervals(priced(long_form(sheet)))).withColumnsRenamed(
            {c: f"{name}_{c}" for c in config})
    same = F.lit(True)
    for c in config:
        same &= F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return answers.select("request_id", "load", "dataset_size", "input_kind", "constraint_value",
                          *[f"{name}_{c}" for name in ("old", "new") for c in config], (~same).alias("changed"))


def advisor_sheet_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Which advisor requests would get another configuration if the hand-typed sheet were
    replaced by one built from the benchmark runs."""
    requests = distinct_requests(read_table(spark, base, "advisor_requests"), "load_type",
                                 "dataset_size", "input_kind", "constraint_value")
    checkpoint_root(spark)
    measured = sheet_from_runs(read_table(spark, base, "bench_runs")).checkpoint()
    return sheet_change_impact(requests, read_sheet(spark, base), measured)


def run_stats(runs: DataFrame) -> DataFrame:
    ok = is_completed(F.col("status"))
    dur = F.when(ok, F.col("duration_s"))
    return measured_runs(runs).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(ok.cast("long")).alias("completed"),
        F.sum(is_failed(F.col("status")).cast("long")).alias("failed"),
        F.avg(dur).alias("mean_s"), F.min(dur).alias("min_s"), F.max(dur).alias("max_s"))


def bench_run_stats(spark: SparkSession, base: str) -> DataFrame:
    """Runs, completed and failed runs and runtime spread per configuration, query and size."""
    return run_stats(read_table(spark, base, "bench_runs"))


def duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per configuration, query and
    size. ``percentile_approx`` keeps a mergeable sketch per group, so the
    shuffle carries sketches, not durations; relative rank error is
    1/accuracy."""
    done = measured_runs(runs).where(completed_with_duration())
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (done.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*GROUP, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def bench_duration_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile runtime of completed runs per configuration,
    query and size."""
    return duration_quantiles(read_table(spark, base, "bench_runs"))


def error_class(message: F.Column) -> F.Column:
    """Text before the first ':' (trimmed), the whole trimmed text without a
    ':', 'unknown' when null or empty."""
    head = F.trim(F.substring_index(message, ":", 1))
    return F.when(message.isNull() | (head == F.lit("")), F.lit("unknown")).otherwise(head)


def failure_counts(runs: DataFrame) -> DataFrame:
    failed = distinct_runs(runs).where(is_failed(F.col("status")))
    return (failed.withColumn("error_class", error_class(F.col("error_message")))
            .groupBy("query", "error_class")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("inst", "core", "ram").alias("configs")))


def bench_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Failed runs per query and error class, with the number of configurations affected."""
    return failure_counts(read_table(spark, base, "bench_runs"))


def grid_coverage(spark: SparkSession, runs: DataFrame, raw_sheet: DataFrame) -> DataFrame:
    """Every form configuration and query: completed size-10 runs and
    whether the sheet has a line. The grid is generated, then left-joined
    with two small aggregates."""
    queries = F.explode(F.array(*[F.lit(q) for q in QUERIES])).alias("query")
    grid = config_grid(spark).select("*", queries)
    done = (measured_runs(runs).where(completed_with_duration() & (F.col("scale_gb") == 10))
            .groupBy("inst", "core", "ram", "query").agg(F.count(F.lit(1)).alias("completed_runs")))
    lines = raw_sheet.select("inst", "core", "ram").distinct().withColumn("in_sheet", F.lit(True))
    return (grid.join(done, ["inst", "core", "ram", "query"], "left")
            .join(lines, ["inst", "core", "ram"], "left")
            .select("inst", "core", "ram", "query",
                    F.coalesce(F.col("completed_runs"), F.lit(0)).cast("long")
                    .alias("completed_runs"),
                    F.coalesce(F.col("in_sheet"), F.lit(False)).alias("in_sheet")))


def config_grid_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For every form configuration and query: completed size-10 runs and whether the sheet
    has a line (shows gaps in the benchmark campaign)."""
    return grid_coverage(spark, read_table(spark, base, "bench_runs"),
                         read_table(spark, base, "bench_results"))


# --------------------------------------------------------------------------
# reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_RUNS = "runs AS (SELECT DISTINCT * FROM bench_runs)"
_DONE = "lower(trim(status)) = 'completed'"

# Reference SQL: one row per run.
BENCH_RUNS_DEDUP_SQL = f"WITH {_RUNS} SELECT * FROM runs"

# Reference SQL: results sheet built from runs.
BENCH_RESULTS_FROM_RUNS_SQL = f"""WITH {_RUNS},
used AS (SELECT * FROM runs WHERE {_DONE} AND duration_s IS NOT NULL AND scale_gb = 10
         AND inst BETWEEN 1 AND 4 AND core BETWEEN 1 AND 3 AND ram BETWEEN 1 AND 3),
s AS (SELECT inst, core, ram,
             avg(CASE WHEN query = 'q64-v2.4' THEN duration_s END) AS time_q64,
             avg(CASE WHEN query = 'q70-v2.4' THEN duration_s END) AS time_q70,
             avg(CASE WHEN query = 'q82-v2.4' THEN duration_s END) AS time_q82,
             count(*) AS runs
      FROM used GROUP BY inst, core, ram)
SELECT inst, core, ram, time_q64, time_q70, time_q82,
       (time_q64 + time_q70 + time_q82) / 3 AS time_avg, runs FROM s"""

# Reference SQL: the published results sheet.
BENCH_SHEET_PUBLISH_SQL = f"""WITH s AS ({BENCH_RESULTS_FROM_RUNS_SQL}),
p AS (SELECT *, inst * core * CAST('1.461777E-5' AS DOUBLE)
                + ram * CAST('0.160513888888E-5' AS DOUBLE) AS price FROM s)
SELECT inst, core, ram, time_q64, time_q70, time_q82, time_avg, time_q64 * price AS cost_q64,
       time_q70 * price AS cost_q70, time_q82 * price AS cost_q82, time_avg * price AS cost_avg
FROM p"""

# Reference SQL: run statistics.
BENCH_RUN_STATS_SQL = f"""WITH {_RUNS}
SELECT inst, core, ram, query, scale_gb, count(*) AS runs,
       sum(CASE WHEN {_DONE} THEN 1 ELSE 0 END) AS completed,
       sum(CASE WHEN upper(status) = 'FAILED' THEN 1 ELSE 0 END) AS failed,
       avg(CASE WHEN {_DONE} THEN duration_s END) AS mean_s,
       min(CASE WHEN {_DONE} THEN duration_s END) AS min_s,
       max(CASE WHEN {_DONE} THEN duration_s END) AS max_s
FROM runs GROUP BY inst, core, ram, query, scale_gb"""

# Reference SQL: failures by error class.
BENCH_FAILURE_COUNTS_SQL = f"""WITH {_RUNS},
f AS (SELECT *, CASE WHEN error_message IS NULL OR trim(split_part(error_message, ':', 1)) = ''
                     THEN 'unknown' ELSE trim(split_part(error_message, ':', 1)) END AS error_class
      FROM runs WHERE upper(status) = 'FAILED')
SELECT query, error_class, count(*) AS failures,
       count(DISTINCT (inst, core, ram)) AS configs
FROM f GROUP BY query, error_class"""

# Reference SQL: grid coverage.
CONFIG_GRID_COVERAGE_SQL = f"""WITH {_RUNS},
g AS (SELECT * FROM range(1, 5) a(inst), range(1, 4) b(core), range(1, 4) c(ram),
      (SELECT unnest(['q64-v2.4', 'q70-v2.4', 'q82-v2.4']) AS query) q),
d AS (SELECT inst, core, ram, query, count(*) AS n FROM runs
      WHERE {_DONE} AND duration_s IS NOT NULL AND scale_gb = 10 GROUP BY ALL)
SELECT CAST(g.inst AS INTEGER) AS inst, CAST(g.core AS INTEGER) AS core,
       CAST(g.ram AS INTEGER) AS ram, g.query,
       coalesce(d.n, 0) AS completed_runs,
       EXISTS (SELECT 1 FROM bench_results b WHERE b.inst = g.inst AND b.core = g.core
               AND b.ram = g.ram) AS in_sheet
FROM g LEFT JOIN d ON d.inst = g.inst AND d.core = g.core AND d.ram = g.ram
                  AND d.query = g.query"""


def sheet_drift(raw_sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """Hand-typed sheet time against the mean of completed size-10 runs, per
    sheet configuration and query (repeated sheet lines merged)."""
    sheet = (long_form(parse_sheet(raw_sheet, strict=False)).where(F.col("load") != F.lit("Avg"))
             .select("inst", "core", "ram", F.col("load").alias("query"),
                     F.col("time").alias("sheet_time")).distinct())
    measured = (measured_runs(runs).where(completed_with_duration() & (F.col("scale_gb") == 10))
                .groupBy("inst", "core", "ram", "query")
                .agg(F.avg("duration_s").alias("runs_time"), F.count(F.lit(1)).alias("runs")))
    out = sheet.join(measured, ["inst", "core", "ram", "query"], "left")
    return out.select("inst", "core", "ram", "query", "sheet_time", "runs_time",
                      F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
                      (F.col("sheet_time") - F.col("runs_time")).alias("difference"))


def bench_sheet_drift(spark: SparkSession, base: str) -> DataFrame:
    """Hand-typed sheet runtimes against the mean of completed size-10 runs, per
    configuration and query, to catch typing errors."""
    return sheet_drift(read_table(spark, base, "bench_results"),
                       read_table(spark, base, "bench_runs"))


# Reference SQL: sheet against runs.
BENCH_SHEET_DRIFT_SQL = f"""WITH {_RUNS},
s AS (SELECT DISTINCT inst, core, ram, q.query,
             CASE q.query WHEN 'q64-v2.4' THEN time_q64 WHEN 'q70-v2.4' THEN time_q70
                          ELSE time_q82 END AS t
      FROM bench_results, (SELECT unnest(['q64-v2.4', 'q70-v2.4', 'q82-v2.4']) AS query) q),
st AS (SELECT inst, core, ram, query,
              CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+(,[0-9]+)?$')
                   THEN CAST(replace(trim(t), ',', '.') AS DOUBLE) END AS sheet_time
       FROM s),
m AS (SELECT inst, core, ram, query, avg(duration_s) AS runs_time, count(*) AS runs FROM runs
      WHERE {_DONE} AND duration_s IS NOT NULL AND scale_gb = 10 GROUP BY ALL)
SELECT DISTINCT st.inst, st.core, st.ram, st.query, st.sheet_time, m.runs_time,
       coalesce(m.runs, 0) AS runs, st.sheet_time - m.runs_time AS difference
FROM st LEFT JOIN m USING (inst, core, ram, query)"""


def arrival_delay(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of recording: records, and quantiles and maximum of the
    seconds between the start of a run and its record."""
    delay = (F.unix_micros("recorded_at") - F.unix_micros("started_at")) / 1_000_000
    once = distinct_runs(runs.select("run_id", "started_at", "recorded_at"))
    return (once.select(utc_day(F.col("recorded_at")).alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count("*").alias("records"),
                 F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
                 F.max("delay").alias("max_s"))
            .select("day", "records", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s"), "max_s"))


def bench_runs_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    """How late benchmark records arrive, per day of recording."""
    return arrival_delay(read_table(spark, base, "bench_runs"))


def scaling_check(runs: DataFrame) -> DataFrame:
    """Mean runtime at every size against the one that linear growth from size
    10 promises, per configuration and query that was run at both."""
    config = ("inst", "core", "ram", "query")
    means = (measured_runs(runs).where(completed_with_duration()).groupBy(*GROUP)
             .agg(F.count("*").alias("runs"), F.avg("duration_s").alias("mean_s")))
    at_base = F.max(F.when(F.col("scale_gb") == 10, F.struct("runs", "mean_s")))
    promised = F.col("mean_base_s") * F.col("scale_gb") / 10
    return (means.withColumn("base", at_base.over(Window.partitionBy(*config)))
            .where("scale_gb <> 10 and base is not null")
            .select(*GROUP, F.col("base.runs").alias("runs_base"),
                    F.col("base.mean_s").alias("mean_base_s"), "runs", "mean_s")
            .withColumn("growth", F.when(promised != 0, F.col("mean_s") / promised)))


def bench_scaling_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether runtime grows linearly with data set size, as the advisor assumes: growth 1
    is linear, above 1 slower than promised."""
    return scaling_check(read_table(spark, base, "bench_runs"))


# Reference SQL: growth of runtime with size.
BENCH_SCALING_CHECK_SQL = f"""WITH {_RUNS},
m AS (SELECT inst, core, ram, query, scale_gb, count(*) AS runs, avg(duration_s) AS mean_s
      FROM runs WHERE {_DONE} AND duration_s IS NOT NULL GROUP BY ALL)
SELECT m.inst, m.core, m.ram, m.query, m.scale_gb, b.runs AS runs_base, b.mean_s AS mean_base_s,
       m.runs, m.mean_s, m.mean_s / nullif(b.mean_s * m.scale_gb / 10, 0) AS growth
FROM m JOIN m b ON b.inst = m.inst AND b.core = m.core AND b.ram = m.ram AND b.query = m.query
WHERE b.scale_gb = 10 AND m.scale_gb <> 10"""
