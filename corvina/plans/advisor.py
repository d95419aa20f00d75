"""Cluster-configuration advisor.

From the benchmark results sheet (runtime per configuration and benchmark
query, measured at data set size 10) the advisor answers three questions for
every request of its form, all requests at once, on the executors:

- which configuration meets a runtime budget (the configuration whose scaled
  runtime is nearest, as a fully grown one-feature regression tree answers),
- which configuration meets a cost budget (the same on cost),
- what runtime and cost the request's own configuration would have.

The sheet is small and bounded by the configuration grid; the requests grow.
Everything derived from the sheet (long form, prices, lookup intervals,
per-configuration means) is therefore built once per run and broadcast after
a row-count check, and every request is answered by one pass of joins with no
shuffle of the requests beyond their de-duplication."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.functions.columns import (
    BASE_SIZE, COST_KIND, CORE_RANGE, DATASET_SIZES, FORM_LOAD_LABELS, INST_RANGE, LOADS, RAM_RANGE,
    RUNTIME_KIND, config_price, decimal_comma_to_double, in_grid, late_by_more_than,
    load_for_label, scale_to_size, utc_day)
from corvina.functions.formatting import shortest_text, two_decimals
from corvina.operators.interval_lookup import interval_join, lookup_points
from corvina.operators.joins import broadcast_if_small
from corvina.operators.reshape import indicator_columns, unpivot
from corvina.session import checkpoint_root, job_dir
from corvina.sources.parts import MAX_ROWS_PER_FILE, compact, read_parts, upsert
from corvina.sources.results_sheet import NUMBER_COLUMNS, parse_sheet, read_sheet_file
from corvina.sources.tables import read_table

# Sheet column holding the runtime of each load.
TIME_COLUMN_OF_LOAD = {"time_q64": "q64-v2.4", "time_q70": "q70-v2.4",
                       "time_q82": "q82-v2.4", "time_avg": "Avg"}


# --------------------------------------------------------------------------
# the sheet in long form, priced and scaled
# --------------------------------------------------------------------------

def read_sheet(spark: SparkSession, base: str, strict: bool = True,
               file_path: str | None = None) -> DataFrame:
    """The results sheet with its decimal-comma numbers typed: the stored
    table, or the semicolon file at ``file_path``."""
    if file_path:
        return read_sheet_file(spark, file_path, strict=strict)
    return parse_sheet(read_table(spark, base, "bench_results"), strict=strict)


def long_form(sheet: DataFrame) -> DataFrame:
    """inst, core, ram, load, time: one row per sheet line and load."""
    return unpivot(sheet, ["inst", "core", "ram"], TIME_COLUMN_OF_LOAD, "load", "time")


def load_indicators(long: DataFrame) -> DataFrame:
    """The long form with its load column replaced by four 0/1 columns."""
    return indicator_columns(long, "load", {"is_q64": "q64-v2.4", "is_q70": "q70-v2.4",
                                            "is_q82": "q82-v2.4", "is_avg": "Avg"})


def priced(long: DataFrame, ram_per_worker: bool = False) -> DataFrame:
    """Long form plus cost = time x price per second of the configuration."""
    return long.withColumn("cost", F.col("time") * config_price(
        F.col("inst"), F.col("core"), F.col("ram"), ram_per_worker))


def scaled(priced_rows: DataFrame, sizes=DATASET_SIZES) -> DataFrame:
    """Every priced row at every offered data set size (a generator, not a
    join): time and cost scale linearly from size 10. They are multiplied by
    the exact factor size / 10, so values at size 10 stay bit-for-bit equal
    (value x 10 / 10 is not always the same double)."""
    out = priced_rows.select("*", F.explode(F.array(*[F.lit(s) for s in sizes])).alias("scale"))
    factor = F.col("scale") / F.lit(BASE_SIZE)
    return out.select("scale", "inst", "core", "ram", "load",
                      (F.col("time") * factor).alias("time"),
                      (F.col("cost") * factor).alias("cost"))


def validated_priced_sheet(spark: SparkSession, base: str) -> DataFrame:
    """The priced long form, read and validated once per run: the strict
    parse fails the run on a bad number, and the checkpoint cuts the lineage
    so every later join reads the checked rows instead of re-parsing."""
    checkpoint_root(spark)
    return priced(long_form(read_sheet(spark, base))).checkpoint(eager=True)


def bench_results_read(spark: SparkSession, base: str, file_path: str | None = None) -> DataFrame:
    """The results sheet with its decimal-comma numbers as doubles, every line kept; the
    job fails if a number does not parse. ``file_path`` names a semicolon file to read
    instead of the stored table."""
    return read_sheet(spark, base, file_path=file_path)


def bench_long_form(spark: SparkSession, base: str) -> DataFrame:
    """The sheet's four runtime columns unpivoted: one row per sheet line and load."""
    return long_form(read_sheet(spark, base))


def load_type_indicators(spark: SparkSession, base: str) -> DataFrame:
    """The long-form sheet with the load column replaced by four 0/1 indicator columns."""
    return load_indicators(long_form(read_sheet(spark, base)))


def config_cost(spark: SparkSession, base: str) -> DataFrame:
    """The long-form sheet with each runtime priced: time x the configuration's price per
    second."""
    return priced(long_form(read_sheet(spark, base)))


def scaled_cost_table(spark: SparkSession, base: str) -> DataFrame:
    """The priced long-form sheet at every offered data set size (linear scaling from 10)."""
    return scaled(priced(long_form(read_sheet(spark, base))))


# --------------------------------------------------------------------------
# requests
# --------------------------------------------------------------------------

def compact_requests(spark: SparkSession, path: str, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Merge the small files that daily deliveries leave in the requests stored by month at
    ``path``. Returns each month with its rows and its files before and after."""
    return compact(spark, path, max_rows).select(
        F.col("part").cast("date").alias("month"), "rows", "files_before", "files_after")


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request_id, with ``columns`` only if some are named.

    Client retries are identical rows, so removing identical rows leaves one per
    request: a hash aggregation keyed by the whole row, with copies dropped map-side
    before the shuffle. (Keeping the first copy per request_id instead would need a
    sort-based aggregation, as text columns cannot live in a hash aggregation buffer.)"""
    return (requests.select("request_id", *columns) if columns else requests).distinct()


def with_load(requests: DataFrame) -> DataFrame:
    return requests.withColumn("load", load_for_label(F.col("load_type")))


def load_type_label(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark query standing for each request's load-type label."""
    req = distinct_requests(read_table(spark, base, "advisor_requests"), "load_type")
    return with_load(req).select("request_id", "load_type", "load")


# --------------------------------------------------------------------------
# lookup intervals and answers
# --------------------------------------------------------------------------

def lookup_intervals(priced_rows: DataFrame) -> DataFrame:
    """Lookup table of the budget questions: per measure ('time', 'cost') and
    load, every distinct value with its mean configuration and interval."""
    parts = [lookup_points(priced_rows, ["load"], measure, ["inst", "core", "ram"])
             .withColumn("measure", F.lit(measure))
             for measure in ("time", "cost")]
    return parts[0].unionByName(parts[1])


def advisor_lookup_intervals(spark: SparkSession, base: str) -> DataFrame:
    """The advisor's lookup table: per measure and load, each distinct value with its mean
    configuration and the interval of budgets it answers."""
    pts = lookup_intervals(priced(long_form(read_sheet(spark, base))))
    return pts.select("measure", "load", "x", "inst_mean", "core_mean", "ram_mean", "lo", "hi")


def answer_budgets(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Configuration for each request's budget: a runtime budget looks up
    the 'time' intervals, a cost budget the 'cost' intervals, both scaled to
    the request's data set size. Adds inst, core, ram (means truncated
    toward zero); other input kinds get nulls."""
    kind = F.col("input_kind")
    measure = F.when(kind == F.lit(RUNTIME_KIND), F.lit("time")) \
        .when(kind == F.lit(COST_KIND), F.lit("cost"))
    req = requests.withColumn("measure", measure)
    pts = points.select("measure", "load", "x", "prev_x", "next_x",
                        "inst_mean", "core_mean", "ram_mean")
    joined = interval_join(req, pts, ["measure", "load"], "constraint_value", "dataset_size")
    return (joined
            .withColumn("inst", F.col("inst_mean").cast("int"))
            .withColumn("core", F.col("core_mean").cast("int"))
            .withColumn("ram", F.col("ram_mean").cast("int"))
            .drop("measure", "x", "prev_x", "next_x", "inst_mean", "core_mean", "ram_mean"))


def config_means(long: DataFrame) -> DataFrame:
    """Mean size-10 runtime per load and configuration (repeated lines
    counted): the prediction of a fully grown tree on in-sheet configurations."""
    return long.groupBy("load", "inst", "core", "ram").agg(F.avg("time").alias("mean_time"))


def price_configurations(requests: DataFrame, means: DataFrame) -> DataFrame:
    """Runtime and cost of each request's own workers, cores and RAM at its
    data set size; null when the sheet has no such configuration."""
    m = broadcast_if_small(means.select(
        F.col("load").alias("_m_load"), F.col("inst").alias("_m_inst"),
        F.col("core").alias("_m_core"), F.col("ram").alias("_m_ram"), "mean_time"))
    cond = ((F.col("load") == F.col("_m_load")) & (F.col("workers") == F.col("_m_inst"))
            & (F.col("cores") == F.col("_m_core")) & (F.col("req_ram") == F.col("_m_ram")))
    joined = requests.join(m, cond, "left")
    time = scale_to_size(F.col("mean_time"), F.col("dataset_size"))
    return (joined.withColumn("time", time)
            .withColumn("cost", F.col("time") * config_price(F.col("workers"), F.col("cores"),
                                                             F.col("req_ram")))
            .drop("_m_load", "_m_inst", "_m_core", "_m_ram", "mean_time"))


def _prepared_requests(requests: DataFrame) -> DataFrame:
    return with_load(requests).withColumnRenamed("ram", "req_ram")


def advisor_config_for_kind(spark: SparkSession, base: str, kind: str) -> DataFrame:
    sheet = validated_priced_sheet(spark, base)
    req = _prepared_requests(distinct_requests(read_table(spark, base, "advisor_requests")))
    req = req.where(F.col("input_kind") == F.lit(kind))
    out = answer_budgets(req, lookup_intervals(sheet))
    return out.select("request_id", "load", "dataset_size", "constraint_value",
                      "inst", "core", "ram")


def advisor_config_for_runtime(spark: SparkSession, base: str) -> DataFrame:
    """Configuration for every runtime budget: the point whose scaled runtime interval holds
    the budget (what a fully grown one-feature tree answers)."""
    return advisor_config_for_kind(spark, base, RUNTIME_KIND)


def advisor_config_for_cost(spark: SparkSession, base: str) -> DataFrame:
    """Configuration for every cost budget, as for runtime budgets but on scaled cost."""
    return advisor_config_for_kind(spark, base, COST_KIND)


def advisor_runtime_for_config(spark: SparkSession, base: str) -> DataFrame:
    """Runtime and cost of every request's own workers, cores and RAM at its data set size."""
    sheet = validated_priced_sheet(spark, base)
    req = _prepared_requests(distinct_requests(read_table(spark, base, "advisor_requests")))
    out = price_configurations(req, config_means(sheet))
    return out.select("request_id", "load", "workers", "cores",
                      F.col("req_ram").alias("ram"), "dataset_size", "time", "cost")


# The answers table is stored in so many hash buckets by request. Another number, or
# other columns, need another folder.
ANSWER_BUCKETS = 64

ANSWER_COLUMNS = ("request_id", "asked_at", "load", "dataset_size", "input_kind",
                  "constraint_value", "inst", "core", "ram", "workers", "cores", "req_ram",
                  "time", "cost")


def answer_requests(requests: DataFrame, priced_sheet: DataFrame) -> DataFrame:
    """Full answer per request (requests already one per request_id): budget
    configuration plus runtime and cost of the request's configuration.

    Works on batch and streaming request tables alike: both lookups are
    joins with static, broadcast tables."""
    req = _prepared_requests(requests)
    answered = answer_budgets(req, lookup_intervals(priced_sheet))
    answered = price_configurations(answered, config_means(priced_sheet))
    return answered.select(*ANSWER_COLUMNS)


def merge_answers(spark: SparkSession, answers: DataFrame, path: str) -> DataFrame:
    """Store ``answers`` in the answers table at ``path``, replacing those of the same
    requests, and return them. Only the buckets that they fall into are written again."""
    checkpoint_root(spark)
    answers = answers.checkpoint()
    upsert(spark, answers, "request_id", path, ANSWER_BUCKETS)
    return answers


def current_answers(spark: SparkSession, path: str) -> DataFrame:
    """The answer of every request ever answered into ``path``."""
    return read_parts(spark, path).select(*ANSWER_COLUMNS)


def advisor_answer_requests(spark: SparkSession, base: str,
                            out_path: str | None = None) -> DataFrame:
    """The advisor as a batch job: validate the sheet once, answer every distinct
    request, store the answers in the answers table (one per request_id, replacing
    earlier ones) and return the answers of this run."""
    sheet = validated_priced_sheet(spark, base)
    req = distinct_requests(read_table(spark, base, "advisor_requests"))
    path = out_path or job_dir(spark, "advisor_answers", base)
    return merge_answers(spark, answer_requests(req, sheet), path).select(*ANSWER_COLUMNS)


def render_messages(answers: DataFrame) -> DataFrame:
    """The form's two texts per answer: the configuration, and the runtime
    (two decimals) with the cost (shortest round-trip text)."""
    config = F.format_string("Instances: %d Cores: %d RAM: %d",
                             F.col("inst"), F.col("core"), F.col("ram"))
    config = F.when(F.col("inst").isNotNull() & F.col("core").isNotNull()
                    & F.col("ram").isNotNull(), config)
    timing = F.concat(F.lit("Approximated Time: "), two_decimals(F.col("time")),
                      F.lit("s, Calculated Cost: "), shortest_text(F.col("cost")))
    timing = F.when(F.col("time").isNotNull(), timing)
    return answers.select("request_id", config.alias("config_message"),
                          timing.alias("time_message"))


def advisor_messages(spark: SparkSession, base: str) -> DataFrame:
    """The form's two answer texts per request: the configuration, and runtime with cost."""
    sheet = validated_priced_sheet(spark, base)
    req = distinct_requests(read_table(spark, base, "advisor_requests"))
    return render_messages(answer_requests(req, sheet))


# --------------------------------------------------------------------------
# configuration -> runtime as a fitted tree
# --------------------------------------------------------------------------

def config_grid(spark: SparkSession) -> DataFrame:
    """The form's 36 configurations, generated (no join)."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(INST_RANGE[0]), F.lit(INST_RANGE[1]))).alias("inst"))
            .select("inst", F.explode(F.sequence(F.lit(CORE_RANGE[0]), F.lit(CORE_RANGE[1])))
                    .alias("core"))
            .select("inst", "core", F.explode(F.sequence(F.lit(RAM_RANGE[0]), F.lit(RAM_RANGE[1])))
                    .alias("ram")))


def tree_features(configs: DataFrame) -> DataFrame:
    """``features`` of each configuration: inst, core, ram, and one number that
    orders configurations. A tree stops where no single split helps, as when
    two settings only matter together; splits of the number always do."""
    numbered = configs.withColumn("config_no", (F.col("inst") * 1000.0 + F.col("core")) * 1000.0
                                  + F.col("ram"))
    return VectorAssembler(inputCols=["inst", "core", "ram", "config_no"],
                           outputCol="features").transform(numbered)


def fit_runtime_trees(long: DataFrame, model_dir: str | None = None) -> dict:
    """One regression tree per load from (inst, core, ram) to runtime, grown
    until leaves are pure (depth up to 30, every distinct value a split
    candidate, one row per leaf allowed). Saved under ``model_dir/<load>``."""
    data = tree_features(long.where(F.col("time").isNotNull()))
    models = {}
    for load in LOADS:
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="time", maxDepth=30,
                                     maxBins=64, minInstancesPerNode=1, minInfoGain=0.0)
        model = tree.fit(data.where(F.col("load") == F.lit(load)))
        if model_dir:
            model.write().overwrite().save(f"{model_dir.rstrip('/')}/{load}")
        models[load] = model
    return models


def advisor_runtime_tree(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Regression trees from configuration to runtime, one per load (saved), with their
    predictions for every grid configuration the sheet holds."""
    checkpoint_root(spark)
    long = long_form(read_sheet(spark, base)).checkpoint(eager=True)
    models = fit_runtime_trees(long, model_dir or job_dir(spark, "runtime_trees", base))
    configs = long.select("load", "inst", "core", "ram").distinct() \
        .where(in_grid(F.col("inst"), F.col("core"), F.col("ram")))
    parts = []
    for load, model in models.items():
        rows = tree_features(configs.where(F.col("load") == F.lit(load)))
        parts.append(model.transform(rows).select(
            "load", "inst", "core", "ram", F.col("prediction").alias("time")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# checks and reports
# --------------------------------------------------------------------------

def _reasons(*pairs) -> F.Column:
    """Array of the reason texts whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
                    lambda r: r.isNotNull())


def validate_requests(requests: DataFrame) -> DataFrame:
    """Form-rule violations per distinct request_id, one row per reason,
    with the number of rows the request_id has."""
    # Copies of a request are identical rows, so grouping by the whole row
    # gives one group per request_id with its number of rows.
    per_id = requests.groupBy(*requests.columns).agg(F.count(F.lit(1)).alias("rows"))
    reasons = _reasons(
        ("unknown_load_type", F.col("load_type").isNull()
         | ~F.col("load_type").isin(*FORM_LOAD_LABELS)),
        ("bad_dataset_size", F.col("dataset_size").isNull()
         | ~F.col("dataset_size").isin(*DATASET_SIZES)),
        ("bad_constraint", F.col("constraint_value").isNull() | (F.col("constraint_value") <= 0)),
        ("bad_config", ~in_grid(F.col("workers"), F.col("cores"), F.col("ram"))),
        ("repeated", F.col("rows") > 1),
        ("late", late_by_more_than(F.col("received_at"), F.col("asked_at"), 3600)),
    )
    return per_id.select("request_id", F.explode(reasons).alias("reason"), "rows")


def advisor_requests_validate(spark: SparkSession, base: str,
                              out_path: str | None = None) -> DataFrame:
    """Requests that break a form rule, one row per request and reason, also written to a
    quarantine table."""
    flagged = validate_requests(read_table(spark, base, "advisor_requests"))
    path = out_path or job_dir(spark, "advisor_requests_quarantine", base)
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validate_sheet(spark: SparkSession, raw_sheet: DataFrame) -> DataFrame:
    """Sheet checks per configuration: out-of-domain configuration, number
    that is not a decimal-comma number, repeated configuration, average
    inconsistent with the three query times, and grid configurations the
    sheet lacks (lines 0). One projection per line plus one count per
    configuration; the sheet is never joined with itself line by line."""
    typed = raw_sheet.select("inst", "core", "ram",
                             *[decimal_comma_to_double(F.col(c)).alias(c) for c in NUMBER_COLUMNS])
    number_bad = F.lit(False)
    for c in NUMBER_COLUMNS:
        number_bad = number_bad | F.col(c).isNull()
    avg_gap = F.abs(F.col("time_avg") - (F.col("time_q64") + F.col("time_q70")
                                         + F.col("time_q82")) / 3)
    per_line = typed.select(
        "inst", "core", "ram",
        F.explode(_reasons(("bad_config", ~in_grid(F.col("inst"), F.col("core"), F.col("ram"))),
                           ("bad_number", number_bad),
                           ("avg_mismatch", avg_gap > 0.01))).alias("reason"))
    counts = raw_sheet.groupBy("inst", "core", "ram").agg(F.count(F.lit(1)).alias("lines"))
    repeated = counts.where(F.col("lines") > 1).select("inst", "core", "ram",
                                                       F.lit("repeated").alias("reason"))
    keys = [F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in ("inst", "core", "ram")]
    flagged = (per_line.distinct().unionByName(repeated).alias("f")
               .join(counts.alias("c"), keys[0] & keys[1] & keys[2])
               .select("f.inst", "f.core", "f.ram", "f.reason", "c.lines"))
    missing = (config_grid(spark).join(counts, ["inst", "core", "ram"], "left_anti")
               .select("inst", "core", "ram", F.lit("missing_config").alias("reason"),
                       F.lit(0).cast("long").alias("lines")))
    return flagged.unionByName(missing)


def bench_results_validate(spark: SparkSession, base: str) -> DataFrame:
    """Sheet lines that break a rule (configuration domain, unparseable number, repeated
    configuration, inconsistent average) and grid configurations the sheet lacks."""
    return validate_sheet(spark, read_table(spark, base, "bench_results"))


def cheapest_config_per_load(spark: SparkSession, base: str, scale: int = 10) -> DataFrame:
    """Configurations of each load ranked by cost at ``scale``, cheapest
    first; ties by time, then inst, core, ram. The ranking window holds one
    load's configurations, never requests."""
    rows = scaled(priced(long_form(read_sheet(spark, base))), [scale]).distinct()
    w = Window.partitionBy("load").orderBy("cost", "time", "inst", "core", "ram")
    return rows.select("load", "inst", "core", "ram", "time", "cost",
                       F.row_number().over(w).cast("int").alias("position"))


def config_speedup(spark: SparkSession, base: str) -> DataFrame:
    """Speed-up of each configuration over (1, 1, 1) for its load."""
    rows = long_form(read_sheet(spark, base)).distinct()
    base_rows = rows.where((F.col("inst") == 1) & (F.col("core") == 1) & (F.col("ram") == 1)) \
        .groupBy("load").agg(F.first("time").alias("base_time"))
    # One row per load at most (four loads), so the broadcast is bounded.
    return (rows.join(F.broadcast(base_rows), "load", "left")
            .select("load", "inst", "core", "ram", "time",
                    (F.col("base_time") / F.col("time")).alias("speedup")))


def advisor_requests_by_load_and_size(spark: SparkSession, base: str) -> DataFrame:
    """Requests per load, data set size and input kind, with how many arrived more than an
    hour late: what users ask for."""
    req = with_load(distinct_requests(
        read_table(spark, base, "advisor_requests"), "load_type", "dataset_size", "input_kind",
        "asked_at", "received_at"))
    return req.groupBy("load", "dataset_size", "input_kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(late_by_more_than(F.col("received_at"), F.col("asked_at"), 3600).cast("long"))
        .alias("late"))


# --------------------------------------------------------------------------
# reference SQL (DuckDB dialect, tables as views of their names)
# --------------------------------------------------------------------------

_SHEET_CTES = """
sheet AS (
  SELECT inst, core, ram,
         CAST(replace(trim(time_q64), ',', '.') AS DOUBLE) AS time_q64,
         CAST(replace(trim(time_q70), ',', '.') AS DOUBLE) AS time_q70,
         CAST(replace(trim(time_q82), ',', '.') AS DOUBLE) AS time_q82,
         CAST(replace(trim(time_avg), ',', '.') AS DOUBLE) AS time_avg,
         CAST(replace(trim(cost_q64), ',', '.') AS DOUBLE) AS cost_q64,
         CAST(replace(trim(cost_q70), ',', '.') AS DOUBLE) AS cost_q70,
         CAST(replace(trim(cost_q82), ',', '.') AS DOUBLE) AS cost_q82,
         CAST(replace(trim(cost_avg), ',', '.') AS DOUBLE) AS cost_avg
  FROM bench_results),
long AS (
  SELECT inst, core, ram, 'q64-v2.4' AS load, time_q64 AS time FROM sheet
  UNION ALL SELECT inst, core, ram, 'q70-v2.4', time_q70 FROM sheet
  UNION ALL SELECT inst, core, ram, 'q82-v2.4', time_q82 FROM sheet
  UNION ALL SELECT inst, core, ram, 'Avg', time_avg FROM sheet),
priced AS (
  SELECT *, time * (inst * core * CAST('1.461777E-5' AS DOUBLE)
                    + ram * CAST('0.160513888888E-5' AS DOUBLE)) AS cost
  FROM long)"""

_REQUEST_CTES = """
req AS (
  SELECT DISTINCT * FROM advisor_requests),
req_l AS (
  SELECT *, CASE WHEN load_type = 'Balanced' THEN 'Avg'
                 WHEN load_type = 'Network Shuffle Heavy' THEN 'q64-v2.4'
                 WHEN load_type = 'CPU Heavy' THEN 'q70-v2.4'
                 ELSE 'q82-v2.4' END AS load
  FROM req)"""

_POINT_CTES = """
pts AS (
  SELECT 'time' AS measure, load, time AS x, avg(inst) AS inst_mean, avg(core) AS core_mean,
         avg(ram) AS ram_mean
  FROM priced WHERE time IS NOT NULL GROUP BY load, time
  UNION ALL
  SELECT 'cost', load, cost, avg(inst), avg(core), avg(ram)
  FROM priced WHERE cost IS NOT NULL GROUP BY load, cost),
pts2 AS (
  SELECT *, lag(x) OVER w AS prev_x, lead(x) OVER w AS next_x
  FROM pts WINDOW w AS (PARTITION BY measure, load ORDER BY x))"""

_BUDGET_JOIN = """
  LEFT JOIN pts2 p
    ON p.load = r.load AND p.measure = (CASE r.input_kind WHEN 'Runtime (seconds)' THEN 'time'
                                                          WHEN 'Cost' THEN 'cost' END)
   AND r.constraint_value IS NOT NULL AND r.dataset_size IS NOT NULL
   AND (p.prev_x IS NULL
        OR (p.prev_x * r.dataset_size / 10 + p.x * r.dataset_size / 10) / 2 < r.constraint_value)
   AND (p.next_x IS NULL
        OR r.constraint_value <= (p.x * r.dataset_size / 10 + p.next_x * r.dataset_size / 10) / 2)"""

_MEANS_JOIN = """
  LEFT JOIN (SELECT load, inst, core, ram, avg(time) AS mean_time FROM long
             GROUP BY load, inst, core, ram) m
    ON m.load = r.load AND m.inst = r.workers AND m.core = r.cores AND m.ram = r.ram"""

_PRICE = ("(r.workers * r.cores * CAST('1.461777E-5' AS DOUBLE)"
          " + r.ram * CAST('0.160513888888E-5' AS DOUBLE))")

# Reference SQL: the typed results sheet.
BENCH_RESULTS_READ_SQL = f"WITH {_SHEET_CTES.strip().rstrip(',')} SELECT * FROM sheet"

# Reference SQL: the sheet in long form.
BENCH_LONG_FORM_SQL = f"WITH {_SHEET_CTES} SELECT inst, core, ram, load, time FROM long"

# Reference SQL: load indicators of the long form.
LOAD_TYPE_INDICATORS_SQL = f"""WITH {_SHEET_CTES}
SELECT inst, core, ram, time,
       CAST(load = 'q64-v2.4' AS INTEGER) AS is_q64, CAST(load = 'q70-v2.4' AS INTEGER) AS is_q70,
       CAST(load = 'q82-v2.4' AS INTEGER) AS is_q82, CAST(load = 'Avg' AS INTEGER) AS is_avg
FROM long"""

# Reference SQL: priced long form.
CONFIG_COST_SQL = f"WITH {_SHEET_CTES} SELECT inst, core, ram, load, time, cost FROM priced"

# Reference SQL: priced long form at every offered size.
SCALED_COST_TABLE_SQL = f"""WITH {_SHEET_CTES}
SELECT s.scale, inst, core, ram, load, time * (s.scale / 10) AS time,
       cost * (s.scale / 10) AS cost
FROM priced, (SELECT unnest([10, 100, 1000, 10000]) AS scale) s"""

# Reference SQL: request label to benchmark query.
LOAD_TYPE_LABEL_SQL = f"WITH {_REQUEST_CTES} SELECT request_id, load_type, load FROM req_l"

# Reference SQL: the advisor's lookup intervals.
ADVISOR_LOOKUP_INTERVALS_SQL = f"""WITH {_SHEET_CTES}, {_POINT_CTES}
SELECT measure, load, x, inst_mean, core_mean, ram_mean,
       (prev_x + x) / 2 AS lo, (x + next_x) / 2 AS hi
FROM pts2"""


def _budget_sql(kind: str) -> str:
    return f"""WITH {_SHEET_CTES}, {_REQUEST_CTES}, {_POINT_CTES}
SELECT r.request_id, r.load, r.dataset_size, r.constraint_value,
       CAST(trunc(p.inst_mean) AS INTEGER) AS inst, CAST(trunc(p.core_mean) AS INTEGER) AS core,
       CAST(trunc(p.ram_mean) AS INTEGER) AS ram
FROM req_l r {_BUDGET_JOIN}
WHERE r.input_kind = '{kind}'"""


# Reference SQL: configuration for each runtime budget.
ADVISOR_CONFIG_FOR_RUNTIME_SQL = _budget_sql(RUNTIME_KIND)
# Reference SQL: configuration for each cost budget.
ADVISOR_CONFIG_FOR_COST_SQL = _budget_sql(COST_KIND)

# Reference SQL: runtime and cost of each request's own configuration.
ADVISOR_RUNTIME_FOR_CONFIG_SQL = f"""WITH {_SHEET_CTES}, {_REQUEST_CTES}
SELECT r.request_id, r.load, r.workers, r.cores, r.ram, r.dataset_size,
       m.mean_time * r.dataset_size / 10 AS time,
       m.mean_time * r.dataset_size / 10 * {_PRICE} AS cost
FROM req_l r {_MEANS_JOIN}"""

# Reference SQL: the full answer per request.
ADVISOR_ANSWER_REQUESTS_SQL = f"""WITH {_SHEET_CTES}, {_REQUEST_CTES}, {_POINT_CTES}
SELECT r.request_id, r.asked_at, r.load, r.dataset_size, r.input_kind, r.constraint_value,
       CAST(trunc(p.inst_mean) AS INTEGER) AS inst, CAST(trunc(p.core_mean) AS INTEGER) AS core,
       CAST(trunc(p.ram_mean) AS INTEGER) AS ram, r.workers, r.cores, r.ram AS req_ram,
       m.mean_time * r.dataset_size / 10 AS time,
       m.mean_time * r.dataset_size / 10 * {_PRICE} AS cost
FROM req_l r {_BUDGET_JOIN} {_MEANS_JOIN}"""

# Reference SQL: the two message texts per request.
ADVISOR_MESSAGES_SQL = f"""WITH a AS ({ADVISOR_ANSWER_REQUESTS_SQL})
SELECT request_id,
       CASE WHEN inst IS NOT NULL AND core IS NOT NULL AND ram IS NOT NULL
            THEN 'Instances: ' || inst || ' Cores: ' || core || ' RAM: ' || ram END
         AS config_message,
       CASE WHEN time IS NOT NULL
            THEN 'Approximated Time: ' || printf('%.2f', time) || 's, Calculated Cost: '
                 || CAST(cost AS VARCHAR) END AS time_message
FROM a"""

# Reference SQL: tree predictions on in-sheet grid configurations (= means).
ADVISOR_RUNTIME_TREE_SQL = f"""WITH {_SHEET_CTES}
SELECT load, inst, core, ram, avg(time) AS time FROM long
WHERE inst BETWEEN 1 AND 4 AND core BETWEEN 1 AND 3 AND ram BETWEEN 1 AND 3
GROUP BY load, inst, core, ram"""

# Reference SQL: form-rule violations of the requests.
ADVISOR_REQUESTS_VALIDATE_SQL = """
WITH ids AS (
  SELECT request_id, count(*) AS rows, any_value(load_type) AS load_type,
         any_value(dataset_size) AS dataset_size, any_value(constraint_value) AS constraint_value,
         any_value(workers) AS workers, any_value(cores) AS cores, any_value(ram) AS ram,
         any_value(asked_at) AS asked_at, any_value(received_at) AS received_at
  FROM advisor_requests GROUP BY request_id)
SELECT request_id, 'unknown_load_type' AS reason, rows FROM ids
WHERE load_type IS NULL OR load_type NOT IN ('Balanced', 'Network Shuffle Heavy', 'CPU Heavy', 'I/O Heavy')
UNION ALL SELECT request_id, 'bad_dataset_size', rows FROM ids
WHERE dataset_size IS NULL OR dataset_size NOT IN (10, 100, 1000, 10000)
UNION ALL SELECT request_id, 'bad_constraint', rows FROM ids
WHERE constraint_value IS NULL OR constraint_value <= 0
UNION ALL SELECT request_id, 'bad_config', rows FROM ids
WHERE NOT (workers BETWEEN 1 AND 4 AND cores BETWEEN 1 AND 3 AND ram BETWEEN 1 AND 3)
UNION ALL SELECT request_id, 'repeated', rows FROM ids WHERE rows > 1
UNION ALL SELECT request_id, 'late', rows FROM ids
WHERE epoch_us(received_at) - epoch_us(asked_at) > 3600000000"""

# Reference SQL: checks of the results sheet.
BENCH_RESULTS_VALIDATE_SQL = """
WITH t AS (
  SELECT inst, core, ram,
         CASE WHEN regexp_matches(trim(time_q64), '^[+-]?[0-9]+(,[0-9]+)?$')
              THEN CAST(replace(trim(time_q64), ',', '.') AS DOUBLE) END AS q64,
         CASE WHEN regexp_matches(trim(time_q70), '^[+-]?[0-9]+(,[0-9]+)?$')
              THEN CAST(replace(trim(time_q70), ',', '.') AS DOUBLE) END AS q70,
         CASE WHEN regexp_matches(trim(time_q82), '^[+-]?[0-9]+(,[0-9]+)?$')
              THEN CAST(replace(trim(time_q82), ',', '.') AS DOUBLE) END AS q82,
         CASE WHEN regexp_matches(trim(time_avg), '^[+-]?[0-9]+(,[0-9]+)?$')
              THEN CAST(replace(trim(time_avg), ',', '.') AS DOUBLE) END AS av,
         (SELECT bool_or(NOT coalesce(regexp_matches(trim(v), '^[+-]?[0-9]+(,[0-9]+)?$'), false))
          FROM (SELECT unnest([time_q64, time_q70, time_q82, time_avg,
                               cost_q64, cost_q70, cost_q82, cost_avg]) AS v)) AS bad_number
  FROM bench_results),
c AS (SELECT inst, core, ram, count(*) AS lines FROM bench_results GROUP BY ALL),
r AS (
  SELECT inst, core, ram, 'bad_config' AS reason FROM t
  WHERE NOT (inst BETWEEN 1 AND 4 AND core BETWEEN 1 AND 3 AND ram BETWEEN 1 AND 3)
  UNION SELECT inst, core, ram, 'bad_number' FROM t WHERE bad_number
  UNION SELECT inst, core, ram, 'avg_mismatch' FROM t WHERE abs(av - (q64 + q70 + q82) / 3) > 0.01
  UNION SELECT inst, core, ram, 'repeated' FROM c WHERE lines > 1)
SELECT r.inst, r.core, r.ram, r.reason, c.lines FROM r
JOIN c ON r.inst IS NOT DISTINCT FROM c.inst AND r.core IS NOT DISTINCT FROM c.core
      AND r.ram IS NOT DISTINCT FROM c.ram
UNION ALL
SELECT g.inst, g.core, g.ram, 'missing_config', 0
FROM (SELECT * FROM range(1, 5) a(inst), range(1, 4) b(core), range(1, 4) d(ram)) g
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.inst = g.inst AND c.core = g.core AND c.ram = g.ram)"""

# Reference SQL: configurations ranked by cost at size 10.
CHEAPEST_CONFIG_PER_LOAD_SQL = f"""WITH {_SHEET_CTES}
SELECT load, inst, core, ram, time, cost,
       CAST(row_number() OVER (PARTITION BY load ORDER BY cost, time, inst, core, ram) AS INTEGER)
         AS position
FROM (SELECT DISTINCT inst, core, ram, load, time, cost FROM priced)"""

# Reference SQL: speed-up over the smallest configuration.
CONFIG_SPEEDUP_SQL = f"""WITH {_SHEET_CTES}, d AS (SELECT DISTINCT * FROM long)
SELECT d.load, d.inst, d.core, d.ram, d.time, b.time / d.time AS speedup
FROM d LEFT JOIN (SELECT load, any_value(time) AS time FROM d
                  WHERE inst = 1 AND core = 1 AND ram = 1 GROUP BY load) b ON b.load = d.load"""

# Reference SQL: what users ask for.
ADVISOR_REQUESTS_BY_LOAD_AND_SIZE_SQL = f"""WITH {_REQUEST_CTES}
SELECT load, dataset_size, input_kind, count(*) AS requests,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(asked_at) > 3600000000 THEN 1 ELSE 0 END)
         AS late
FROM req_l GROUP BY load, dataset_size, input_kind"""


# --------------------------------------------------------------------------
# budgets no configuration can meet
# --------------------------------------------------------------------------

def unmeetable_budgets(requests: DataFrame, priced_sheet: DataFrame) -> DataFrame:
    """Per load, data set size and input kind: budget requests, and how many
    of them ask for less than the fastest (or cheapest) benchmarked
    configuration delivers at their size. The advisor still answers those
    with its smallest point, but the budget cannot be met."""
    kind = F.col("input_kind")
    req = _prepared_requests(requests).withColumn(
        "measure", F.when(kind == F.lit(RUNTIME_KIND), F.lit("time"))
        .when(kind == F.lit(COST_KIND), F.lit("cost"))).where(F.col("measure").isNotNull())
    floors = lookup_intervals(priced_sheet).groupBy("measure", "load") \
        .agg(F.min("x").alias("floor"))
    floors = broadcast_if_small(floors.select(F.col("measure").alias("_f_measure"),
                                              F.col("load").alias("_f_load"), "floor"))
    joined = req.join(floors, (F.col("measure") == F.col("_f_measure"))
                      & (F.col("load") == F.col("_f_load")), "left")
    below = F.col("constraint_value") < scale_to_size(F.col("floor"), F.col("dataset_size"))
    return joined.groupBy("load", "dataset_size", "input_kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(below, F.lit(False)).cast("long")).alias("unmeetable"))


def advisor_unmeetable_budgets(spark: SparkSession, base: str) -> DataFrame:
    """Budget requests per load, size and kind, and how many ask for less than the fastest
    or cheapest benchmarked configuration delivers at their size."""
    sheet = validated_priced_sheet(spark, base)
    req = distinct_requests(read_table(spark, base, "advisor_requests"))
    return unmeetable_budgets(req, sheet)


# Reference SQL: budgets below the fastest or cheapest configuration.
ADVISOR_UNMEETABLE_BUDGETS_SQL = f"""WITH {_SHEET_CTES}, {_REQUEST_CTES}, {_POINT_CTES},
floors AS (SELECT measure, load, min(x) AS floor FROM pts GROUP BY measure, load)
SELECT r.load, r.dataset_size, r.input_kind, count(*) AS requests,
       sum(CASE WHEN r.constraint_value < f.floor * r.dataset_size / 10 THEN 1 ELSE 0 END)
         AS unmeetable
FROM req_l r
LEFT JOIN floors f ON f.load = r.load
 AND f.measure = CASE r.input_kind WHEN 'Runtime (seconds)' THEN 'time' WHEN 'Cost' THEN 'cost' END
WHERE r.input_kind IN ('Runtime (seconds)', 'Cost')
GROUP BY r.load, r.dataset_size, r.input_kind"""


# --------------------------------------------------------------------------
# best configuration that keeps the budget
# --------------------------------------------------------------------------

# A budget exceeded by less than this share still counts as kept.
BUDGET_TOLERANCE = 1e-9


def best_within_budget(requests: DataFrame, priced_sheet: DataFrame) -> DataFrame:
    """Each request with the cheapest configuration within its runtime budget,
    or the fastest within its cost budget; nulls where none keeps it.

    The sheet's configurations are gathered into one array per load, which every
    request searches, so no row is multiplied."""
    config = ("inst", "core", "ram")
    # one row for each of the four loads
    choices = priced_sheet.where(F.col("time").isNotNull()).groupBy("load").agg(
        F.collect_set(F.struct("time", "cost", *config)).alias("choices"))
    budget, size = F.col("constraint_value"), F.col("dataset_size")
    valid = (size > 0) & (budget > 0) & ~F.isnan(budget)

    def best(limited: str, wanted: str) -> F.Column:
        at_size = F.transform("choices", lambda c: F.struct(
            scale_to_size(c[wanted], size).alias(wanted),
            scale_to_size(c[limited], size).alias(limited), *[c[name].alias(name) for name in config]))
        chosen = F.array_min(F.filter(
            at_size, lambda c: c[limited] <= budget * (1 + BUDGET_TOLERANCE)))
        return F.struct(*[chosen[name].alias(name) for name in (*config, "time", "cost")])

    answer = (F.when(valid & (F.col("input_kind") == RUNTIME_KIND), best("time", "cost"))
              .when(valid & (F.col("input_kind") == COST_KIND), best("cost", "time")))
    return (with_load(requests).join(F.broadcast(choices), "load", "left")
            .withColumn("answer", answer)
            .select("request_id", "load", "dataset_size", "input_kind", "constraint_value",
                    "answer.*"))


def advisor_best_within_budget(spark: SparkSession, base: str) -> DataFrame:
    """The best benchmarked configuration that truly keeps each request's budget: the
    cheapest within a runtime budget, the fastest within a cost budget."""
    requests = distinct_requests(read_table(spark, base, "advisor_requests"), "load_type",
                                 "dataset_size", "input_kind", "constraint_value")
    return best_within_budget(requests, validated_priced_sheet(spark, base))


# Reference SQL: best configuration within each budget.
ADVISOR_BEST_WITHIN_BUDGET_SQL = f"""WITH {_SHEET_CTES}, {_REQUEST_CTES},
c AS (
  SELECT r.request_id, p.inst, p.core, p.ram, p.time * r.dataset_size / 10 AS time,
         p.cost * r.dataset_size / 10 AS cost, r.input_kind, r.constraint_value * (1 + 1e-9) AS budget
  FROM req_l r JOIN (SELECT DISTINCT * FROM priced) p ON p.load = r.load
  WHERE r.dataset_size > 0 AND r.constraint_value > 0 AND NOT isnan(r.constraint_value)),
best AS (
  SELECT *, row_number() OVER (
    PARTITION BY request_id
    ORDER BY CASE input_kind WHEN 'Cost' THEN time ELSE cost END,
             CASE input_kind WHEN 'Cost' THEN cost ELSE time END, inst, core, ram) AS n
  FROM c WHERE (input_kind = 'Runtime (seconds)' AND time <= budget)
            OR (input_kind = 'Cost' AND cost <= budget))
SELECT r.request_id, r.load, r.dataset_size, r.input_kind, r.constraint_value,
       b.inst, b.core, b.ram, b.time, b.cost
FROM req_l r LEFT JOIN best b ON b.request_id = r.request_id AND b.n = 1"""
