"""Per-day, per-query summary of benchmark runs, kept up to date as run
records stream in.

A run may be delivered twice (identical rows) and may be recorded weeks after
it started; it counts once, in the UTC day it started. Each batch drops runs
that an earlier batch had, whenever that was, looking at the months in which
its own runs started.

A batch writes the sums of its new runs to a folder of its own, replaced if the
batch is replayed after a failure. The summary adds up these small sums, never
the runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvina.functions.columns import is_completed, is_failed, utc_day
from corvina.sources.tables import read_table, table_path
from corvina.streaming.sources import read_stream, stream_dirs, write_new_rows


def summarize(runs: DataFrame) -> DataFrame:
    """Summary of distinct runs per UTC start day and query (works on batch
    and streaming inputs)."""
    done = is_completed(F.col("status"))
    return runs.groupBy(utc_day(F.col("started_at")).alias("day"), "query").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(is_failed(F.col("status")).cast("long")).alias("failed"),
        F.avg(F.when(done, F.col("duration_s"))).alias("mean_s"))


def start_summary_stream(runs: DataFrame, log_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    def add(batch: DataFrame, number: int) -> None:
        runs = (batch.select("run_id", "started_at", "query", "status", "duration_s")
                .dropDuplicates(["run_id"])
                .withColumn("month", F.trunc(utc_day(F.col("started_at")), "month")))
        new = write_new_rows(runs, "run_id", f"{log_path}/seen", number)
        done = F.when(is_completed(F.col("status")), F.col("duration_s"))
        sums = new.groupBy(utc_day(F.col("started_at")).alias("day"), "query").agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(is_failed(F.col("status")).cast("long")).alias("failed"),
            F.sum(done).alias("total_s"), F.count(done).alias("timed"))
        sums.write.mode("overwrite").parquet(f"{log_path}/sums/batch={number}")

    writer = runs.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_summary(spark: SparkSession, log_path: str) -> DataFrame:
    """The sums of all batches added up per (day, query)."""
    return spark.read.parquet(f"{log_path}/sums").groupBy("day", "query").agg(
        F.sum("runs").alias("runs"), F.sum("failed").alias("failed"),
        F.try_divide(F.sum("total_s"), F.sum("timed")).alias("mean_s"))


def bench_runs_stream_summary(spark: SparkSession, base: str, source_path: str | None = None,
                              max_files_per_trigger: int | None = None,
                              log_path: str | None = None,
                              checkpoint_path: str | None = None) -> DataFrame:
    """Keep the per-day, per-query run summary up to date from the stream of run records
    (resuming after the last committed batch) and return it."""
    source = source_path or table_path(base, "bench_runs")
    default_out, default_ckpt = stream_dirs(spark, "bench_runs_stream_summary_v2", source)
    log_path, checkpoint_path = log_path or default_out, checkpoint_path or default_ckpt
    schema = read_table(spark, base, "bench_runs").schema
    runs = read_stream(spark, source, schema, max_files_per_trigger)
    start_summary_stream(runs, log_path, checkpoint_path).awaitTermination()
    return current_summary(spark, log_path)


# Reference SQL: the summary over the whole table (what the stream converges to).
BENCH_RUNS_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, query,
       count(*) AS runs,
       sum(CASE WHEN upper(status) = 'FAILED' THEN 1 ELSE 0 END) AS failed,
       avg(CASE WHEN lower(trim(status)) = 'completed' THEN duration_s END) AS mean_s
FROM (SELECT DISTINCT * FROM bench_runs)
GROUP BY ALL"""
