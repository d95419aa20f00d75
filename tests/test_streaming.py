"""Streams are fed the given tables cut into files in arrival order; the final
output must equal the batch result however the stream is cut, and a restart
must neither lose nor repeat rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from corvina.plans import advisor, income_model
from corvina.streaming import advisor_stream, bench_stream, census_stream
from conftest import assert_same_rows, duck, spark_rows


def _write_as_stored(spark, base, table, folder, chunks, first, last):
    """The table's rows in stored order, late ones among them, cut into files."""
    rows = spark.read.parquet(f"{base}/{table}.parquet").coalesce(1).withColumn(
        "_n", F.monotonically_increasing_id())
    size = -(-rows.count() // chunks)
    for i in range(first, last):
        (rows.where(F.floor(F.col("_n") / size) == i).drop("_n").coalesce(1)
         .write.mode("append").parquet(folder))


def test_streams_in_stored_order(spark, sf, tmp_path):
    """Late rows push event time far ahead; whatever the cuts and restarts, no
    row is lost or counted twice."""
    for name, chunks in (("one", 1), ("many", 12)):
        for table, job, sql in (
                ("advisor_requests", advisor_stream.advisor_answer_stream,
                 advisor.ADVISOR_ANSWER_REQUESTS_SQL),
                ("bench_runs", bench_stream.bench_runs_stream_summary,
                 bench_stream.BENCH_RUNS_SUMMARY_SQL)):
            src, *state = (str(tmp_path / f"{name}_{table}_{x}") for x in ("in", "out", "ckpt"))
            keys = ("out_path" if table == "advisor_requests" else "log_path", "checkpoint_path")
            _write_as_stored(spark, sf, table, src, chunks, 0, max(1, chunks // 2))
            job(spark, sf, source_path=src, max_files_per_trigger=1, **dict(zip(keys, state)))
            _write_as_stored(spark, sf, table, src, chunks, max(1, chunks // 2), chunks)
            got = job(spark, sf, source_path=src, max_files_per_trigger=1, **dict(zip(keys, state)))
            assert_same_rows(got, duck(sf, sql))


def _write_chunks(spark, base, table, order_col, folder, chunks, first=0, last=None):
    """Write the table's rows, ordered by ``order_col``, as ``chunks`` files
    one after the other (so file times follow arrival order)."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col, *df.columns)))
    for i in range(first, last if last is not None else chunks):
        (ranked.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1)
         .write.mode("append").parquet(folder))


def test_advisor_stream_equals_batch_with_restart(spark, odd, tmp_path):
    src = str(tmp_path / "requests")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_chunks(spark, odd, "advisor_requests", "received_at", src, 6, 0, 3)
    advisor_stream.advisor_answer_stream(spark, odd, source_path=src, max_files_per_trigger=1,
                                         out_path=out, checkpoint_path=ckpt)
    _write_chunks(spark, odd, "advisor_requests", "received_at", src, 6, 3, 6)
    got = advisor_stream.advisor_answer_stream(spark, odd, source_path=src,
                                               max_files_per_trigger=2,
                                               out_path=out, checkpoint_path=ckpt)
    assert got.count() == got.select("request_id").distinct().count()
    assert_same_rows(got.select(*advisor.ANSWER_COLUMNS),
                     duck(odd, advisor.ADVISOR_ANSWER_REQUESTS_SQL))


def test_bench_summary_stream_equals_batch(spark, odd, tmp_path):
    src = str(tmp_path / "runs")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    _write_chunks(spark, odd, "bench_runs", "recorded_at", src, 5, 0, 2)
    bench_stream.bench_runs_stream_summary(spark, odd, source_path=src, max_files_per_trigger=1,
                                           log_path=log, checkpoint_path=ckpt)
    _write_chunks(spark, odd, "bench_runs", "recorded_at", src, 5, 2, 5)
    got = bench_stream.bench_runs_stream_summary(spark, odd, source_path=src,
                                                 max_files_per_trigger=1,
                                                 log_path=log, checkpoint_path=ckpt)
    assert_same_rows(got, duck(odd, bench_stream.BENCH_RUNS_SUMMARY_SQL))


def test_bench_summary_batch_form_matches_sql(spark, sf):
    runs = spark.read.parquet(f"{sf}/bench_runs.parquet").dropDuplicates(["run_id"])
    assert_same_rows(bench_stream.summarize(runs), duck(sf, bench_stream.BENCH_RUNS_SUMMARY_SQL))


def test_census_scoring_stream_equals_batch(spark, sf, tmp_path):
    src = str(tmp_path / "test_records")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    model_path = str(tmp_path / "model")
    train = income_model.usable_rows(spark, sf, "train")
    model = income_model.fit_income_model(train, model_path)
    _write_chunks(spark, sf, "census_test", "line_no", src, 4, 0, 2)
    census_stream.census_streaming_scoring(spark, sf, source_path=src, max_files_per_trigger=1,
                                           out_path=out, checkpoint_path=ckpt,
                                           model_path=model_path)
    _write_chunks(spark, sf, "census_test", "line_no", src, 4, 2, 4)
    got = census_stream.census_streaming_scoring(spark, sf, source_path=src,
                                                 out_path=out, checkpoint_path=ckpt,
                                                 model_path=model_path)
    batch = income_model.predictions(model, income_model.usable_rows(spark, sf, "test"))
    assert got.count() == got.select("line_no").distinct().count()
    assert spark_rows(got.select(*batch.columns), 9) == spark_rows(batch, 9)


def test_advisor_stream_retries_far_apart_answered_once(spark, sf, tmp_path):
    """A request, many later requests (pushing the watermark days ahead), then
    the same request again: it is answered once."""
    src = str(tmp_path / "requests")
    req = spark.read.parquet(f"{sf}/advisor_requests.parquet").dropDuplicates(["request_id"])
    ordered = req.orderBy("received_at")
    first = ordered.limit(1)
    rest = ordered.subtract(first)
    first.coalesce(1).write.mode("append").parquet(src)
    first.coalesce(1).write.mode("append").parquet(src)      # retry right away
    rest.coalesce(1).write.mode("append").parquet(src)
    first.coalesce(1).write.mode("append").parquet(src)      # retry days later
    out = advisor_stream.advisor_answer_stream(
        spark, sf, source_path=src, max_files_per_trigger=1,
        out_path=str(tmp_path / "out"), checkpoint_path=str(tmp_path / "ckpt"))
    rid = first.first().request_id
    assert out.where(F.col("request_id") == rid).count() == 1
    assert out.count() == req.count()
