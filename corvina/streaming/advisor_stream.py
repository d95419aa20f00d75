"""The advisor answering requests as they arrive.

The results sheet is static and validated once per run. Each request is
answered once, however late it or a retry of it arrives: a batch drops repeats
by ``request_id``, then requests that an earlier batch has answered. A retry is
an identical row, so only answers of the months in which the batch's requests
were asked are looked at.

Every batch writes to a folder of its own, named by its number. A batch that is
replayed after a failure replaces its folder and looks at earlier batches only,
so answers are neither lost nor repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvina.functions.columns import utc_day
from corvina.plans.advisor import ANSWER_COLUMNS, answer_requests, validated_priced_sheet
from corvina.sources.tables import read_table, table_path
from corvina.streaming.sources import read_stream, stream_dirs, write_new_rows


def start_answer_stream(requests: DataFrame, priced_sheet: DataFrame, out_path: str,
                        checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start answering a streaming request table into ``out_path``."""
    def answer(batch: DataFrame, number: int) -> None:
        requests = batch.dropDuplicates(["request_id"]).withColumn(
            "month", F.trunc(utc_day(F.col("asked_at")), "month"))
        new = write_new_rows(requests, "request_id", f"{out_path}/seen", number)
        (answer_requests(new, priced_sheet).write.mode("overwrite")
         .parquet(f"{out_path}/answers/batch={number}"))

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def advisor_answer_stream(spark: SparkSession, base: str, source_path: str | None = None,
                          max_files_per_trigger: int | None = None,
                          out_path: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """Answer every request that has arrived (resuming after the last
    committed batch) and return the answers table."""
    source = source_path or table_path(base, "advisor_requests")
    default_out, default_ckpt = stream_dirs(spark, "advisor_answer_stream_v2", source)
    out_path, checkpoint_path = out_path or default_out, checkpoint_path or default_ckpt
    schema = read_table(spark, base, "advisor_requests").schema
    requests = read_stream(spark, source, schema, max_files_per_trigger)
    query = start_answer_stream(requests, validated_priced_sheet(spark, base),
                                out_path, checkpoint_path)
    query.awaitTermination()
    return spark.read.parquet(f"{out_path}/answers").select(*ANSWER_COLUMNS)
