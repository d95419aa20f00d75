"""From raw documents to packed training sequences, stage by stage.

    from corpus_pipeline import run
    sequences = run(spark, "hdfs:///data/corpus")

Each stage is written before the next one reads it, so a lost executor costs
part of one stage only.

The first stage gives every row a number, ``row_id``, by which the later ones
tell documents apart: a ``doc_id`` may be null or repeated. Where a stage keeps
the earlier of two documents, it is the one with the smaller number."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.decontamination import benchmark_overlaps
from corvina.llm.near_copies import near_groups
from corvina.llm.packing import pack_tokens
from corvina.llm.repeated_lines import drop_repeated_lines
from corvina.llm.toxicity import TOXIC_FROM, learn_toxicity, toxicity
from corvina.session import checkpoint_root
from corvina.sources.tables import read_table


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the names of ``doc_id`` and ``row_id`` exchanged, for operators
    that go by ``doc_id``. A second call changes them back."""
    other = {"doc_id": "row_id", "row_id": "doc_id"}
    return docs.select(*[F.col(name).alias(other.get(name, name)) for name in docs.columns])


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that aren't toxic by a classifier learned from the judged ones,
    numbered by ``row_id``. A judgement holds for all rows of its ``doc_id``."""
    model = learn_toxicity(docs, read_table(spark, base, "labels"))
    return docs.where(toxicity(model) < TOXIC_FROM).withColumn("row_id", F.monotonically_increasing_id())


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that an earlier one has. Those that have nothing
    else to say go; those that were blank before stay. ``n_chars`` follows."""
    marked = by_row(drop_repeated_lines(by_row(docs)))
    left = marked.where((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\n", "")) != ""))
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_groups(by_row(docs)).where("kept").select(F.col("doc_id").alias("row_id"))
    return docs.join(kept, "row_id", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    leaks = (benchmark_overlaps(by_row(docs), read_table(spark, base, "benchmark"))
             .select(F.col("doc_id").alias("row_id")))
    return docs.join(leaks, "row_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of the documents with their tokens and their places in training
    sequences."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return by_row(pack_tokens(by_row(docs).select("doc_id", "row_id", "text"), tokenizer_file))


STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``; returns the packed pieces with
    their tokens.

    Results of the stages stay in a new folder under the shared checkpoint
    folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
