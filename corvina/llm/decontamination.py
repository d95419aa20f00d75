"""Finding benchmark passages in training documents, also with words changed.

Spaced seeds look at a window of words through fixed masks that leave some
positions out, so that a changed word under a gap of the mask doesn't matter.
Documents and benchmark items that agree under a mask are laid over each other
at that place, and the words around it are compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.staging import staged
from corvina.llm.words import WordHashes, mixed, words_of
from corvina.sources.tables import read_table

#: Each mask looks at 5 of 8 word positions. Between them the masks see every
#: passage of 12 words with two of them changed, of 15 with three and of 20
#: with four, wherever those are.
MASKS = ("11110001", "11101001", "11100101", "10110011")
#: An overlap counts from this many words on, or when it covers a whole item
LEAST_WORDS = 12
#: ... of which this share is equal.
LEAST_EQUAL = 0.8
#: The map of benchmark seeds that every task gets is 8 MB at most.
MAP_BITS = 1 << 26
BITS_PER_SEED = 64
#: A seed has four places in the map, cut from its hash at these bits.
PLACES = (0, 12, 25, 38)


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash under each mask of each window, and where its window starts. Texts
    shorter than a window have one seed, of all their words."""
    span = len(MASKS[0])
    if 0 < len(hashes) < span:
        return short_seeds(hashes, len(hashes))
    windows = max(0, len(hashes) - span + 1)
    found = []
    for number, mask in enumerate(MASKS):
        at = np.full(windows, number + 1, np.uint64)
        for i in np.flatnonzero(np.frombuffer(mask.encode(), "u1") == 49):
            at = at * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + windows]
        found.append(mixed(at))
    return np.concatenate(found), np.tile(np.arange(windows), len(MASKS))


def short_seeds(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, for items shorter than a window."""
    windows = max(0, len(hashes) - size + 1)
    at = np.full(windows, 1000 + size, np.uint64)
    for i in range(size if windows else 0):
        at = at * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + windows]
    return mixed(at), np.arange(windows)


def mapped(table: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Positions of the seeds that all their places in the map hold."""
    left = np.arange(len(found))
    for place in PLACES:
        slot = found[left] >> np.uint64(place) & np.uint64(8 * len(table) - 1)
        left = left[(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1") & 1) == 1]
    return left


def equal_share(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best run of the item, laid over the document from ``shift`` on:
    equal words, first word in the document, and length; zeros if no run that
    is long enough is similar enough.

    Among all runs that are long enough, it is the one in which equal words
    exceed their required share the most."""
    start, end = max(0, shift), min(len(document), shift + len(item))
    least = min(LEAST_WORDS, len(item))
    if end - start < least:
        return 0, 0, 0
    equal = document[start:end] == item[start - shift:end - shift]
    gain = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - LEAST_EQUAL, -LEAST_EQUAL))])
    gain = gain.round(6)
    # a run that ends at a place starts at least that many words before it
    low = np.minimum.accumulate(gain[:len(gain) - least])
    last = least + int(np.argmax(gain[least:] - low))
    first = int(np.argmin(gain[:last - least + 1]))
    n, same = last - first, int(equal[first:last].sum())
    if same < LEAST_EQUAL * n:
        return 0, 0, 0
    return same, start + first, n


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that documents share with benchmark items.

    Takes ``doc_id``, ``text`` and ``item_id``, ``text``; other columns are
    ignored, and null or empty texts share nothing. A passage has at least 12
    words (a shorter item: all of its words), of which at least 80 % are equal,
    place by place. Returns for each document and item their longest passage: ``doc_id``,
    ``item_id``, ``start`` (number of its first word in the document), ``n_words`` and
    ``n_equal``."""
    def seed_items(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = [pd.DataFrame({"item_id": [], "at": [], "seed": [], "size": []}, dtype="int64")]
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashes.of(words_of(text.as_py()))
                found, at = seeds(words)
                rows.append(pd.DataFrame({"item_id": item, "at": at, "seed": found.view(np.int64),
                                          "size": min(len(words), len(MASKS[0]))}))
            yield pa.RecordBatch.from_pandas(pd.concat(rows), preserve_index=False)

    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    marks = staged(items.mapInArrow(seed_items, "item_id long, at long, seed long, size long"))
    sizes = [row[0] for row in marks.where(F.col("size") < len(MASKS[0])).select("size")
             .distinct().collect()]
    bits = min(MAP_BITS, 1 << max(16, (BITS_PER_SEED * marks.count()).bit_length()))
    places = [F.shiftrightunsigned("seed", place).bitwiseAND(F.lit(bits - 1)) for place in PLACES]
    slots = (marks.select(F.explode(F.array(*places)).alias("at"))
             .groupBy(F.shiftright("at", 3).alias("byte"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("at") % 8).cast("int")))
                  .alias("bits")).toPandas())
    table = np.zeros(bits // 8, np.uint8)
    table[slots["byte"].to_numpy(np.int64)] = slots["bits"].to_numpy(np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(table)

    def seed_documents(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashes.of(words_of(text.as_py()))
                parts = [seeds(words), *(short_seeds(words, size) for size in sizes)]
                found, at = (np.concatenate(x) for x in zip(*parts))
                keep = mapped(known.value, found)
                if len(keep):
                    rows.append((doc_id, words.view(np.int64), at[keep], found[keep].view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), lists, lists, lists])],
                ["doc_id", "words", "at", "seed"])

    suspects = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        seed_documents, "doc_id long, words array<long>, at array<long>, seed array<long>"))
    hits = suspects.select("doc_id", F.inline(F.arrays_zip("at", "seed")))
    places = (hits.join(marks.select("item_id", F.col("at").alias("item_at"), "seed"), "seed")
              .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
              .groupBy("doc_id", "item_id").agg(F.collect_list("shift").alias("shifts")))

    def item_words(batches):
        hashes = WordHashes()
        for batch in batches:
            found = [hashes.of(words_of(text.as_py())).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["item_id", "item"])

    def compare(batches):
        for batch in batches:
            rows = []
            for doc_id, item_id, shifts, words, item in zip(*(c.to_numpy(zero_copy_only=False)
                                                              for c in batch.columns)):
                n_equal, start, n = max(equal_share(words, item, shift) for shift in sorted(shifts))
                if n:
                    rows.append((doc_id, item_id, start, n, n_equal))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "start", "n_words", "n_equal"])

    return (places.join(suspects.select("doc_id", "words"), "doc_id")
            .join(items.mapInArrow(item_words, "item_id long, item array<long>"), "item_id")
            .select("doc_id", "item_id", "shifts", "words", "item")
            .mapInArrow(compare, "doc_id long, item_id long, start long, n_words long, n_equal long")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_equal", -F.col("start"), "n_words")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words",
                    "best.n_equal"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of the benchmark, so that test questions
    don't end up in training data."""
    return benchmark_overlaps(read_table(spark, base, "documents"),
                              read_table(spark, base, "benchmark"))
