"""Near-duplicate documents by MinHash with tensored banding.

Hashing a document into many tables usually takes as many groups of minhashes
as there are tables. Here a few small groups are computed, and every pair of
them forms the key of one table: 14 groups of three minhashes give 91 tables
of six. Two documents of Jaccard similarity 0.8 meet in at least one table
with a probability of 0.9994.

Within a table's bucket every document is compared with one pivot only, the one
that meets most others over all tables, so a bucket of n copies costs n
comparisons, on the full shingle sets. Links that the pivots don't show are
found in a second pass among documents that share a pivot and are still in
different components. By the triangle inequality, two of them can only be close
if their distances from the pivot are. Documents with equal shingle sets are one
node from the start."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.components import components
from corvina.llm.staging import staged
from corvina.llm.words import WordHashes, few_texts, mixed, shingle_set, words_of
from corvina.sources.tables import read_table

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
GROUPS = 14
GROUP_HASHES = 3
#: Documents of one pivot that a task compares with as many others.
BLOCK = 256


def group_hashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One hash for each group of minhashes. ``seeds``: groups x hashes."""
    least = np.array([mixed(shingles ^ seed).min() for seed in seeds.ravel()])
    found = np.zeros(len(seeds), np.uint64)
    for column in least.reshape(seeds.shape).T:
        found = mixed(found + column)
    return found


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its number of distinct shingles, a hash of the whole set
    (in two halves) and the group hashes, null for an empty document."""
    seeds = mixed(np.arange(1, GROUPS * GROUP_HASHES + 1, dtype=np.uint64) << np.uint64(17))
    seeds = seeds.reshape(GROUPS, GROUP_HASHES)

    def sign(batches):
        hashes = WordHashes()
        for batch in few_texts(batches):
            rows = []
            for text in batch.column(1):
                found = shingle_set(hashes.of(words_of(text.as_py())), words)
                whole = (found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(~found)))
                rows.append((len(found), *np.array(whole, np.uint64).view(np.int64).tolist(),
                             group_hashes(found, seeds).view(np.int64) if len(found) else None))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in
                                    zip(columns, [pa.int64()] * 3 + [pa.list_(pa.int64())]))],
                ["doc_id", "n_shingles", "set_1", "set_2", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_1 long, set_2 long, groups array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The full sorted shingle set of each document."""
    def gather(batches):
        hashes = WordHashes()
        for batch in few_texts(batches):
            found = [shingle_set(hashes.of(words_of(text.as_py())), words).view(np.int64)
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        gather, "doc_id long, shingles array<long>")


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of ``a`` and ``b`` with the Jaccard ``distance`` of their full
    sets, and ``linked`` if they share ``percent`` of their union."""
    def measure(batches):
        for batch in batches:
            left, right = (np.asarray(batch.column(i).flatten()) for i in (2, 3))
            ends = [np.concatenate([[0], np.cumsum(batch.column(i).value_lengths())])
                    for i in (2, 3)]
            common = np.zeros(batch.num_rows, np.int64)
            for i in range(batch.num_rows):
                common[i] = len(np.intersect1d(left[ends[0][i]:ends[0][i + 1]],
                                               right[ends[1][i]:ends[1][i + 1]], assume_unique=True))
            union = np.diff(ends[0]) + np.diff(ends[1]) - common
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(1 - common / union),
                 pa.array(100 * common >= percent * union)], ["a", "b", "distance", "linked"])

    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right")
            .mapInArrow(measure, "a long, b long, distance double, linked boolean"))


def links_between_parts(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a pivot but not yet a component.

    ``members``: pivot ``a``, document ``b``, its ``n_shingles``, ``distance``
    from the pivot and component ``part``. The documents of a pivot are dealt to
    blocks, and a task compares two blocks, so that a set travels once per block
    instead of once per pair. Parts that a link has joined aren't compared any
    further."""
    apart = (members.groupBy("a").agg(F.count("*").alias("n"), F.min("part").alias("low"),
                                      F.max("part").alias("high"))
             .where("low < high").select("a", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("b"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(apart, "a").withColumn("block", block).withColumn("other", other)
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other"))
             .join(sets.withColumnRenamed("doc_id", "b"), "b")
             .select("a", "low", "high", "block", "b", "n_shingles", "distance", "part", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        _, low, high, block, node, size, distance, part = (
            table.column(i).to_numpy() for i in range(8))
        shingles = table.column("shingles").to_numpy()
        joined: dict[int, int] = {}

        def root(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        right = np.flatnonzero(block == high)
        found = []
        for i in np.flatnonzero(block == low):
            may_link = ((part[right] != part[i]) & (np.abs(distance[right] - distance[i])
                                                    <= 1.000001 - percent / 100)
                        & (np.minimum(size[right], size[i]) * 100
                           >= np.maximum(size[right], size[i]) * percent))
            for j in right[may_link]:
                ends = root(part[i]), root(part[j])
                if ends[0] != ends[1]:
                    common = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                    if 100 * common >= percent * (size[i] + size[j] - common):
                        joined[ends[0]] = ends[1]
                        found.append((node[i], node[j]))
        columns = list(zip(*found)) or [[], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return dealt.groupBy("a", "low", "high").applyInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Documents are
    linked if their sets of ``words``-word shingles share at least ``percent``
    per cent of their union. Returns per document ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` reachable over links, and
    ``kept``, true for that document itself. An empty or null text is linked
    with nothing. Rows that repeat a ``doc_id`` with the same text count as
    copies of it."""
    signed = staged(signatures(docs, words))
    classes = staged(signed.where("n_shingles > 0").groupBy("n_shingles", "set_1", "set_2")
                     .agg(F.min("doc_id").alias("node"), F.min("groups").alias("groups")))
    tables = [F.xxhash64(F.lit(GROUPS * i + j), F.get("groups", F.lit(i)), F.get("groups", F.lit(j)))
              for i in range(GROUPS) for j in range(i)]
    entries = classes.select("node", "n_shingles", F.explode(F.array(*tables)).alias("key"))
    buckets = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # only the few documents that share a bucket go further
    shared = staged(entries.join(buckets, "key"))
    central = shared.groupBy("node").agg(F.sum("n").alias("met"))
    shared = shared.join(central, "node")
    pivots = shared.groupBy("key").agg(F.max(F.struct("met", "node")).alias("pivot"))
    around = staged(shared.join(pivots, "key").where("node <> pivot.node")
                    .select(F.col("pivot.node").alias("a"), F.col("node").alias("b"), "n_shingles")
                    .distinct())
    needed = staged(around.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id", "left_semi")
    sets = staged(shingle_sets(texts, words).dropDuplicates(["doc_id"]))
    measured = staged(compared(around.select("a", "b"), sets, percent))
    links = measured.where("linked").select("a", "b")
    found = staged(components(links))

    # documents around one pivot that are still apart
    member = (around.join(measured, ["a", "b"]).join(found, F.col("b") == F.col("node"), "left")
              .select("a", "b", "n_shingles", "distance", F.coalesce("component", "b").alias("part")))
    more = staged(links_between_parts(member, sets, percent))
    if not more.isEmpty():
        found = staged(components(links.union(more)))

    return (signed.join(classes.drop("groups"), ["n_shingles", "set_1", "set_2"], "left")
            .join(found, "node", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that are copies up to small changes, by pairs of
    words, so that training sees each text once."""
    return near_groups(read_table(spark, base, "documents"), words=2)
