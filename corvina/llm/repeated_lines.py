"""Removing lines that repeat an earlier line, exactly or but for one word.

A line's deletion neighbourhood is the line without one of its words. Two lines
of equal length differ in one word exactly if they agree once the word at the
same place is deleted; a line has one word more than another exactly if
deleting it gives the other. The variants are emitted as hashes, equal ones are
joined, and the words of each pair are compared before the later line goes.

Only lines that may have such a partner emit variants. One changed word leaves
the first or the second half of a line as it was, so halves that occur in one
line only rule it out; a Bloom filter of the others picks the lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.bloom import bloom_filter
from corvina.llm.staging import staged
from corvina.sources.tables import read_table

#: Shorter lines only go if equal: one word makes too much of a difference.
LEAST_WORDS = 10
FILTER_WORDS = 1 << 20


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _halves(words: Column) -> Column:
    """Null for a line that is too short to be compared but exactly. Hashes of the first and last words of a line, for every length of half
    at which it could be compared with a line of one word more or less."""
    n = F.size(words)

    def both(half: Column) -> list[Column]:
        return [F.xxhash64(half, F.slice(words, F.lit(1), half)),
                F.xxhash64(-half, F.slice(words, n - half + 1, half))]

    hashes = F.array(*both((n / 2).cast("int")), *both(((n - 1) / 2).cast("int")))
    return F.when(n >= LEAST_WORDS - 1, F.array_distinct(hashes))


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _changed_lines(lines: DataFrame) -> DataFrame:
    """First occurrences of lines that an earlier line equals but for one word."""
    half = F.explode(_with(F.split("content", " "), _halves)).alias("half")
    shared = staged(lines.select("key_1", half).groupBy("half")
                    .agg(F.min("key_1").alias("low"), F.max("key_1").alias("high"))
                    .where("low < high").select("half"))
    partners = bloom_filter(shared, "half", shared.count(), max_words=FILTER_WORDS)
    texts = staged(lines.select("at", "content", "key_1", "key_2", half)
                   .where(partners.has(F.col("half")))
                   .groupBy("key_1", "key_2")
                   .agg(F.min("at").alias("at"), F.min("content").alias("content")))

    words = F.split("content", " ")
    hashed = (texts.select("at", F.size(words).alias("n"), F.transform(
                  words, lambda w, i: F.xxhash64(i, w)).alias("placed"),
                  F.transform(words, lambda w: F.xxhash64(w)).alias("plain"))
              .select("at", "n", "placed", "plain", _xor(F.col("placed")).alias("all_placed"),
                      _xor(F.col("plain")).alias("all_plain")))
    # a line one word short of the limit only serves as the earlier, shorter one
    long = hashed.where(F.col("n") >= LEAST_WORDS)
    # one word replaced: the same place deleted on both sides
    replaced = long.select("at", F.explode(F.transform("placed", lambda h, i: F.xxhash64(
        F.col("n"), i, F.col("all_placed").bitwiseXOR(h)))).alias("variant"))
    firsts = (replaced.groupBy("variant").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .where("first < last").select("variant", "first"))
    pairs = replaced.join(firsts, "variant").where("first < at").select("first", "at")
    # one word added: deleted on one side only
    added = long.select(F.col("at").alias("longer"), F.explode(F.transform(
        "plain", lambda h: F.xxhash64(F.col("n") - 1, F.col("all_plain").bitwiseXOR(h)))
    ).alias("variant"))
    whole = hashed.select(F.col("at").alias("shorter"), F.xxhash64("n", "all_plain").alias("variant"))
    pairs = pairs.union(added.join(whole, "variant").select(
        F.least("longer", "shorter"), F.greatest("longer", "shorter"))).distinct()

    first = texts.select(F.col("at").alias("first"), words.alias("a"))
    later = texts.select("at", words.alias("b"))
    return (pairs.join(first, "first").join(later, "at")
            .where(F.size("b") >= LEAST_WORDS)
            .where(one_word_apart(F.col("a"), F.col("b"))).select("at").distinct())


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether the edit distance of two arrays of words is one at most."""
    shorter = F.when(F.size(a) <= F.size(b), a).otherwise(b)
    longer = F.when(F.size(a) <= F.size(b), b).otherwise(a)
    n, more = F.size(shorter), F.size(longer) - F.size(shorter)
    differ = F.filter(F.sequence(F.lit(0), n), lambda i: ~F.get(shorter, i).eqNullSafe(
        F.get(longer, i)))
    # the first place where they differ; what follows it must agree
    at = F.coalesce(F.get(differ, F.lit(0)), n)
    rest = F.slice(longer, at + 2, F.size(longer))
    return F.when(more > 1, False).otherwise(
        rest == F.slice(shorter, at + 2 - more, F.size(longer)))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each line only where it occurs first.

    Takes ``doc_id``, ``text`` and any other columns, which stay as they are.
    The first occurrence is the one with the smallest ``doc_id``, then the
    smallest line number. Lines are compared without blanks around them; blank
    lines stay. A line of ten words or more also goes if an earlier line
    differs from it by one word. Adds ``lines_removed``, in place of a column of that name; a text that loses all
    its lines becomes empty, and a null text stays null. Rows with the same
    ``doc_id`` are treated as one document and lose the same lines."""
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select(F.struct("doc_id", "line").alias("at"), F.trim("content").alias("content"))
             .where("content <> ''")
             .withColumn("key_1", F.xxhash64(F.lit(1), "content"))
             .withColumn("key_2", F.xxhash64(F.lit(2), "content")))
    firsts = (lines.groupBy("key_1", "key_2").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .where("first < last").select("key_1", "key_2", "first"))
    equal = lines.join(firsts, ["key_1", "key_2"]).where("first < at").select("at")
    # a name that no column of the documents has
    name = "gone" + "_" * max(map(len, docs.columns))
    gone = (equal.union(_changed_lines(lines)).groupBy("at.doc_id")
            .agg(F.collect_set("at.line").alias(name)))
    lines = F.col(name)

    def without_gone(held: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(held) - 1), lines)
        return F.array_join(F.transform(left, lambda i: F.get(held, i)), "\n")

    text = _with(F.split("text", "\n"), without_gone)
    removed = docs.join(gone.hint("shuffle_hash"), "doc_id", "left")
    return removed.select(
        *[F.when(lines.isNull(), F.col("text")).otherwise(text).alias("text")
          if name == "text" else F.col(name) for name in docs.columns if name != "lines_removed"],
        F.coalesce(F.size(lines), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the menus, notices and passages that an earlier
    document already has."""
    return drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
