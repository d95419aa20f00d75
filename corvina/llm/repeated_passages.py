"""Removing passages that an earlier document, or the same one, already has.

A window of 20 words is judged by where its words occur first. To find that without
comparing all texts with all others, windows are dealt out by content: the smallest
hash among the runs of 6 words in a window, its anchor, names its shard, so equal
windows meet there. Neighbouring windows mostly share their anchor and travel as
one segment. Runs of words that are very common come last in that order, so that
no anchor gathers too many texts.

An anchor that occurs once rules its windows out. What is left is indexed shard by
shard: each distinct segment once, at its first place, in a compressed full-text
index. Backward search through the index gives every window's first place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.llm.staging import staged
from corvina.llm.text_index import WordIndex
from corvina.llm.words import WordHashes, mixed
from corvina.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Windows in a segment, at most.
SEGMENT_WINDOWS = 32
#: Words that a task looks at together.
HELD_WORDS = 1 << 21
#: Words in the index of a shard, about.
SHARD_WORDS = 1 << 20
#: Runs of words are common above this count and above one in a million, so there
#: are at most a million of them.
COMMON_COUNT = 2000
COMMON_SHARE = 1e-6
#: A common run occurs so often in some task.
LEAST_HELD = 4

_FACTOR = 0x9E3779B97F4A7C15
_COMMON = np.uint64(1 << 63)


def split_words(text: str | None) -> list[bytes]:
    """Words as they stand: runs of bytes other than ASCII white space."""
    return (text or "").encode().split()


class Held:
    """Word hashes of some documents, one after another."""

    def __init__(self, documents: pa.Table, hashes: list[np.ndarray]):
        self.documents = documents
        lengths = np.array([len(h) for h in hashes])
        self.words = np.concatenate(hashes)
        self.start = np.cumsum(lengths) - lengths
        self.of = np.repeat(np.arange(len(hashes)), lengths)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the run of words from each place on, and whether a document has it whole."""
        n = max(0, len(self.words) - length + 1)
        found = np.zeros(n, np.uint64)
        for i in range(length):
            found = found * np.uint64(_FACTOR) + self.words[i:n + i]
        return mixed(found), self.of[:n] == self.of[length - 1:]


def held_documents(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[Held]:
    """Documents in groups of about ``HELD_WORDS`` words; ``text`` is their text's column."""
    hashes, kept, words, count = WordHashes(), [], [], 0
    for batch in batches:
        others = pa.Table.from_batches([batch]).remove_column(text)
        begin = 0
        for i, value in enumerate(batch.column(text)):
            words.append(hashes.of(split_words(value.as_py())))
            count += len(words[-1])
            if count > HELD_WORDS:
                yield Held(pa.concat_tables([*kept, others.slice(begin, i + 1 - begin)]), words)
                begin, kept, words, count = i + 1, [], [], 0
        kept.append(others.slice(begin))
    if words:
        yield Held(pa.concat_tables(kept), words)


def common_runs(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the runs of words that are very common in ``docs``."""
    def count(batches):
        for held in held_documents(batches, 0):
            found, whole = held.runs(ANCHOR_WORDS)
            run, n = np.unique(found[whole] & ~_COMMON, return_counts=True)
            often = n >= LEAST_HELD
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(run[often].view(np.int64), -1)), pa.array(np.append(n[often], len(found)))],
                ["run", "n"])

    # the run -1 stands for all of them
    counts = docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    counts = staged(counts.where((F.col("n") > COMMON_COUNT) | (F.col("run") == -1)))
    total = counts.where("run = -1").agg(F.max("n")).first()[0] or 0
    common = counts.where((F.col("run") >= 0) & (F.col("n") > total * COMMON_SHARE)).select("run")
    return np.sort(common.toPandas()["run"].to_numpy(np.int64)).view(np.uint64)


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of each ``length`` neighbouring values."""
    width = 1
    while 2 * width <= length:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = length - width
    return np.minimum(values[:len(values) - rest], values[rest:])


def _powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number after 1, modulo 2^64."""
    factors = np.full(n + 1, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def segments(held: Held, common: np.ndarray) -> dict[str, np.ndarray]:
    """Neighbouring windows with the same anchor: their document, first word, number
    of windows, anchor, a hash of all their words, and whether the anchor occurs in
    them more than once."""
    runs, _ = held.runs(ANCHOR_WORDS)
    runs &= ~_COMMON
    if len(common):
        at = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        runs |= np.where(common[at] == runs, _COMMON, np.uint64(0))
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    n = max(0, len(held.words) - WINDOW_WORDS + 1)
    whole = np.flatnonzero(held.of[:n] == held.of[WINDOW_WORDS - 1:])
    if not len(whole):
        return {name: np.zeros(0, np.int64) for name in ("of", "start", "n", "anchor", "content", "twice")}
    anchor = _smallest(runs, span)[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(whole) > 1) | (np.diff(held.of[whole]) > 0)
    first = np.flatnonzero(new)
    # long stretches with one anchor are cut
    new[np.arange(len(new)) - np.repeat(first, np.diff(first, append=len(new))) & SEGMENT_WINDOWS - 1 == 0] = True
    first = np.flatnonzero(new)
    count, start, anchor = np.diff(first, append=len(new)), whole[first], anchor[first]

    power, inverse = (_powers(factor, len(held.words)) for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(held.words * power[1:], dtype=np.uint64)])
    content = mixed((sums[start + count + WINDOW_WORDS - 1] - sums[start]) * inverse[start]
                    + count.astype(np.uint64))

    length = count + span - 1
    begin = np.cumsum(length) - length
    place = np.arange(length.sum()) + np.repeat(start - begin, length)
    twice = np.add.reduceat(runs[place] == np.repeat(anchor, length), begin) > 1
    of = held.of[start]
    return {"of": of, "start": start - held.start[of], "n": count, "anchor": anchor, "content": content,
            "twice": twice}


def _copies(found: dict[str, np.ndarray], documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which segments of a task repeat one with an earlier place, and which to leave
    out, as a row with the same document has them too."""
    order = pc.sort_indices(documents, [("doc_id", "ascending"), ("version", "ascending")],
                            null_placement="at_start").to_numpy()
    names = list(zip(documents.column("doc_id").to_pylist(), documents.column("version").to_pylist()))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum([i > 0 and names[order[i]] != names[order[i - 1]] for i in range(len(order))])
    place = rank[found["of"]] << 32 | found["start"]
    order = np.lexsort((place, found["anchor"], found["content"]))
    new, again = np.ones(len(order), bool), np.zeros(len(order), bool)
    content, anchor, place = found["content"][order], found["anchor"][order], place[order]
    new[1:] = (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])
    again[1:] = ~new[1:] & (place[1:] == place[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later, left_out = np.empty(len(order), bool), np.empty(len(order), bool)
    later[order], left_out[order] = place != place[first], again
    return later, left_out


def _segment_table(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Segments that may hold a repeated window. ``later``: one that repeats an earlier
    segment, so that all its windows go."""
    runs = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches):
        for held in held_documents(batches, 2):
            found = segments(held, runs.value)
            later, left_out = _copies(found, held.documents)
            found, later = {name: values[~left_out] for name, values in found.items()}, later[~left_out]
            # later copies are decided; they only need to be spread evenly
            key = np.where(later, mixed((found["start"] + found["of"] * 65537).astype(np.uint64)), found["anchor"])
            own = held.documents.take(pa.array(found["of"]))
            yield from pa.table({
                "key": key.view(np.int64), "content": found["content"].view(np.int64),
                "doc_id": own.column("doc_id"), "version": own.column("version"),
                "start": found["start"].astype(np.int32), "n": found["n"].astype(np.int32),
                "twice": found["twice"], "later": later}).to_batches()

    rows = docs.select("doc_id", "version", "text").mapInArrow(
        cut, "key long, content long, doc_id long, version int, start int, n int, twice boolean, later boolean")
    same = Window.partitionBy("key", "later", "content").orderBy("doc_id", "version", "start")
    # rows of the same document share the first rank; one of them is enough
    first = F.rank().over(same) == 1
    # dealt by anchor once, for both windows
    return staged(rows.repartition("key", "later").withColumn("later_", F.col("later") | ~first)
                  .withColumn("again", first & (F.row_number().over(same) > 1))
                  .where("not again")
                  .withColumn("several", F.count("*").over(Window.partitionBy("key", "later")) > 1)
                  .where("later_ or several or twice")
                  .select(F.struct("doc_id", "version").alias("doc"), "key", "start", "n",
                          F.col("later_").alias("later")))


def _repeats_in_shard(table: pa.Table) -> pa.Table:
    """Windows of the shard's segments whose words occur at an earlier place."""
    doc = table.column("doc").combine_chunks()
    places = pa.table({"id": doc.field(0), "version": doc.field(1), "start": table.column("start")})
    order = pc.sort_indices(places, [(name, "ascending") for name in places.column_names],
                            null_placement="at_start")
    # repeated rows of a document bring its segments again
    places = list(zip(*places.take(order).to_pydict().values()))
    order = order.filter(pa.array([i == 0 or places[i] != places[i - 1] for i in range(len(places))]))
    table = table.take(order)
    texts = [np.frombuffer(words.as_py(), np.uint64) for words in table.column("words")]
    index = WordIndex(texts)
    windows = np.array([len(text) - WINDOW_WORDS + 1 for text in texts])
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start, first = index.repeats(np.repeat(index.starts, windows) + offset + WINDOW_WORDS, WINDOW_WORDS)
    start = np.sort(start[first < start])
    of = np.searchsorted(index.starts, start, side="right") - 1
    new = np.flatnonzero((np.diff(start, prepend=-2) > 1) | (np.diff(of, prepend=-1) > 0))
    found = table.take(pa.array(of[new]))
    return pa.table({"doc": found.column("doc"),
                     "start": pa.array(found.column("start").to_numpy() + (start - index.starts[of])[new], pa.int32()),
                     "n": pa.array(np.diff(new, append=len(start)), pa.int32())})


def _segment_words(batches):
    """Word hashes of the segments named with each document."""
    for held in held_documents(batches, 1):
        wanted = held.documents.column("wanted").combine_chunks()
        count = pc.list_value_length(wanted).to_numpy()
        flat = wanted.flatten()
        start, n = flat.field("start").to_numpy(), flat.field("n").to_numpy()
        begin = np.repeat(held.start, count) + start
        yield from pa.table({
            "doc": held.documents.column("doc").take(pa.array(np.repeat(np.arange(len(count)), count))),
            "key": flat.field("key"), "start": start,
            "words": pa.array([held.words[a:b].tobytes() for a, b in zip(begin, begin + n + WINDOW_WORDS - 1)],
                              pa.binary())}).to_batches()


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of passages that occur earlier.

    Takes ``doc_id`` and ``text``; other columns are ignored. A word goes if it lies in a
    window of 20 words that starts earlier too: in a document with a smaller ``doc_id``,
    or further ahead in the same one. Windows are judged on the texts as given. Words are
    compared as they stand, white space isn't.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left with one
    blank between them. A null text has no words. Documents without ``doc_id`` come before
    all others. Rows that share a ``doc_id`` are put in order by their texts; rows with the
    same text too are one document and lose the same words."""
    docs = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")
    found = _segment_table(docs, common_runs(docs))
    named = docs.select(F.struct("doc_id", "version").alias("doc"), "text")

    wanted = found.where("not later")
    size = wanted.agg(F.sum(F.col("n") + WINDOW_WORDS)).first()[0] or 0
    shards = max(1, -(-size // SHARD_WORDS))
    wanted = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "key")).alias("wanted"))
    indexed = (named.join(wanted.hint("shuffle_hash"), "doc").select("doc", "text", "wanted")
               .mapInArrow(_segment_words, "doc struct<doc_id: long, version: int>, key long, start int, words binary")
               .groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
               .applyInArrow(_repeats_in_shard, "doc struct<doc_id: long, version: int>, start int, n int"))
    gone = (found.where("later").select("doc", "start", "n").union(indexed)
            .groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("gone")))

    def drop(batches):
        for batch in batches:
            rows = []
            for text, gone in zip(batch.column(1), batch.column(2)):
                words = split_words(text.as_py())
                kept = words
                if gone.is_valid:
                    flat = gone.values
                    start = flat.field("start").to_numpy()
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + flat.field("n").to_numpy() + WINDOW_WORDS - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n, removed, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).field("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (named.join(gone.hint("shuffle_hash"), "doc", "left").select("doc", "text", "gone")
            .mapInArrow(drop, "doc_id long, n_words long, n_removed long, text string"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier passages, with a hash of what is left."""
    left = without_repeated_passages(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
