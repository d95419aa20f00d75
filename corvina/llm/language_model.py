"""Scoring texts with a hashed maximum-entropy language model.

The model predicts each token from the two before it (see
``corvina.llm.classed_softmax``). Its items are the most frequent words and, for
all others, groups of words with like endings. Within a group, the last token
also tells the word (see ``corvina.llm.word_tree``), but for rare words, which follow
their counts. Items, classes, words and weights grow with the number of distinct
words. Every task takes gradient steps over its own texts, and the weights that the
tasks reach are averaged by row between the rounds."""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm import classed_softmax, word_tree
from corvina.llm.staging import hash_share, staged
from corvina.llm.words import CACHED_WORDS, few_texts, words_of
from corvina.sources.tables import read_table

#: A model of so many distinct words has ``words ** CLASS_GROWTH`` classes of as
#: many items: 22 for 5 million words, 63 for a billion. Its weights then take
#: 32 bytes times the cube of that.
CLASS_GROWTH = 0.2
LEAST_CLASSES = 4
#: Rounds of learning; each takes its share of the texts.
ROUNDS = 2
#: Tasks that learn side by side, at most; each sends its weights once a round.
LEARNING_TASKS = 200
BLOCK_VALUES = 1 << 14
#: Counts of words at least this frequent are sent to every task, at most
#: 1 / COMMON_SHARE of them; those of rarer words are joined.
COMMON_SHARE = 3e-7
#: Stands for the end of a text; no word is empty.
END = b""
ENDINGS = 4096


def word_key(word: bytes) -> int:
    """A hash of the word whose remainder by ENDINGS depends on its last two bytes."""
    ending = xxhash.xxh3_64_intdigest(word[-2:]) % ENDINGS
    return (xxhash.xxh3_64_intdigest(word) >> 1) // ENDINGS * ENDINGS + ending


class WordCodes(dict):
    """Rank of a common word, or minus its key minus one for a rarer one."""

    def __init__(self, keys: np.ndarray):
        super().__init__()
        self.ranks = dict(zip(keys.tolist(), range(len(keys))))

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        key = word_key(word)
        code = self[word] = self.ranks.get(key, -1 - key)
        return code

    def of(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        words.append(END)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """``key`` and count ``n`` of every token, ends of texts included."""
    def table(seen: Counter) -> pa.RecordBatch:
        keys = np.fromiter(map(word_key, seen), np.int64, len(seen))
        n = np.fromiter(seen.values(), np.int64, len(seen))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                seen[END] += 1
                if len(seen) > CACHED_WORDS:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    return (docs.select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


class Items:
    """Numbers the words for the model.

    Items are the ``frequent`` first words by rank, and groups of all others. Word
    numbers start with those of the groups, side by side and by ending; the last
    one of each group, its ``rest``, stands for all rare and unknown words of it."""

    def __init__(self, keys: np.ndarray, width: int):
        self.groups = width ** 2 // 4
        self.frequent = width ** 2 - self.groups
        top = np.arange(len(keys))[:self.frequent]
        grouped = keys[self.frequent:]
        group = np.append(self.group(grouped), self.frequent + np.arange(self.groups))
        ending = np.append(grouped % ENDINGS, np.full(self.groups, ENDINGS))
        order = np.lexsort((ending, group))
        number = np.argsort(order)
        self.item = np.append(group[order], top).astype(np.int32)
        self.by_rank = np.append(len(group) + top, number[:len(grouped)]).astype(np.int32)
        self.rest = number[len(grouped):].astype(np.int32)

    def group(self, keys: np.ndarray) -> np.ndarray:
        return self.frequent + keys % ENDINGS % self.groups

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Word numbers."""
        words = self.rest[self.group(-1 - codes) - self.frequent]
        ranked = codes >= 0
        words[ranked] = self.by_rank[codes[ranked]]
        return words


def encoded(docs: DataFrame, model) -> DataFrame:
    """Per document: its ``words`` as numbered for the model, ``n_tokens``; the sum of the
    log10 of the counts plus one over its common words (``base``); the keys of its
    ``rare`` words."""
    def encode(batches):
        keys, times, width = model.value
        codes, items, logs = WordCodes(keys), Items(keys, width), np.log10(times + 1.0)
        for batch in batches:
            rows = []
            for text in batch.column(2):
                code = codes.of(text.as_py())
                ranked = code[code >= 0]
                rows.append((items.of(code).tobytes(), len(code), logs[ranked].sum(), -1 - code[code < 0]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *map(pa.array, zip(*rows))],
                    ["doc_id", "learn", "words", "n_tokens", "base", "rare"])

    return docs.mapInArrow(encode, "doc_id long, learn boolean, words binary, n_tokens long, "
                                   "base double, rare array<long>")


class Model(NamedTuple):
    """``place``: that of each word's item among the classes. ``bias``: of the classes.
    ``end``: the word number of ends."""

    place: np.ndarray
    bias: np.ndarray
    tree: word_tree.WordTree
    end: int

    def contexts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Items in their contexts, words, the last word before each, and where each text starts."""
        texts = [np.frombuffer(words.as_buffer(), np.int32) for words in column]
        starts = np.cumsum([0] + [len(x) for x in texts[:-1]])
        before, last, words = classed_softmax.contexts(np.concatenate(texts), starts, self.end)
        return self.place[np.stack([before, last, words])].astype(np.int64), words, last, starts

    def learn(self, weights: list[np.ndarray], column: pa.Array) -> None:
        items, words, last, _ = self.contexts(column)
        classed_softmax.learn(weights[0], self.bias, items)
        word_tree.learn(weights[1], self.tree, words, last)

    def log10_chances(self, weights: list[np.ndarray], column: pa.Array) -> tuple[np.ndarray, ...]:
        """Of each token; its word, and where each text starts."""
        items, words, last, starts = self.contexts(column)
        return (classed_softmax.log10_chances(weights[0], self.bias, items)
                + word_tree.log10_chances(weights[1], self.tree, words, last), words, starts)


def places(texts: DataFrame, item: np.ndarray, width: int) -> np.ndarray:
    """Place of each item among the classes, by the frequent items it follows."""
    shared = texts.sparkSession.sparkContext.broadcast(item)

    def count(batches):
        item_of, seen = shared.value, np.zeros(width ** 3, np.int64)
        for batch in batches:
            for words in batch.column(0):
                items = item_of[np.frombuffer(words.as_buffer(), np.int32)]
                last, item = items[:-1], items[1:].astype(np.int64)
                seen += np.bincount((item * width + last)[last < width], minlength=len(seen))
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell])], ["cell", "n"])

    found = (texts.select("words").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    follows = np.zeros(width ** 3)
    follows[found["cell"].to_numpy(np.int64)] = found["n"]
    order = classed_softmax.item_order(follows.reshape(-1, width), width)
    return np.argsort(order).astype(np.int32)


def train(texts: DataFrame, model: Model) -> list[np.ndarray]:
    """Weights of items and of words after ROUNDS over ``texts``, a column of ``words``."""
    context = texts.sparkSession.sparkContext
    weights = [classed_softmax.new_weights(model.bias.shape[1]), word_tree.new_weights(len(model.place))]
    for number in range(ROUNDS):
        shared = context.broadcast((weights, model))

        def learn(batches, shared=shared):
            first, model = shared.value
            weights = [w.copy() for w in first]
            for batch in few_texts(batches):
                model.learn(weights, batch.column(0))
            blocks = {}
            for k, (old, new) in enumerate(zip(first, weights)):
                # a row counts by what the task has learned for it
                gain = new[:, -1:] - old[:, -1:]
                rows = BLOCK_VALUES // new.shape[1]
                for at in range(0, len(new), rows):
                    own = gain[at:at + rows]
                    if own.any():
                        blocks[at * len(first) + k] = np.hstack([new[at:at + rows] * own, own])
            yield _blocks(blocks)

        parts = (texts.where(F.col("part") == number).select("words").coalesce(LEARNING_TASKS)
                 .mapInArrow(learn, "block long, sums binary").repartition("block")
                 .mapInArrow(_added, "block long, sums binary").collect())
        learned = [w.copy() for w in weights]
        for part in parts:
            at, k = divmod(part.block, len(weights))
            sums = np.frombuffer(part.sums, np.float32).reshape(-1, weights[k].shape[1] + 1)
            known = np.flatnonzero(sums[:, -1])
            learned[k][at + known] = sums[known, :-1] / sums[known, -1:]
        shared.unpersist()
        weights = learned
    return weights


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int64()),
         pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())],
        ["block", "sums"])


def _added(batches):
    """The sum of each block over all tasks."""
    sums = {}
    for batch in batches:
        for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[block] = sums.get(block, 0.0) + np.frombuffer(part.as_buffer(), np.float32).astype(float)
    yield _blocks(sums)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` by two models learned from
    the texts of the rows for which ``learn`` is true.

    Per document: ``n_tokens``, its words and one end; ``n_known``, those that
    the training texts have; ``train_tokens``, all tokens of the training texts;
    ``base_score`` by word counts with one added; ``score`` by the
    maximum-entropy model. Null texts are empty: their only token is the end.
    Without training texts every word is unknown."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    counts = staged(word_counts(docs.where("learn")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = (counts.where(F.col("n") >= COMMON_SHARE * total).toPandas()
              .sort_values(["n", "key"], ascending=[False, True]))
    keys, times = common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    width = max(LEAST_CLASSES, math.ceil(distinct ** CLASS_GROWTH))
    items = Items(keys, width)
    texts = staged(encoded(docs, spark.sparkContext.broadcast((keys, times, width)))
                   .withColumn("row", F.monotonically_increasing_id())
                   .withColumn("part", F.col("row") % ROUNDS))

    # tokens and distinct words of each item; groups hold what isn't frequent
    tokens, words = np.zeros(width ** 2), np.zeros(width ** 2)
    for r in (counts.groupBy((F.col("key") % ENDINGS % items.groups).alias("group"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()):
        tokens[items.frequent + r.group], words[items.frequent + r.group] = r.n, r.words
    top = items.group(keys[:items.frequent])
    np.subtract.at(tokens, top, times[:items.frequent])
    np.subtract.at(words, top, 1)
    tokens[:len(top)] = times[:items.frequent]
    # the mass of a group is that of its words, by their counts plus one, and of one unknown
    mass = np.ones(len(items.item) - len(top))
    own = items.by_rank[items.frequent:]
    mass[own] = times[items.frequent:] + 1
    mass[items.rest] = (tokens + words + 1)[items.frequent:] - np.bincount(
        items.item[own] - items.frequent, mass[own], items.groups)
    shares = np.zeros(len(items.item))
    shares[items.rest] = np.log10(mass[items.rest])

    place = places(texts.where("learn"), items.item, width)
    # a group can always be met by an unknown word
    bias = classed_softmax.biases((tokens + (np.arange(width ** 2) >= items.frequent))[np.argsort(place)], width)
    tree = word_tree.word_tree(mass, np.append(0, items.rest[:-1] + 1), len(items.item))
    model = Model(place[items.item], bias, tree, int(items.of(WordCodes(keys).of(None))[0]))
    weights = train(texts.where("learn"), model)
    shared = spark.sparkContext.broadcast((weights, model, shares))

    def score(batches):
        weights, model, shares = shared.value
        for batch in few_texts(batches):
            chance, words, starts = model.log10_chances(weights, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.add.reduceat(chance - shares[words], starts)), *batch.columns[2:]],
                ["row", "modelled", *batch.schema.names[2:]])

    scored = (texts.select("row", "words", "doc_id", "n_tokens", "base",
                           F.size("rare").cast("long").alias("n_rare"))
              .mapInArrow(score, "row long, modelled double, doc_id long, n_tokens long, "
                                 "base double, n_rare long"))
    found = (texts.select("row", F.explode("rare").alias("key"))
             .join(counts.where(F.col("n") < COMMON_SHARE * total), "key")
             .groupBy("row").agg(F.count("*").alias("known"),
                                 F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1)))
        .alias("base_score"),
        (F.col("modelled") + more).alias("score"))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """How probable every document is, learned from six sevenths of them
    (``held_out`` marks the others), to find boilerplate and gibberish."""
    docs = read_table(spark, base, "documents")
    return (score_texts(docs, hash_share("doc_id", 7) != 2)
            .select("doc_id", (hash_share("doc_id", 7) == 2).alias("held_out"), "n_tokens",
                    "n_known", "train_tokens", "base_score", "score"))
