"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of one table holds a bit mask of languages. Asking for an n-gram
reads a few slots and keeps the bits that all of them share: every language
that contains the n-gram, at once. A text belongs to the language with the most
n-grams, after taking off those expected by false positives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.staging import hash_share, staged
from corvina.llm.words import mixed
from corvina.sources.tables import read_table

GRAM = 4
#: A language contains an n-gram from this share of its n-grams on. It also
#: bounds the model: no language can have more than 1 / LEAST_SHARE of them.
LEAST_SHARE = 2e-5
#: ... and only if no other language uses it this many times as often.
TIMES_RARER = 20
SLOT_HASHES = 3
SLOTS_PER_GRAM = 8
UNDETERMINED = "und"
#: Distinct n-grams a task holds before it sends its counts on.
HELD_GRAMS = 2_000_000


def grams(text: str | None) -> np.ndarray:
    """Hashes of all runs of four letters, also over the edge of a word; empty
    for a text without a letter. ASCII other than letters counts as blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    if points.size and points.max() >= 128:
        letter = np.fromiter(map(str.isalpha, map(chr, distinct := np.unique(points))), bool)
        letter = letter[np.searchsorted(distinct, points)]
    else:
        letter = (points >= 97) & (points <= 122)
    if not letter.any():
        return np.empty(0, np.uint64)
    points = np.concatenate([[0], np.where(letter, points, 0), [0]]).astype(np.uint64)
    # runs of blanks count as one
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    points = np.concatenate([points, np.zeros(max(0, GRAM - len(points)), np.uint64)])
    found = np.zeros(len(points) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        found = found * np.uint64(0x100000001B3) + points[i:len(points) - GRAM + 1 + i]
    return mixed(found)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots``: language masks, one row of bytes each; ``false_rate``: the
    chance by language that an n-gram it lacks passes for one it has."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    def _at(self, found: np.ndarray):
        for i in range(SLOT_HASHES):
            yield (mixed(found + np.uint64(i)) % np.uint64(len(self.slots))).astype(np.int64)

    def enter(self, language: int, found: np.ndarray) -> None:
        for at in self._at(found):
            self.slots[at, language // 8] |= np.uint8(1 << language % 8)

    def contained(self, found: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language contains."""
        masks = np.bitwise_and.reduce([self.slots[at] for at in self._at(found)])
        bits = np.arange(256)[:, None] >> np.arange(8) & 1
        return np.concatenate([np.bincount(masks[:, i], minlength=256) @ bits
                               for i in range(masks.shape[1])])[:len(self.languages)]

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language of the text and its share of what all languages have.
        Ties go to the first language by name."""
        found = grams(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        true = (self.contained(found) - len(found) * self.false_rate) / (1 - self.false_rate)
        true = np.maximum(true, 0)
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / true.sum()) if true.any() else 0.0


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each language of ``lang`` has each n-gram, over all rows."""
    def count(batches):
        held: dict[str, list] = {}
        size = 0

        def totals():
            for lang, parts in held.items():
                values = np.concatenate([p[0] for p in parts])
                distinct, at = np.unique(values, return_inverse=True)
                n = np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield lang, distinct, n

        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                by_lang.setdefault(lang, []).append(grams(text.as_py()))
            for lang, parts in by_lang.items():
                part = np.unique(np.concatenate(parts), return_counts=True)
                held.setdefault(lang, []).append(part)
                size += len(part[0])
            if size > HELD_GRAMS:
                held = {lang: [(found, n)] for lang, found, n in totals()}
                size = sum(len(parts[0][0]) for parts in held.values())
                if size > HELD_GRAMS // 2:
                    yield from rows(totals())
                    held, size = {}, 0
        yield from rows(totals())

    def rows(found):
        for lang, values, n in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(values.view(np.int64)),
                 pa.array(n)], ["lang", "gram", "n"])

    return (docs.where("lang is not null").select("lang", "text")
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Filter learned from ``text`` and ``lang``; rows with neither are
    skipped. The driver holds at most 1 / LEAST_SHARE n-grams a language."""
    counts = staged(gram_counts(docs))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = (counts.join(F.broadcast(totals), "lang")
              .select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
              .where(F.col("share") >= LEAST_SHARE))
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    kept = (shares.join(most, "gram").where(F.col("share") * TIMES_RARER >= F.col("most"))
            .select("lang", "gram").toPandas())
    languages = sorted(kept["lang"].unique())
    most_grams = kept.groupby("lang").size().max() if languages else 1
    slots = np.zeros((int(most_grams) * SLOTS_PER_GRAM, max(1, -(-len(languages) // 8))), np.uint8)
    model = LanguageFilter(languages, slots, np.zeros(len(languages)))
    for i, lang in enumerate(languages):
        model.enter(i, kept.loc[kept["lang"] == lang, "gram"].to_numpy().view(np.uint64))
        model.false_rate[i] = (slots[:, i // 8] >> (i % 8) & 1).mean() ** SLOT_HASHES
    return model


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every row's whole ``text``.

    A null text and one without a letter are ``und`` with score 0. Columns
    other than ``doc_id`` and ``text`` are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [shared.value.decide(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them and the
    language their source states; ``held_out`` marks the others."""
    docs = read_table(spark, base, "documents")
    model = learn_languages(docs.where(hash_share("doc_id", 3) != 1))
    return (identify(docs, model)
            .select("doc_id", (hash_share("doc_id", 3) == 1).alias("held_out"), "lang_pred",
                    "score"))
