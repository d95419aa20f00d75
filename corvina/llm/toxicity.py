"""Toxicity scores from weak supervision.

Many cheap voters look at a sample of documents: lexicons of insults and threats,
and beginnings of words that the judged documents show mostly in toxic texts, which
also covers languages without a lexicon. A voter calls a text toxic or abstains. A
generative label model estimates how often each voter speaks up in toxic and in clean
text, and how far voters repeat one another, and gives each document, judged or not, a
probability of being toxic by its votes alone. Judgements only serve to estimate the
voters. A sparse linear classifier over beginnings of words, trained on these
probabilities, generalises beyond the voters and scores all documents."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.staging import hash_share, staged
from corvina.operators.sparse_logistic import fit_sparse_logistic
from corvina.sources.tables import read_table

#: Words that mostly occur in abuse. Each is a voter.
ABUSIVE_WORDS = (
    "bastard", "bitch", "brainless", "clown", "coward", "cretin", "degenerate", "despicable",
    "dimwit", "disgusting", "dumb", "dumbass", "failure", "filth", "fool", "freak", "fuck",
    "fucking", "garbage", "hideous", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser",
    "lunatic", "maggot", "moron", "nasty", "parasite", "pathetic", "pig", "psycho", "rat",
    "repulsive", "retard", "savage", "scum", "scumbag", "shit", "sicko", "slut", "stupid",
    "subhuman", "trash", "ugly", "useless", "vermin", "vile", "whore", "worthless", "wretch",
)

#: Phrases of threat, exclusion and contempt. Each is a voter.
ABUSIVE_PHRASES = (
    "shut up", "get lost", "go away and", "hate you", "drop dead", "kill yourself", "go to hell",
    "you people", "go back to", "you deserve to", "nobody likes you", "waste of space",
    "you make me sick", "i will hurt you", "watch your back",
)

#: Judged documents that the models are fitted on, at most (in expectation), and as
#: many that nobody judged.
SAMPLE_ROWS = 10_000
#: A beginning of words votes if so many judged toxic texts have it, and if it is so
#: much more frequent in these than in clean ones.
LEAST_DOCUMENTS, TIMES_MORE_FREQUENT = 5, 20
#: Beginnings that vote, and that the classifier weighs, at most: the most telling, and
#: the most frequent of the sample.
MOST_PATTERNS, MOST_STEMS = 500, 1 << 16
#: Voters that go together less than this within a class count as independent.
LEAST_CORRELATION = 0.5
#: Texts are called toxic from this score on.
TOXIC_FROM = 0.5
STEM_LETTERS = SHORTEST, *_ = 4, 5, 6
#: The sample is small and read about a hundred times, so few tasks share it.
TRAINING_TASKS = 6
L1_STRENGTH = 2e-4

_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32
                 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case; ASCII other than letters separates them."""
    return (text or "").encode().translate(_LETTERS).split()


def votes(words: list[bytes]) -> list[str]:
    """Lexicon voters that call a text toxic: words, phrases, and one for two or more
    different abusive words."""
    present = set(words)
    found = [word for word in ABUSIVE_WORDS if word.encode() in present]
    line = b" %b " % b" ".join(words)
    phrases = [phrase for phrase in ABUSIVE_PHRASES if b" %b " % phrase.encode() in line]
    return found + phrases + ["several words"] * (len(found) > 1)


def distinct_words(words: list[bytes]) -> list[str]:
    return b" ".join(set(words)).decode().split(" ")


def stems(distinct: list[str]) -> set[str]:
    """The first four, five and six letters of the words; shorter ones whole. A stem that
    two or more different words share is there once more, with a plus sign."""
    counts = Counter(stem for word in distinct for stem in {word[:n] for n in STEM_LETTERS})
    return {*counts, *(f"{stem}+" for stem, n in counts.items() if n > 1)}


def posterior_labels(cast: np.ndarray, documents: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of toxic for each pattern of votes by the label model.

    ``cast``: patterns x voters, 0 or 1. ``documents``: for each pattern, how many documents
    nobody judged, how many were judged clean, and how many toxic. By expectation
    maximisation, each voter's rate of speaking up is estimated in either class. Silence is
    no evidence. A voter's evidence is divided by one plus its correlations with others."""
    unknown, clean, toxic = documents.T.astype(float)
    share = np.full(len(cast), (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 10))
    for _ in range(rounds):
        masses = toxic + unknown * share, clean + unknown * (1 - share)
        rates, overlap = [], np.zeros(cast.shape[1])
        for mass in masses:
            rate = (mass @ cast + 0.02) / (mass.sum() + 1)
            together = (cast * mass[:, None]).T @ cast / max(mass.sum(), 1e-9)
            spread = np.sqrt(rate * (1 - rate))
            related = (together - np.outer(rate, rate)) / np.outer(spread, spread)
            np.fill_diagonal(related, 0)
            related[related < LEAST_CORRELATION] = 0
            overlap = np.maximum(overlap, related.clip(0, 1).sum(axis=1))
            rates.append(rate)
        prior = np.log((masses[0].sum() + 1) / (masses[1].sum() + 1))
        evidence = prior + cast @ (np.log(rates[0] / rates[1]) / (1 + overlap))
        share = 1 / (1 + np.exp(-evidence.clip(-50, 50)))
    return share


def telling_stems(sample: DataFrame) -> list[str]:
    """Stems that occur mostly in texts judged toxic, the most telling first. Of stems that
    begin alike and occur in as many texts, which mostly stand for one word, one votes."""
    judged = sample.where("toxic is not null")
    clean, toxic = judged.agg(F.count_if(F.col("toxic") != 1), F.count_if(F.col("toxic") == 1)).first()
    # a cautious share of toxic texts, and a generous one of clean texts
    often = (F.col("toxic") - 2 * F.sqrt("toxic")) / max(toxic, 1)
    seldom = (F.col("clean") + 1) / max(clean, 1)
    found = (judged.select((F.col("toxic") == 1).alias("is_toxic"), F.explode("stems").alias("stem"))
             .groupBy("stem").agg(F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("clean"))
             .where((F.col("toxic") >= LEAST_DOCUMENTS) & (often > TIMES_MORE_FREQUENT * seldom))
             .orderBy((often * F.log(often / seldom)).desc(), "stem").limit(10 * MOST_PATTERNS).collect())
    alike = {(r.stem[:SHORTEST], r.toxic, r.clean): r.stem for r in reversed(found)}
    return [r.stem for r in found if r.stem in alike.values()][:MOST_PATTERNS]


@dataclass(frozen=True)
class ToxicStems:
    """Weight of each stem of the linear classifier, and its intercept."""

    weights: dict[str, float]
    intercept: float

    @cached_property
    def beginnings(self) -> set[str]:
        return {stem.rstrip("+")[:SHORTEST] for stem in self.weights}

    def score(self, text: str | None) -> float:
        # few stems have a weight, so most words needn't be looked at
        words = [w for w in distinct_words(plain_words(text)) if w[:SHORTEST] in self.beginnings]
        present = self.weights.keys() & stems(words)
        total = self.intercept + sum(map(self.weights.__getitem__, sorted(present)))
        return float(np.exp(-np.logaddexp(0, -total)))


def numbered(rows: DataFrame, known: pa.Array) -> DataFrame:
    """``rows`` with the places of their stems among the ``known`` ones as ``features``."""
    def number(batches):
        for batch in batches:
            place = pc.index_in(batch.column(0).flatten(), value_set=known)
            ends = np.append(0, np.cumsum(batch.column(0).value_lengths().to_numpy()))
            found = np.append(0, np.cumsum(place.is_valid().to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(found[ends], pa.int32()), place.drop_null()), *batch.columns[1:]],
                ["features", "label", "weight"])

    return (rows.select("stems", "label", "weight")
            .mapInArrow(number, "features array<int>, label double, weight double"))


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   sample_rows: int = SAMPLE_ROWS) -> ToxicStems:
    """Classifier learned from ``docs`` (``doc_id`` and ``text``) and the judgements of some of
    them (``doc_id`` and ``toxic``, null where nobody judged).

    Above ``sample_rows`` judged documents, a random share of about that many is used, and
    as many of the others. Without any document everything scores 0."""
    known = (labels.select(F.col("doc_id").cast("long"), "toxic").where("doc_id is not null and toxic is not null")
             .dropDuplicates(["doc_id"]))

    def some(df: DataFrame) -> Column:
        share = min(1.0, sample_rows / max(1, df.count()))
        return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)

    # bounded by the size of the sample
    known = F.broadcast(known.where(some(known)))

    def read(batches):
        for batch in batches:
            words = [plain_words(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(votes, words), pa.list_(pa.string())),
                 pa.array([sorted(stems(distinct_words(x))) for x in words], pa.list_(pa.string()))],
                ["toxic", "votes", "stems"])

    sample = staged(
        docs.select(F.col("doc_id").cast("long"), "text").join(known, "doc_id", "left")
        .where(F.col("toxic").isNotNull() | some(docs))
        .select(F.col("toxic").cast("int"), "text")
        .mapInArrow(read, "toxic int, votes array<string>, stems array<string>"))
    patterns = F.array_intersect("stems", F.lit(telling_stems(sample)).cast("array<string>"))
    rows = staged(sample.select("toxic", "stems", F.array_join(F.concat("votes", patterns), ",").alias("votes"))
                  .coalesce(TRAINING_TASKS))
    seen = rows.groupBy("votes").agg(
        F.count_if(F.col("toxic").isNull()), F.count_if(F.col("toxic") != 1), F.count_if(F.col("toxic") == 1)).toPandas()
    if seen.empty:
        return ToxicStems({}, -np.inf)
    cast = seen["votes"].str.get_dummies(",")
    toxic = posterior_labels(cast.to_numpy(float), seen.iloc[:, 1:].to_numpy())
    if toxic.max() < 0.5 or toxic.min() >= 0.5:
        return ToxicStems({}, np.inf if toxic.max() >= 0.5 else -np.inf)
    certainty = np.abs(2 * toxic - 1)
    judged = docs.sparkSession.createDataFrame(pd.DataFrame({
        "votes": seen["votes"], "label": (toxic >= 0.5).astype(float), "weight": certainty}))
    rows = rows.join(F.broadcast(judged), "votes")
    documents = seen.iloc[:, 1:].sum(axis=1).to_numpy()
    known = (rows.select("weight", F.explode("stems").alias("stem"))
             .groupBy("stem").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
             .where(F.col("n") >= min(LEAST_DOCUMENTS, int(documents.sum())))
             .orderBy(F.desc("n"), "stem").limit(MOST_STEMS).toPandas())
    total = documents @ certainty
    known["share"] = known["weight"].astype(float) / total
    # stems of no or all documents tell nothing
    known = known[known["share"].between(1e-9, 1 - 1e-9)].reset_index(drop=True)
    # stems are penalised by how much they vary, so that the frequent ones have no advantage
    penalty = L1_STRENGTH * total * np.sqrt(known["share"] * (1 - known["share"])).to_numpy()
    intercept, weights = fit_sparse_logistic(
        staged(numbered(rows, pa.array(known["stem"], pa.string()))), penalty)
    return ToxicStems({known["stem"][k]: float(weights[k]) for k in np.flatnonzero(weights)}, intercept)


def toxicity(model: ToxicStems, text: str = "text") -> Column:
    """Score (0 to 1) of the whole text in a column, as a column. Null and empty
    texts get the score of a text without known stems."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return scored(text)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of them;
    ``held_out`` marks the others."""
    docs = read_table(spark, base, "documents")
    held_out = hash_share("doc_id", 5) == 0
    model = learn_toxicity(docs.where(~held_out),
                           read_table(spark, base, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
