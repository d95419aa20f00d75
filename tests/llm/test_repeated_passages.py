"""Removal of repeated passages, and the index behind it, against plain versions."""

import random

import numpy as np
import pytest

from corvina.llm import repeated_passages
from corvina.llm.repeated_passages import without_repeated_passages
from corvina.llm.text_index import WaveletTree, WordIndex


def plain_removal(rows, size=20):
    """Words left of every (doc_id, text), by the first place of each window."""
    words = {i: (text or "").encode().split() for i, text in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), (i, at))
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - size + 1)
                if first[tuple(own[at:at + size])] < (i, at) for k in range(size)}
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def _texts(rng):
    def prose(n, vocabulary=3000):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    notice, passages = prose(16), [prose(rng.randrange(20, 90)) for _ in range(8)]
    texts = [None, "", " \n", "a", "word " * 3000, "a b " * 300, "x y z " * 9, "é 漢字 ß " * 30]
    for _ in range(150):
        parts = [prose(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            parts += [passage[rng.randrange(5):], prose(rng.randrange(30)), notice]
        texts.append(rng.choice([" ", "\n", "\t "]).join(w for part in parts for w in part))
    texts += [rng.choice(texts[8:]) for _ in range(40)] + [" ".join(prose(60, 2)) for _ in range(5)]
    return texts


@pytest.mark.parametrize("common", [False, True])
def test_removal_equals_the_plain_version(spark, monkeypatch, common):
    if common:
        monkeypatch.setattr(repeated_passages, "COMMON_COUNT", 20)
        monkeypatch.setattr(repeated_passages, "LEAST_HELD", 1)
        monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 500)
    texts = _texts(random.Random(8))
    rows = list(enumerate(texts))
    random.Random(9).shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start long").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(docs).collect()}
    wanted = plain_removal(rows)
    assert got == wanted and sum(n for _, n, _ in wanted.values()) > 5000
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    a, b = (" ".join(f"{sign}{i}" for i in range(30)) for sign in "ab")
    rows = [(1, a), (1, a), (None, b), (2, b), (None, None), (3, a + " " + b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in without_repeated_passages(docs).collect())
    assert got == [(0, 0, 0), (0, 30, 0), (1, 30, 0), (1, 30, 0), (2, 30, 30), (3, 60, 60)]


def test_index_counts_and_finds_repeats():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 37, 1000)
    tree = WaveletTree(values, 36)
    symbol, at = rng.integers(0, 37, 500), rng.integers(0, 1001, 500)
    assert tree.rank(symbol, at).tolist() == [(values[:i] == s).sum() for s, i in zip(symbol, at)]
    texts = [rng.integers(0, 3, n).astype(np.uint64) for n in (50, 1, 0, 200, 7)]
    index = WordIndex(texts)
    places = [(int(s) + i, tuple(t[i:i + 6])) for s, t in zip(index.starts, texts) for i in range(len(t) - 5)]
    start, first = index.repeats(np.array([p + 6 for p, _ in places]), 6)
    firsts, counts = {}, {}
    for place, words in places:
        firsts.setdefault(words, place)
        counts[words] = counts.get(words, 0) + 1
    assert dict(zip(start.tolist(), first.tolist())) == {p: firsts[w] for p, w in places if counts[w] > 1}
