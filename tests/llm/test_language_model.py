"""The class-factored model against sums over all items, on rows made up for the
tests."""

import random

import numpy as np
import pytest

from corvina.llm import classed_softmax, language_model, word_tree


def test_chances_of_all_items_add_up_to_one():
    rng, width = np.random.default_rng(1), 5
    items = rng.integers(0, width ** 2, 4000)
    weights = classed_softmax.new_weights(width)
    bias = classed_softmax.biases(np.bincount(items, minlength=width ** 2), width)
    context = classed_softmax.contexts(items, np.array([0, 7, 3000]), 3)
    classed_softmax.learn(weights, bias, context)
    every = np.arange(width ** 2)
    for before, last in ((3, 3), (0, 24), (11, 7)):
        chances = 10 ** classed_softmax.log10_chances(
            weights, bias, np.stack([every * 0 + before, every * 0 + last, every]))
        assert chances.sum() == pytest.approx(1, abs=1e-5)


def test_a_step_of_learning_adds_up_its_tokens():
    rng, width = np.random.default_rng(3), 4
    context = rng.integers(0, width ** 2, (3, 500))
    bias = classed_softmax.biases(np.bincount(context[2], minlength=width ** 2), width)
    weights = classed_softmax.new_weights(width)
    classed_softmax.learn(weights, bias, context)
    node, rows, outcome = classed_softmax._choices(context, width)
    chances = np.exp(bias[node].astype(float))
    missing = np.eye(width)[outcome] - chances / chances.sum(axis=1, keepdims=True)
    gradient = np.zeros((len(weights), width))
    for row in rows:
        np.add.at(gradient, row, missing)
    seen = (gradient ** 2).sum(axis=1)
    expected = np.column_stack([gradient * (classed_softmax.PACE / np.sqrt(seen + 1))[:, None], seen])
    assert weights == pytest.approx(expected, rel=1e-3, abs=1e-3)


def test_contexts_stay_within_their_text():
    end = 9
    items = np.array([1, 2, end, end, 4, 5, 6, end])
    assert classed_softmax.contexts(items, np.array([0, 3, 4]), end).T.tolist() == [
        [9, 9, 1], [9, 1, 2], [1, 2, 9], [9, 9, 9], [9, 9, 4], [9, 4, 5], [4, 5, 6], [5, 6, 9]]


def test_items_of_like_contexts_share_a_class():
    rng, width = np.random.default_rng(2), 4
    kind = rng.permutation(np.repeat(np.arange(width), width))
    follows = np.eye(width)[kind] * 50 + rng.random((width ** 2, width))
    order = classed_softmax.item_order(follows, width)
    assert sorted(order) == list(range(width ** 2))
    assert all(len(set(group)) == 1 for group in kind[order].reshape(width, width))


def test_rare_words_count_by_their_place(spark):
    """Two made-up languages that never mix: a sentence whose rare words have
    changed places with another language's is less likely, by the model alone."""
    rng = random.Random(5)

    def text(ending, n=30):
        return " ".join(f"{rng.randrange(3000)}{ending}" if rng.random() < .5
                        else f"{'abcdef'[rng.randrange(6)]}{ending}" for _ in range(n))

    learned = [text(("xu", "yo")[i % 2]) for i in range(600)]
    one, other = text("xu").split(), text("yo").split()
    rare = [i for i in range(30) if one[i][0].isdigit() and other[i][0].isdigit()]
    mixed_one, mixed_other = list(one), list(other)
    for i in rare:
        mixed_one[i], mixed_other[i] = other[i], one[i]
    asked = [" ".join(x) for x in (one, other, mixed_one, mixed_other)]
    docs = spark.createDataFrame(list(enumerate(learned + asked)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id < 600).collect()}
    plain, mixed = [got[600], got[601]], [got[602], got[603]]
    assert sum(r.base_score for r in plain) == pytest.approx(sum(r.base_score for r in mixed))
    assert sum(r.score for r in plain) > sum(r.score for r in mixed) + 3


def test_word_tree_starts_from_shares_and_adds_up_to_one():
    mass, starts = np.array([5.0, 1, 1, 9, 3, 2, 2]), np.array([0, 3, 4])
    tree, words = word_tree.word_tree(mass, starts, 9), np.arange(9)
    weights = word_tree.new_weights(9)
    last = np.full(9, 8)
    chances = 10 ** word_tree.log10_chances(weights, tree, words, last)
    assert chances == pytest.approx([5 / 7, 1 / 7, 1 / 7, 1, 3 / 7, 2 / 7, 2 / 7, 1, 1], abs=1e-5)
    for _ in range(20):
        word_tree.learn(weights, tree, np.array([1, 5]), last[:2])
    learned = 10 ** word_tree.log10_chances(weights, tree, words, last)
    assert np.add.reduceat(learned[:7], starts) == pytest.approx([1, 1, 1], abs=1e-5)
    assert learned[1] > 0.5 and learned[5] > 0.5


def test_rare_words_of_one_ending_follow_their_neighbours(spark):
    """Made-up pairs of words that all end alike and go together: exchanged among the
    pairs, they are less likely, by the model alone."""
    rng = random.Random(7)
    pairs = [(f"{i}a-um", f"{i}b-um") for i in range(60)]

    def text(own):
        return " ".join(f"{a} {b}" for a, b in own)

    own = rng.sample(pairs, 30)
    mixed = list(zip([a for a, _ in own], [b for _, b in own[1:] + own[:1]]))
    texts = [text(rng.sample(pairs, 30)) for _ in range(400)] + [text(own), text(mixed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id < 400).collect()}
    assert got[400].base_score == pytest.approx(got[401].base_score)
    assert got[400].score > got[401].score + 10


def test_scores_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = language_model.score_texts(docs, docs.doc_id < 0).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == {
        (1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert all(r.score <= 0 for r in got)
    assert language_model.score_texts(docs.limit(0), docs.doc_id > 0).count() == 0
