"""Telling the words of a group apart by their context.

Words are numbered so that those of a group stand side by side. Each group is
halved by weight until single words are left, and every cut is a decision whose
number is that of the first word on its right. A decision starts from the weights
of both sides, so that without learning each word has its share of the group. It
adds a hashed weight for the last word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Tokens in a gradient step, and tokens scored at a time.
BATCH = 1 << 14
PACE = 0.5


class WordTree(NamedTuple):
    """``root``: first decision for each word, 0 if there is none. ``left`` and ``right``:
    the next ones after each decision. ``bias``: its log odds for the right."""

    root: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray


def word_tree(mass: np.ndarray, starts: np.ndarray, words: int) -> WordTree:
    """Decisions for groups of words of the given ``mass`` that begin at ``starts``.
    Further numbers up to ``words`` are words without a group."""
    below = np.append(0.0, np.cumsum(mass))
    root, left, right = (np.zeros(words + 1, np.int32) for _ in range(3))
    bias = np.zeros(words + 1, np.float32)
    low, high = starts, np.append(starts[1:], len(mass))
    first, parents = True, []
    while len(low):
        several = high - low > 1
        cut = np.clip(np.searchsorted(below, (below[low] + below[high]) / 2), low + 1, high - 1)
        cut = np.where(several, cut, 0)
        if first:
            root[:len(mass)] = np.repeat(cut, high - low)
            first = False
        else:
            half = len(cut) // 2
            left[parents], right[parents] = cut[:half], cut[half:]
        low, high, parents = low[several], high[several], cut[several]
        bias[parents] = np.log((below[high] - below[parents]) / (below[parents] - below[low]))
        low, high = np.concatenate([low, parents]), np.concatenate([parents, high])
    return WordTree(root, left, right, bias)


def new_weights(words: int) -> np.ndarray:
    """A weight and the squared gradients seen for each hashed feature: at least twice
    as many as there are words."""
    return np.zeros((1 << max(words, 1 << 12).bit_length(), 2), np.float32)


def _decisions(tree: WordTree, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token, decision and whether it goes right, for all decisions of some tokens."""
    token, at, found = np.arange(len(words)), tree.root[words], []
    while len(at):
        on = np.flatnonzero(at)
        token, at = token[on], at[on]
        goes_right = words[token] >= at
        found.append((token, at, goes_right))
        at = np.where(goes_right, tree.right[at], tree.left[at])
    return tuple(map(np.concatenate, zip(*found))) if found else (token, at, at > 0)


def _slots(decision: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Place of the weight of each decision after a word among ``size``, a power of two."""
    mixed = last.astype(np.uint64) * 0x9E3779B97F4A7C15
    mixed ^= decision.astype(np.uint64) * 0xC2B2AE3D27D4EB4F
    mixed *= np.uint64(0x165667B19E3779F9)
    mixed >>= np.uint64(65 - size.bit_length())
    return mixed.view(np.int64)


def log10_chances(weights: np.ndarray, tree: WordTree, words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Log10 probability of each word within its group after the ``last`` one."""
    found = np.zeros(len(words))
    for at in range(0, len(words), BATCH):
        own = words[at:at + BATCH]
        token, decision, goes_right = _decisions(tree, own)
        margin = tree.bias[decision] + weights[_slots(decision, last[at:at + BATCH][token], len(weights)), 0]
        chance = -np.log(1 + np.exp(np.minimum(np.where(goes_right, -margin, margin), 80)))
        found[at:at + BATCH] = np.bincount(token, chance, len(own)) / np.log(10)
    return found


def learn(weights: np.ndarray, tree: WordTree, words: np.ndarray, last: np.ndarray) -> None:
    """Change ``weights`` by gradient steps over words after the ``last`` ones."""
    gradient = np.zeros(len(weights), np.float32)
    for at in range(0, len(words), BATCH):
        token, decision, goes_right = _decisions(tree, words[at:at + BATCH])
        slots = _slots(decision, last[at:at + BATCH][token], len(weights))
        # single columns are read and written faster than rows of two
        weight, seen = weights[:, 0][slots], weights[:, 1][slots]
        np.add.at(gradient, slots, goes_right - 1 / (1 + np.exp(-tree.bias[decision] - weight)))
        # a weight that occurs again gets the same value again
        total = gradient[slots]
        gradient[slots] = 0
        seen = seen + total ** 2
        weights[slots, 0] = weight + total * (PACE / np.sqrt(seen + 1))
        weights[slots, 1] = seen
