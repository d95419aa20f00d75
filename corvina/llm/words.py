"""Words, shingles and their hashes for the operators that work on numpy
arrays inside tasks.

A word is a run of bytes other than blanks, tabs and line ends, A-Z in lower
case."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words that a Python worker counts or numbers before it starts anew.
CACHED_WORDS = 1_000_000
#: Word hashes remembered per Python worker. Rare words are hashed again just as fast.
CACHED_HASHES = 200_000
#: Texts that a task works on together.
BATCH_TEXTS = 256

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """``bytes.lower`` changes A-Z only, and ``bytes.split`` cuts at the ASCII
    white space only."""
    return (text or "").encode().lower().split()


def few_texts(batches):
    """Smaller batches, so that what is made of their texts takes little memory at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(at, BATCH_TEXTS)


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_HASHES:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits count."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make
    one shingle, none make none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    found = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        found = found * _FACTOR + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mixed(found))
