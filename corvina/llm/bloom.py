"""Bloom filters built and asked with Spark SQL functions only.

A filter is one array of 64-bit words, made by an aggregation on the executors
and inlined into the asking query as a scalar subquery, so asking needs no
join. Its size follows from the number of keys it was sized for."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvina.llm.staging import staged

BITS_PER_KEY = 12
HASHES = 6


@dataclass(frozen=True)
class BloomFilter:
    """``words`` holds one row with the array ``words``; ``seed`` keeps the
    false positives of several filters over the same keys apart."""

    words: DataFrame
    size: int
    seed: int

    def has(self, key: Column) -> Column:
        """Whether ``key`` may be in the filter; false is certain."""
        words = self.words.scalar()
        asked = [_position(key, self.seed, i, self.size) for i in range(HASHES)]
        bits = [F.get(words, _word(at)).bitwiseAND(_bit(at)) != 0 for at in asked]
        return reduce(Column.__and__, bits)


def _position(key: Column, seed: int, i: int, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed * HASHES + i), key), F.lit(64 * size))


def _word(position: Column) -> Column:
    return F.shiftright(position, 6).cast("int")


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))


def bloom_filter(keys: DataFrame, key: str, count: int, seed: int = 0,
                 max_words: int | None = None) -> BloomFilter:
    """Filter of the column ``key``, sized for ``count`` distinct keys, at most
    ``max_words`` words long (more keys then only mean more false positives).
    A null key isn't entered."""
    size = max(1, -(-count * BITS_PER_KEY // 64))
    size = min(size, max_words or size)
    at = F.col("at")
    set_bits = (keys.where(F.col(key).isNotNull())
                .select(F.explode(F.array(*[_position(F.col(key), seed, i, size)
                                            for i in range(HASHES)])).alias("at"))
                .select(_word(at).cast("long").alias("id"), _bit(at).alias("bits")))
    blank = keys.sparkSession.range(size).select("id", F.lit(0).cast("long").alias("bits"))
    words = (set_bits.union(blank).groupBy("id").agg(F.bit_or("bits").alias("bits"))
             .agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("all"))
             .select(F.col("all.bits").alias("words")))
    return BloomFilter(staged(words), size, seed)
