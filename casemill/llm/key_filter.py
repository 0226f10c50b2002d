"""Bloom filtering to match a wide or large DataFrame against a key set without shuffling rows that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.workspace import stage

# The filter is broadcast as at most this many 64-bit words. Above ~10 keys per word it prunes less but stays correct.
MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4


class KeyBloomFilter:
    """A blocked Bloom filter on one column of a materialized DataFrame."""

    def __init__(self, keys: DataFrame, column: str):
        self._column = column
        self._word = F.pmod(
            F.xxhash64(column), F.lit(min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS))
        )
        mask1, mask2, mask3 = (
            _bit_mask(F.hash(column, F.lit(seed))) for seed in range(3)
        )
        self._bits = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
        self._words = keys.groupBy(self._word.alias("_filter_word")).agg(
            F.bit_or(self._bits).alias("_filter_bits")
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus about 1% of the other rows as false positives."""
        return self._join(df, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word, bits = (self._words[name] for name in self._words.columns)
        has_all_bits = (self._word == word) & (
            bits.bitwiseAND(self._bits) == self._bits
        )
        return df.join(F.broadcast(self._words), has_all_bits, how)


def _bit_mask(hash_value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hash_value, F.lit(64))
    )


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame, column: str) -> DataFrame:
    """Run an exact anti join that shuffles only the rows passing a Bloom filter. ``df`` is scanned twice."""
    keys_df = stage(exclude_df.select(column))
    bloom_filter = KeyBloomFilter(keys_df, column)
    candidates_df = bloom_filter.possible(df)
    return bloom_filter.impossible(df).union(
        candidates_df.join(
            keys_df, candidates_df[column].eqNullSafe(keys_df[column]), "left_anti"
        )
    )
