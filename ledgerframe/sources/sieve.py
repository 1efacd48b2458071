"""Bloom filtering for selective joins of a large table with a key set too large to broadcast.

A Bloom filter of the keys is broadcast instead, and only the rows that pass it are shuffled into
the exact join. The filter has no false negatives, so it never affects results, and its size never
exceeds the session's broadcast threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerframe.session import get_broadcast_threshold
from ledgerframe.sources.scratch import SizedCheckpoint

# Each key sets three bits in one 64-bit word. Above the maximum load, false positives would let
# most rows through.
_KEYS_PER_WORD = 6
_MAX_KEYS_PER_WORD = 32
_WORD_ROW_BYTES = 24

_MAY_MATCH_COLUMN = "_passes"


@dataclass(frozen=True)
class BloomFilter:
    """A filter built from the ``theirs`` columns of ``keys`` and probed with the ``own`` columns."""

    keys: SizedCheckpoint
    theirs: Sequence[Column | str]
    own: Sequence[Column | str]

    def helps(self, df: DataFrame) -> bool:
        """Return whether the filter is needed, can be broadcast, and hashes both sides alike."""
        if self.keys.is_small or self.keys.rows > self._words() * _MAX_KEYS_PER_WORD:
            return False
        sides = df.select(*self.own), self.keys.frame.select(*self.theirs)
        probe_types, build_types = (
            [dtype for _, dtype in side.dtypes] for side in sides
        )
        return probe_types == build_types and not any(
            "collate" in dtype for dtype in probe_types
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` for an inner or semi join with the keys, if filtering is beneficial."""
        return (
            _flag_possible_matches(df, [self])
            .where(_MAY_MATCH_COLUMN)
            .drop(_MAY_MATCH_COLUMN)
            if self.helps(df)
            else df
        )

    def _words(self) -> int:
        max_words = (
            get_broadcast_threshold(self.keys.frame.sparkSession) // _WORD_ROW_BYTES
        )
        return min(max_words, math.ceil(self.keys.rows / _KEYS_PER_WORD))

    def place(self, key_hash: Column) -> tuple[Column, Column]:
        """Return the word index and bit mask for a key's hash."""
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in (0, 6, 12)
        )
        masks = (
            call_function("shiftleft", one, position) for position in bit_positions
        )
        word_index = pmod(shiftright(key_hash, 18), self._words())
        return word_index, reduce(lambda left, right: left.bitwiseOR(right), masks)


# A Bloom filter on the join keys, paired with a function that applies the left or anti join.
Lookup = tuple[BloomFilter, Callable[[DataFrame], DataFrame]]


def apply_lookups(df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Apply independent left or anti joins. Rows rejected by all Bloom filters skip the shuffle."""
    bloom_filters = []
    filtered_joins = []
    unfiltered_joins = []
    for bloom_filter, join in lookups:
        if bloom_filter.helps(df):
            bloom_filters.append(bloom_filter)
            filtered_joins.append(join)
        else:
            unfiltered_joins.append(join)
    if bloom_filters:
        flagged_df = _flag_possible_matches(df, bloom_filters)
        df = flagged_df.where(_MAY_MATCH_COLUMN).drop(_MAY_MATCH_COLUMN)
        for join in filtered_joins:
            df = join(df)
        unmatched_df = flagged_df.where(~col(_MAY_MATCH_COLUMN)).drop(_MAY_MATCH_COLUMN)
        df = df.unionByName(unmatched_df, allowMissingColumns=True)
    for join in unfiltered_joins:
        df = join(df)
    return df


def _flag_possible_matches(
    df: DataFrame, bloom_filters: Sequence[BloomFilter]
) -> DataFrame:
    """Add a boolean column indicating whether each row passes any of the Bloom filters."""
    df = df.withColumn(_MAY_MATCH_COLUMN, lit(False))
    for bloom_filter in bloom_filters:
        word_index, mask = bloom_filter.place(xxhash64(*bloom_filter.theirs))
        bitset_df = bloom_filter.keys.frame.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        # Hash before the join, since a join condition would recompute the hash on every use.
        df = df.withColumn("_digest", xxhash64(*bloom_filter.own))
        word_index, mask = bloom_filter.place(col("_digest"))
        may_match = col(_MAY_MATCH_COLUMN) | col("_bits").bitwiseAND(mask).eqNullSafe(
            mask
        )
        df = df.join(broadcast(bitset_df), word_index == col("_word"), "left")
        df = df.withColumn(_MAY_MATCH_COLUMN, may_match).drop(
            "_digest", "_word", "_bits"
        )
    return df
