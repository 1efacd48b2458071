"""Skew-aware aggregations and joins with a bounded number of rows per task.

Spark sizes tasks by compressed bytes, which expand considerably in a hash table or sort, and
splits a hot key only once it is very large. This module derives the task count from the row
count and salts hot keys, splitting them into slices (salt buckets) spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerframe.operators.keyed import repartition_by_key, summarize

ROWS_PER_TASK = 500_000
SLICE = "_slice"

# Skip repartitioning for tables that need at most this many tasks.
_FEW_TASKS = 4
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 50
# Slices can hash to the same task. A few full-size ones would double its row count, so shrink
# them by this factor to balance the load.
_THINNING = 8


def sample(rows: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys, meaning those that exceed one slice."""
    return rows.sample(_SAMPLES_PER_SLICE * _SLICES_PER_TASK / ROWS_PER_TASK, seed=0)


class SkewAwarePartitioning:
    """Partition ``rows`` by ``key``, salting hot keys. ``row_count`` may be an upper bound.

    Hot keys are detected by sampling, which affects only row placement, never results. If ``rows``
    is expensive to compute, pass a sample of its source as ``sampled``.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        row_count: int | None = None,
        sampled: DataFrame | None = None,
    ):
        self._key = list(key)
        self._types = [field.dataType for field in rows.select(*key).schema]
        self._tasks = math.ceil(
            (rows.count() if row_count is None else row_count) / ROWS_PER_TASK
        )
        # Strings that are equal under a collation may have different hashes.
        self.is_cut = (
            self._tasks > _FEW_TASKS and "collate" not in rows.schema.simpleString()
        )
        sampled = sample(rows.select(*key)) if sampled is None else sampled
        self._frequent = self._slices_by_digest(sampled) if self.is_cut else {}
        # Without hot keys, Spark would constant-fold the salt and lose track of the partitioning.
        self.columns = [*key, SLICE] if self._frequent else list(key)

    def cut(self, rows: DataFrame, *by: Column | str) -> DataFrame:
        """Salt and partition by :attr:`columns`. Rows with the same key and ``by`` share a salt."""
        if self._frequent:
            salt = when(self.is_frequent(), pmod(F.hash(*by), self._count())).otherwise(
                0
            )
            rows = rows.withColumn(SLICE, salt)
        return self._spread(rows)

    def join(
        self, salted: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join ``lookup`` on the key without reshuffling ``salted``."""
        if self._frequent:
            all_salts = explode(sequence(lit(0), self._count() - 1))
            lookup = lookup.withColumn(SLICE, all_salts)
        return salted.join(self._spread(lookup), self.columns, how)

    def combine(
        self, salted: DataFrame, *aggregates: Column, per: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate ``salted`` by the key and any additional grouping columns in ``per``.

        Aggregation runs in two stages: per slice, then per key. Each aggregate must therefore be
        aliased to its input column name and able to merge its own results, like sum or min.
        """
        if self._frequent:
            partial_aggs = salted.groupBy(*self.columns, *per).agg(*aggregates)
            salted = repartition_by_key(partial_aggs, *self._key, at_least=self._tasks)
        return salted.groupBy(*self._key, *per).agg(*aggregates)

    def summarize(
        self, salted: DataFrame, *aggregates: Column, per: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`combine`, but in a separate stage from a :meth:`join` back to ``salted``."""
        if not self.is_cut:
            return summarize(salted, [*self._key, *per], *aggregates)
        recomputed_keys = {name: greatest(name, name) for name in self._key}
        return self.combine(salted, *aggregates, per=per).withColumns(recomputed_keys)

    def is_frequent(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return (
            self._digest().isin(list(self._frequent)) if self._frequent else lit(False)
        )

    def _count(self) -> Column:
        counts = create_map(
            *(lit(value) for pair in self._frequent.items() for value in pair)
        )
        return when(self.is_frequent(), counts[self._digest()]).otherwise(1)

    def _digest(self) -> Column:
        key_fields = zip(self._key, self._types, strict=True)
        return xxhash64(
            *(col(name).try_cast(data_type) for name, data_type in key_fields)
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        return (
            repartition_by_key(rows, *self.columns, at_least=self._tasks)
            if self.is_cut
            else rows
        )

    def _slices_by_digest(self, sampled: DataFrame) -> dict[int, int]:
        """Map each hot key's hash to its slice count. There are at most a few hot keys per task."""
        num_slices = ceil(count("*") * _THINNING / _SAMPLES_PER_SLICE).alias("slices")
        slice_counts = sampled.groupBy(self._digest()).agg(num_slices)
        return dict(slice_counts.where(col("slices") > _THINNING).collect())
