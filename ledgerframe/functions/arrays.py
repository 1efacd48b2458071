"""Cumulative scans over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, array_append, element_at


def running_states(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return the ``bigint`` states ``[initial, merge(initial, values[0]), ...]``.

    The result has one more element than ``values``. The array is copied at every step, so split
    long recurrences into blocks.
    """
    return aggregate(
        values,
        array(initial).cast("array<bigint>"),
        lambda acc, x: array_append(acc, merge(element_at(acc, -1), x)),
    )
