"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.plans import (
    cascades,
    catalog,
    integrity,
    loans,
    predictions,
    shares,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query_fn
        for module in (
            loans,
            shares,
            catalog,
            cascades,
            integrity,
            streams,
            predictions,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
