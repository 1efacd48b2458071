"""Incremental merging of a micro-batch with stored rows, limited to the keys in the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from ledgerframe.sources.store import TableStore


def get_matching_stored_rows(
    store: TableStore, table: str, batch_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``batch_df``, which has the same columns."""
    if table not in store.published:
        return batch_df.limit(0)
    return store.lookup(table, batch_df.select(*key_columns)).select(batch_df.columns)


def add_to_totals(
    store: TableStore, table: str, deltas_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return new totals for the keys in ``deltas_df``, adding non-key columns to stored values."""
    sum_exprs = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in deltas_df.dtypes
        if name not in key_columns
    )
    return (
        deltas_df.union(get_matching_stored_rows(store, table, deltas_df, key_columns))
        .groupBy(*key_columns)
        .agg(*sum_exprs)
    )


def build_changelog(
    store: TableStore,
    table: str,
    batch_df: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
) -> DataFrame:
    """Return inserted or updated rows with ``sign`` 1, and the rows they replace with ``sign`` -1.

    Both ``batch_df`` and ``table`` must have one row per key. Stale and duplicate rows are
    dropped, so totals can be maintained by summing the signed rows.
    """
    if table not in store.published:
        return batch_df.withColumn("sign", lit(1))
    version = struct(
        *order_columns,
        *(
            name
            for name in batch_df.columns
            if name not in (*key_columns, *order_columns)
        ),
    )
    stored_df = get_matching_stored_rows(store, table, batch_df, key_columns).select(
        *key_columns, version.alias("old")
    )
    return (
        batch_df.select(*key_columns, version.alias("new"))
        .join(stored_df, list(key_columns), "left")
        .where("old IS NULL OR new > old")
        .selectExpr(*key_columns, "posexplode(array(old, new)) AS (is_new, version)")
        .where("version IS NOT NULL")
        .selectExpr(*key_columns, "version.*", "2 * is_new - 1 AS sign")
        .select(*batch_df.columns, "sign")
    )
