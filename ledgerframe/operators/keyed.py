"""Skew-resistant aggregations and joins by key, which never send a hot key to a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.scratch import broadcast_if_small, materialize

_COPIES_PER_CHUNK = 100_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def summarize(df: DataFrame, key_cols: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by key next to a join on the same key. Without aggregates, return distinct keys.

    Spark lets a join and an aggregation on the same key share a shuffle, which can prevent adaptive
    execution from splitting a skewed join partition. Recomputing the key before and after the
    aggregation separates the two, at the cost of shuffling the already aggregated rows.
    """
    recomputed_keys = {name: greatest(name, name) for name in key_cols}
    df = df.withColumns(recomputed_keys)
    aggregated = (
        df.groupBy(*key_cols).agg(*aggregates)
        if aggregates
        else df.select(*key_cols).distinct()
    )
    return aggregated.withColumns(recomputed_keys)


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's latest row by ``order_cols``, with ``aggregates`` over all its rows.

    Nulls sort lowest. This is an aggregation, not a window, so each task emits one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_row"), *aggregates
    )
    aggregate_cols = latest.columns[len(key_cols) + 1 :]
    return latest.select(
        *(name if name in key_cols else f"_row.{name}" for name in df.columns),
        *aggregate_cols,
    )


def flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``keys`` on all of its columns.

    Nulls never match, and duplicate keys do not duplicate rows.
    """
    lookup = broadcast_if_small(keys.distinct()).withColumn(flag_col, lit(True))
    joined = df.join(lookup, keys.columns, "left")
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def repartition_by_key(df: DataFrame, *key_cols: str, at_least: int = 0) -> DataFrame:
    """Repartition by a unique key before a step that multiplies the row count or per-row cost.

    Adaptive execution sizes partitions by their bytes before that step and would leave far too
    few. The partition count is kept above the session's setting, as Spark optimizes away a
    repartition that matches the previous shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    configured_partitions = max(
        int(spark.conf.get(name, str(cores))) for name in _PARTITION_SETTINGS
    )
    return df.repartition(max(configured_partitions + cores, at_least), *key_cols)


def repeat_rows(df: DataFrame, times: Column, key_col: str) -> DataFrame:
    """Repeat each row ``times`` times, possibly across many tasks. ``key_col`` must be unique."""
    chunks = (
        df.withColumn("_times", times)
        .where("_times > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, _times - 1, {_COPIES_PER_CHUNK}L)) AS _offset"
        )
    )
    chunk_size = f"CAST(least({_COPIES_PER_CHUNK}, _times - _offset) AS int)"
    copies = explode(array_repeat(lit(0), expr(chunk_size)))
    return (
        repartition_by_key(chunks, key_col, "_offset")
        .withColumn("_copy", copies)
        .select(df.columns)
    )


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], result_col: str
) -> DataFrame:
    """Number all rows from 1 by the unique ``order_cols``, without a single-partition sort.

    Sorted range partitions are numbered independently and then offset by the row counts of the
    preceding partitions. Only those counts, one per partition, are collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(position_cols)).frame
    partition_stats = indexed.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    offsets, next_number = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_id))
        next_number += row_count
    offsets_df = create_literal_table(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    joined = indexed.join(broadcast(offsets_df), "_range")
    return joined.select(*df.columns, expr("_id + _shift").alias(result_col))
