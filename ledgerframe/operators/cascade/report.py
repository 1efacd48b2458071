"""Reports that list and count the rows affected by a cascade, per table and foreign key."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from ledgerframe.operators.cascade.cascades import AFFECTED, CascadeResult
from ledgerframe.operators.cascade.descent import THROUGH
from ledgerframe.operators.catalog.key_values import KeyValueEncoder
from ledgerframe.operators.catalog.schema import ForeignKey
from ledgerframe.operators.keyed import union_all
from ledgerframe.sources.database import Tables, create_literal_table
from ledgerframe.sources.scratch import materialize
from ledgerframe.sources.sieve import BloomFilter

# The counted_by value for table-level totals.
WHOLE_TABLE = "TABLE"


def union_rows_with_ids(tables: Tables, *columns: Column | str) -> DataFrame:
    """Union all tables as ``table_name``, ``row_id`` (their first column) and ``columns``."""
    return union_all(
        df.select(
            lit(name).alias("table_name"), col(df.columns[0]).alias("row_id"), *columns
        )
        for name, df in tables.items()
    )


def count_affected_rows(tables: Tables, cascade: CascadeResult) -> DataFrame:
    """Count the rows affected by a cascade, per table and per traversed foreign key."""
    counted_by = explode(array_append(THROUGH, WHOLE_TABLE))
    count_dfs = [
        df.where(AFFECTED).select(lit(name), counted_by, lit(1))
        for name, df in cascade.flagged.items()
    ]
    return _sum_counts(
        tables[cascade.root].sparkSession,
        cascade.table_names,
        cascade.depths,
        count_dfs,
    )


def build_cascade_report(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    cascade: CascadeResult,
    table_names: Collection[str],
) -> DataFrame:
    """Count the affected rows in ``table_names`` and the rows referencing them per foreign key.

    Unlike :func:`count_affected_rows`, this also counts unchanged child rows, including those in
    tables that the cascade never reaches.
    """
    incoming_fks = [key for key in foreign_keys if key.parent.table in table_names]
    affected_by_table = {
        name: df.where(AFFECTED)
        for name, df in cascade.flagged.items()
        if name in table_names
    }
    encoder = KeyValueEncoder(
        tables, [key for key in incoming_fks if key.parent.table in affected_by_table]
    )
    count_dfs = [
        df.select(lit(name), lit(WHOLE_TABLE), lit(1))
        for name, df in affected_by_table.items()
        if not encoder.of_table(name)
    ]
    if encoder.keys:
        parent_counts = materialize(_count_by_key_value(affected_by_table, encoder))
        children_df = encoder.references().join(
            parent_counts.for_join(), encoder.columns, "left_semi"
        )
        count_dfs.append(
            parent_counts.frame.select("table_name", lit(WHOLE_TABLE), "row_count")
        )
        count_dfs.append(children_df.select("table_name", "constraint_name", lit(1)))
    return _sum_counts(
        tables[cascade.root].sparkSession, table_names, incoming_fks, count_dfs
    )


def removed_rows(tables: Tables, purge: CascadeResult) -> DataFrame:
    """Compute a purge's ``rows_removed`` per table and traversed foreign key.

    Uses a single column-pruned scan. Table-level totals also include ``rows_before`` and
    ``rows_after``.
    """

    def aggregate_table_counts(table_name: str) -> DataFrame:
        default_flags = {AFFECTED: lit(False), THROUGH: array().cast("array<string>")}
        df = (
            purge.flagged[table_name]
            if purge.flagged
            else tables[table_name].withColumns(default_flags)
        )
        counts = [(WHOLE_TABLE, count("*"), count_if(AFFECTED))] + [
            (key.name, lit(None), count_if(array_contains(THROUGH, key.name)))
            for key in purge.depths
            if key.table == table_name
        ]
        count_structs = (
            struct(lit(table_name), lit(counted_by), rows_before, rows_removed)
            for counted_by, rows_before, rows_removed in counts
        )
        return df.agg(array(*count_structs).alias("lines"))

    return (
        union_all(map(aggregate_table_counts, purge.table_names))
        .selectExpr(
            "inline(lines) AS (table_name, counted_by, rows_before, rows_removed)"
        )
        .withColumn("rows_after", expr("rows_before - rows_removed"))
    )


def count_children_of_purged_rows(
    tables_before: Tables,
    tables_after: Tables,
    foreign_keys: Sequence[ForeignKey],
    purge: CascadeResult,
) -> DataFrame:
    """Count the children of purged rows per foreign key, as ``removed_rows`` and ``stranded_rows``.

    ``stranded_rows`` counts the orphans that remain in ``tables_after``.
    """
    zero_counts = [(key.name, 0, 0) for key in foreign_keys]
    schema = "constraint_name string, before int, after int"
    count_dfs = [
        create_literal_table(
            tables_before[purge.root].sparkSession, zero_counts, schema
        )
    ]
    if affected_fks := [
        key for key in foreign_keys if key.parent.table in purge.flagged
    ]:
        encoder = KeyValueEncoder(tables_before, affected_fks)
        purged_keys_df = union_all(
            purge.flagged[key.table].where(AFFECTED).select(encoder.encode(key))
            for key in encoder.keys
        )
        refs_before_df = encoder.references().selectExpr(
            "*", "1 AS before", "0 AS after"
        )
        refs_after_df = (
            KeyValueEncoder(tables_after, affected_fks)
            .references()
            .selectExpr("*", "0", "1")
        )
        distinct_purged_keys = materialize(purged_keys_df.distinct())
        candidates_df = BloomFilter(
            distinct_purged_keys, encoder.columns, encoder.columns
        ).candidates(refs_before_df.union(refs_after_df))
        children_df = candidates_df.join(
            distinct_purged_keys.for_join(), encoder.columns, "left_semi"
        )
        count_dfs.append(children_df.select(count_dfs[0].columns))
    return (
        union_all(count_dfs)
        .groupBy("constraint_name")
        .agg(
            expr("sum(before - after) AS removed_rows"),
            expr("sum(after) AS stranded_rows"),
        )
    )


def _sum_counts(
    spark: SparkSession,
    table_names: Iterable[str],
    foreign_keys: Iterable[ForeignKey],
    count_dfs: Iterable[DataFrame],
) -> DataFrame:
    """Sum ``count_dfs`` per table and foreign key, reporting zero for those with no rows."""
    zero_counts = [(name, WHOLE_TABLE, 0) for name in table_names] + [
        (key.table, key.name, 0) for key in foreign_keys
    ]
    zero_counts_df = create_literal_table(
        spark, zero_counts, "table_name string, counted_by string, row_count bigint"
    )
    all_counts_df = union_all(
        [zero_counts_df, *(df.toDF(*zero_counts_df.columns) for df in count_dfs)]
    )
    return all_counts_df.groupBy("table_name", "counted_by").agg(
        F.sum("row_count").alias("row_count")
    )


def _count_by_key_value(
    affected_by_table: Tables, encoder: KeyValueEncoder
) -> DataFrame:
    """Return the affected rows' distinct key values, counting each row under its first key only."""

    def explode_table_keys(table_name: str) -> DataFrame:
        key_structs = (
            struct(*encoder.encode(key), lit(int(index == 0)).alias("row_count"))
            for index, key in enumerate(encoder.of_table(table_name))
        )
        return affected_by_table[table_name].select(
            inline(array(*key_structs)), lit(table_name).alias("table_name")
        )

    key_values_df = union_all(
        map(explode_table_keys, sorted({key.table for key in encoder.keys}))
    )
    return key_values_df.groupBy(*encoder.columns, "table_name").agg(
        F.sum("row_count").alias("row_count")
    )
