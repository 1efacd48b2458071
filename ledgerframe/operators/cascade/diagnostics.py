"""Diagnostics for the state of a database after deletes and restores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from ledgerframe.functions.audit import AuditContext
from ledgerframe.operators.cascade.descent import (
    INHERITED,
    OWN,
    LabelPropagation,
    foreign_keys_within,
)
from ledgerframe.operators.cascade.report import union_rows_with_ids
from ledgerframe.operators.catalog.key_values import KeyValueEncoder
from ledgerframe.operators.catalog.schema import ForeignKey, Key
from ledgerframe.operators.graph import HIGHEST, LabelRule
from ledgerframe.operators.keyed import summarize, union_all
from ledgerframe.sources.database import Tables, create_literal_table
from ledgerframe.sources.scratch import materialize


def _increment_distance(ancestor: Column, hops: Column) -> Column:
    distance = (ancestor["distance"] + hops).alias("distance")
    return struct(
        distance,
        *(ancestor[name].alias(name) for name in ("ancestor_table", "ancestor_id")),
    )


_NEAREST_ANCESTOR_RULE = LabelRule(lowest_wins=True, advance=_increment_distance)


def find_incomplete_cascades(
    tables: Tables, foreign_keys: Sequence[ForeignKey], audit: AuditContext
) -> DataFrame:
    """Find live rows of the audited ``tables`` that have a deleted ancestor at any depth.

    Each row includes its nearest deleted ancestor, with ties broken by lowest table name and ID.
    """

    def with_ancestor_label(name: str, df: DataFrame) -> DataFrame:
        initial_label = struct(
            lit(0).alias("distance"),
            lit(name).alias("ancestor_table"),
            col(df.columns[0]).alias("ancestor_id"),
        )
        return df.withColumn(OWN, when(audit.is_deleted(), initial_label))

    seeded_tables = {name: with_ancestor_label(name, df) for name, df in tables.items()}
    propagation = LabelPropagation(
        seeded_tables,
        foreign_keys,
        _NEAREST_ANCESTOR_RULE,
        passable=~audit.is_deleted(),
    )
    is_live_descendant = audit.is_live() & col(INHERITED).isNotNull()
    return union_rows_with_ids(
        {name: propagation.labelled(name).where(is_live_descendant) for name in tables},
        f"{INHERITED}.*",
    )


def find_purge_blockers(
    tables: Tables, foreign_keys: Sequence[ForeignKey], audit: AuditContext
) -> DataFrame:
    """Find marked rows that are still referenced, with a ``blocking_rows`` count per foreign key.

    A child row blocks a non-cascading purge of its parent unless it is also marked.
    """
    audited_parent_fks = [
        key
        for key in foreign_keys_within(foreign_keys, tables)
        if audit.covers(tables[key.parent.table])
    ]
    if not audited_parent_fks:
        schema = "table_name string, row_id bigint, constraint_name string, blocking_rows bigint"
        return create_literal_table(SparkSession.active(), [], schema)
    is_marked = audit.is_marked()
    unmarked = {
        name: df.where(~is_marked) if audit.covers(df) else df
        for name, df in tables.items()
    }
    encoder = KeyValueEncoder(unmarked, audited_parent_fks)

    def get_marked_parents(key: Key) -> DataFrame:
        return union_rows_with_ids(
            {key.table: tables[key.table].where(is_marked)}, *encoder.encode(key)
        )

    parents = materialize(union_all(map(get_marked_parents, encoder.keys)))
    marked_keys = materialize(parents.frame.select(encoder.columns).distinct())
    children = encoder.references().join(
        marked_keys.for_join(), encoder.columns, "left_semi"
    )
    blocking_counts = summarize(
        children,
        [*encoder.columns, "constraint_name"],
        count("*").alias("blocking_rows"),
    )
    return (
        parents.for_join().join(blocking_counts, encoder.columns).drop(*encoder.columns)
    )


def propagate_max_order(
    tables: Tables, foreign_keys: Sequence[ForeignKey], orders: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the maximum ``order`` for each row that has one, directly or through an ancestor.

    ``orders`` maps a subset of table names to DataFrames with an ``order`` column. Their other
    columns form the join key to the table, which must be unique within each DataFrame.
    """
    seeded_tables = dict(tables)
    for name, table_orders in orders.items():
        join_keys = [column for column in table_orders.columns if column != "order"]
        joined = tables[name].join(
            table_orders.withColumnRenamed("order", OWN), join_keys, "left"
        )
        seeded_tables[name] = joined.select(*tables[name].columns, OWN)
    propagation = LabelPropagation(seeded_tables, foreign_keys, HIGHEST)

    def with_max_order(name: str) -> DataFrame:
        max_order = greatest(OWN, INHERITED) if name in orders else col(INHERITED)
        return (
            propagation.labelled(name)
            .withColumn("_order", max_order)
            .where("_order IS NOT NULL")
        )

    return union_rows_with_ids(
        {name: with_max_order(name) for name in tables}, col("_order").alias("order")
    )
