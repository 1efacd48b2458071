"""Resolve an owner's constraints against the existing tables.

Cascades and checks build one join or expression per constraint, so the definitions are collected
to the driver as Python objects. Their number is bounded by schema size, not by data volume.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, Row
from pyspark.sql.functions import coalesce, col, lit

from ledgerframe.operators.catalog.definitions import (
    CHECK,
    CONSTRAINT_ID,
    ENABLED,
    FOREIGN_KEY,
    PRIMARY_KEY,
    UNIQUE_KEY,
    Catalog,
    has_owner,
)
from ledgerframe.sources.database import Tables

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnSet:
    """A named constraint on one or more columns of a table."""

    name: str
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Key(ColumnSet):
    """A primary or unique key. It is not enforced, so the data may violate it."""

    primary: bool = True


@dataclass(frozen=True)
class ForeignKey(ColumnSet):
    """A foreign key whose columns reference those of the ``parent`` key by position."""

    parent: Key
    enabled: bool = True


@dataclass(frozen=True)
class Check:
    """A check constraint: an SQL condition that must not evaluate to false for any row."""

    name: str
    table: str
    condition: str


@dataclass(frozen=True)
class UnresolvedForeignKey:
    """An enabled foreign key to ``parent_table`` that cannot be resolved against the tables."""

    name: str
    table: str
    parent_table: str


@dataclass(frozen=True)
class Schema:
    """Constraints whose tables and columns exist. ``unlinked`` foreign keys lack a parent key."""

    keys: Sequence[Key] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    checks: Sequence[Check] = ()
    unlinked: Sequence[ColumnSet] = ()
    unresolved: Sequence[UnresolvedForeignKey] = ()


def load_schema(
    tables: Tables,
    catalog: Catalog,
    owner: str,
    constraint_filter: Column | None = None,
) -> Schema:
    """Resolve the constraints of ``owner`` on ``tables``, applying ``constraint_filter`` if given.

    Another owner's table is included if it appears in ``tables`` as ``other_owner.table``.
    """
    visible_catalog = catalog.as_seen_by(
        owner, {name.split(".")[0] for name in tables if "." in name}
    )
    definitions = (
        visible_catalog.constraints.withColumn(
            "selected", lit(True) if constraint_filter is None else constraint_filter
        )
        .join(visible_catalog.column_lists(), list(CONSTRAINT_ID), "left")
        .collect()
    )
    definitions.sort(key=lambda row: row.constraint_name)
    applicable_definitions = [row for row in definitions if row.table_name in tables]

    def get_constraint_args(row: Row) -> tuple[str, str, tuple[str, ...]]:
        return row.constraint_name, row.table_name, tuple(row.column_names)

    def has_columns(row: Row) -> bool:
        return bool(row.column_names) and {*row.column_names} <= {
            *tables[row.table_name].columns
        }

    keys_by_name = {
        row.constraint_name: Key(
            *get_constraint_args(row), primary=row.constraint_type == PRIMARY_KEY
        )
        for row in applicable_definitions
        if row.constraint_type in (PRIMARY_KEY, UNIQUE_KEY) and has_columns(row)
    }
    keys = []
    foreign_keys = []
    checks = []
    unlinked = []
    for row in (row for row in applicable_definitions if row.selected):
        if row.constraint_name in keys_by_name:
            keys.append(keys_by_name[row.constraint_name])
        elif row.constraint_type == CHECK and row.check_condition is not None:
            checks.append(
                Check(row.constraint_name, row.table_name, row.check_condition)
            )
        elif row.constraint_type == FOREIGN_KEY and has_columns(row):
            parent = keys_by_name.get(row.r_constraint_name)
            if parent and _can_reference(
                tables, ColumnSet(*get_constraint_args(row)), parent
            ):
                foreign_keys.append(
                    ForeignKey(*get_constraint_args(row), parent, row.status == ENABLED)
                )
            else:
                _log.warning(
                    "foreign key %s has no usable parent key", row.constraint_name
                )
                unlinked.append(ColumnSet(*get_constraint_args(row)))
    return Schema(
        keys,
        foreign_keys,
        checks,
        unlinked,
        _find_unresolved_foreign_keys(definitions, foreign_keys),
    )


def list_constrained_tables(tables: Tables, catalog: Catalog, owner: str) -> list[str]:
    """Return the sorted names of the ``tables`` on which ``owner`` declares a constraint."""
    owner_constraints_df = catalog.constraints.where(
        has_owner(owner) & col("table_name").isin(list(tables))
    )
    return sorted(
        row.table_name
        for row in owner_constraints_df.select("table_name").distinct().collect()
    )


def get_enabled_foreign_keys(
    tables: Tables, catalog: Catalog, owner: str
) -> list[ForeignKey]:
    """Return the enabled foreign keys between ``tables``, which cascades traverse."""
    return [
        key for key in load_schema(tables, catalog, owner).foreign_keys if key.enabled
    ]


def resolve_common_types(tables: Tables, column_sets: Iterable[ColumnSet]) -> list[str]:
    """Return the common SQL type for comparing equal-length column sets at each position."""
    table_columns = [
        (tables[column_set.table], column_set.columns) for column_set in column_sets
    ]
    declared_types = [
        [df.schema[name].dataType.simpleString() for name in column_names]
        for df, column_names in table_columns
    ]
    common_types = []
    for types in map(set, zip(*declared_types, strict=True)):
        if "string" in types:
            common_types.append("string")
        elif len(types) == 1:
            common_types.append(types.pop())
        else:
            widened_col = coalesce(
                *(lit(None).cast(sql_type) for sql_type in sorted(types))
            )
            common_types.append(table_columns[0][0].select(widened_col).dtypes[0][1])
    return common_types


def _find_unresolved_foreign_keys(
    definitions: Sequence[Row], resolved_fks: Sequence[ForeignKey]
) -> list[UnresolvedForeignKey]:
    table_by_key_name = {
        row.constraint_name: row.table_name
        for row in definitions
        if row.constraint_type in (PRIMARY_KEY, UNIQUE_KEY)
    }
    resolved_names = {key.name for key in resolved_fks}
    return [
        UnresolvedForeignKey(
            row.constraint_name,
            row.table_name,
            table_by_key_name[row.r_constraint_name],
        )
        for row in definitions
        if row.selected and (row.constraint_type, row.status) == (FOREIGN_KEY, ENABLED)
        if row.constraint_name not in resolved_names
        and row.r_constraint_name in table_by_key_name
    ]


def _can_reference(tables: Tables, child: ColumnSet, parent: Key) -> bool:
    if len(child.columns) != len(parent.columns):
        return False
    try:
        resolve_common_types(tables, [child, parent])
    except AnalysisException:
        return False
    return True
