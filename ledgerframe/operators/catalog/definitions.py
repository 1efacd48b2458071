"""Catalog tables. Parquet does not support constraints, so they are stored as regular data."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from ledgerframe.sources.database import Tables

CONSTRAINTS_TABLE = "constraint_defs"
COLUMNS_TABLE = "constraint_columns"
CONSTRAINT_ID = ("owner_name", "constraint_name")

# Values of constraint_type.
PRIMARY_KEY = "P"
UNIQUE_KEY = "U"
FOREIGN_KEY = "R"
CHECK = "C"

# Values of status.
ENABLED = "ENABLED"
DISABLED = "DISABLED"

# LIKE pattern for the dropped tables that a catalog still lists in its recycle bin.
RECYCLE_BIN_PATTERN = "BIN%"


def has_type(*constraint_types: str) -> Column:
    """Return a predicate matching constraints of any of the given types."""
    return col("constraint_type").isin(*constraint_types)


def has_status(status: str) -> Column:
    """Return a predicate matching constraints with the given status."""
    return col("status") == status


def has_owner(owner: str | None) -> Column:
    """Return a predicate matching the constraints of ``owner``. ``None`` matches all owners."""
    return lit(True) if owner is None else col("owner_name") == owner


def qualify_name(owner: str, name_col: str, owner_col: str = "owner_name") -> Column:
    """Qualify a name as ``other_owner.name`` unless it belongs to ``owner``."""
    qualified_name = concat(owner_col, lit("."), name_col)
    return when(col(owner_col) == owner, col(name_col)).otherwise(qualified_name)


def table_not_like(table_pattern: str | None) -> Column:
    """Return a predicate excluding tables that match a LIKE pattern. ``None`` excludes nothing."""
    return (
        lit(True) if table_pattern is None else ~col("table_name").like(table_pattern)
    )


@dataclass(frozen=True)
class Catalog:
    """Constraint definitions and their columns, for any number of owners."""

    constraints: DataFrame
    columns: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Catalog:
        """Create a catalog from a database's constraint tables."""
        return cls(tables[CONSTRAINTS_TABLE], tables[COLUMNS_TABLE])

    def as_seen_by(self, owner: str, other_owners: Collection[str]) -> Catalog:
        """Filter the catalog to ``owner`` and ``other_owners``.

        Names that belong to other owners are qualified as ``other_owner.name``.
        """
        is_visible = col("owner_name").isin(owner, *other_owners)
        qualified_names = {
            "constraint_name": qualify_name(owner, "constraint_name"),
            "table_name": qualify_name(owner, "table_name"),
            "r_constraint_name": qualify_name(
                owner, "r_constraint_name", "r_owner_name"
            ),
        }
        return Catalog(
            self.constraints.where(is_visible).withColumns(qualified_names),
            self.columns.where(is_visible).withColumn(
                "constraint_name", qualified_names["constraint_name"]
            ),
        )

    def column_lists(self) -> DataFrame:
        """Return each constraint's ``column_names``, sorted by position (nulls last), then name."""
        sorted_column_names = expr("""
            sort_array(collect_list(struct(column_position IS NULL, column_position, column_name)))
            .column_name AS column_names""")
        return self.columns.groupBy(*CONSTRAINT_ID).agg(sorted_column_names)
