"""Single-table delete and restore operators. None of them duplicates input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerframe.functions.audit import DELETED, LIVE, AuditContext
from ledgerframe.operators.keyed import flag_matches
from ledgerframe.sources.scratch import broadcast_if_small

# Selects the starting rows: a filter condition, or a DataFrame of column values to match.
Seed = Column | DataFrame

# Child-to-parent join keys: shared column names, or a mapping of child to parent column names.
JoinKeys = Sequence[str] | Mapping[str, str]


def flag_seeds(
    df: DataFrame, seed: Seed, is_eligible: Column, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for eligible rows matching ``seed``."""
    if isinstance(seed, DataFrame):
        df = flag_matches(df, seed, flag_col)
        seed = col(flag_col)
    return df.withColumn(flag_col, (seed & is_eligible).eqNullSafe(True))


def filter_seed_rows(df: DataFrame, seed: Seed) -> DataFrame:
    """Return the rows matching ``seed``."""
    if isinstance(seed, DataFrame):
        return df.join(broadcast_if_small(seed.distinct()), seed.columns, "left_semi")
    return df.where(seed)


def expand_seed(df: DataFrame, seed: Seed, match_on: str | None) -> Seed:
    """Expand ``seed`` to all rows that share a ``match_on`` value with a seed row."""
    return filter_seed_rows(df, seed).select(match_on) if match_on else seed


def mark_deleted(df: DataFrame, seed: Seed, audit: AuditContext) -> DataFrame:
    """Soft-delete the live rows matching ``seed`` and flag them in ``changed``."""
    flagged_df = flag_seeds(df, seed, audit.is_live(), "changed")
    return audit.stamp(flagged_df, col("changed"), DELETED)


def restore_rows(
    df: DataFrame, seed: Seed, audit: AuditContext, match_on: str | None = None
) -> DataFrame:
    """Restore the soft-deleted rows matching ``seed`` and flag them in ``changed``.

    If ``match_on`` is set, restore all deleted rows that share that column's value with a seed row.
    """
    flagged_df = flag_seeds(
        df, expand_seed(df, seed, match_on), audit.is_deleted(), "changed"
    )
    return audit.stamp(flagged_df, col("changed"), LIVE)


def delete_unaudited_children(
    child_df: DataFrame, parent_df: DataFrame, on: JoinKeys, audit: AuditContext
) -> DataFrame:
    """Hard-delete children of parents marked as deleted, for tables without audit columns."""
    deleted_keys_df = _select_parent_keys(parent_df.where(audit.is_marked()), on)
    remaining_df = child_df.join(
        broadcast_if_small(deleted_keys_df.distinct()),
        deleted_keys_df.columns,
        "left_anti",
    )
    return remaining_df.select(child_df.columns)


def flag_orphans(child_df: DataFrame, parent_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Add an ``orphan`` flag for rows whose join key has no nulls and matches no parent row."""
    parent_keys_df = _select_parent_keys(parent_df, on)
    child_keys_df = child_df.select(
        *parent_keys_df.columns, lit(False).alias("_exists")
    )
    all_keys_df = child_keys_df.union(parent_keys_df.withColumn("_exists", lit(True)))
    missing_keys_df = (
        all_keys_df.groupBy(parent_keys_df.columns)
        .agg(F.max("_exists").alias("_exists"))
        .where("NOT _exists")
    )
    return flag_matches(child_df, missing_keys_df.drop("_exists"), "orphan")


def soft_delete_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: JoinKeys, audit: AuditContext
) -> DataFrame:
    """Soft-delete every ``orphan`` row, including those that are already deleted."""
    return audit.stamp(flag_orphans(child_df, parent_df, on), col("orphan"), DELETED)


def nullify_marked_keys(
    df: DataFrame, key_cols: Sequence[str], audit: AuditContext
) -> DataFrame:
    """Set ``key_cols`` to null on rows marked as deleted, to break reference cycles.

    The ``cleared`` column counts the values nullified in each row.
    """
    is_marked = audit.is_marked()
    non_null_count = reduce(
        add, (col(name).isNotNull().cast("int") for name in key_cols)
    )
    nullified_cols = {name: when(~is_marked, col(name)) for name in key_cols}
    return df.withColumns(
        {**nullified_cols, "cleared": when(is_marked, non_null_count).otherwise(0)}
    )


def _select_parent_keys(parent_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Select the parent's join keys, aliased to the child's column names."""
    column_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    return parent_df.select(
        *(
            col(parent_col).alias(child_col)
            for child_col, parent_col in column_mapping.items()
        )
    )
