"""Select the constraints to disable before a bulk load and to revalidate afterwards.

Each function returns all input constraint rows, with an added column that is null for
constraints that are not selected.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from ledgerframe.operators.catalog.definitions import (
    DISABLED,
    ENABLED,
    FOREIGN_KEY,
    PRIMARY_KEY,
    RECYCLE_BIN_PATTERN,
    UNIQUE_KEY,
    has_status,
    has_type,
    has_owner,
    table_not_like,
)
from ledgerframe.operators.keyed import flag_matches

REFERENCED = "REFERENCED"


def plan_disable_phases(
    constraints_df: DataFrame,
    exclude_pattern: str | None = RECYCLE_BIN_PATTERN,
    owner: str | None = None,
) -> DataFrame:
    """Add the ``phase`` in which each enabled constraint is disabled, and its ``new_status``.

    Foreign keys are in phase 1 because they must be disabled before the keys they reference.
    Tables matching ``exclude_pattern`` are skipped, as are other owners' tables if ``owner`` is set.
    """
    should_disable = (
        has_status(ENABLED) & table_not_like(exclude_pattern) & has_owner(owner)
    )
    return constraints_df.withColumns(
        {
            "new_status": when(should_disable, DISABLED).otherwise(col("status")),
            "phase": when(should_disable, when(has_type(FOREIGN_KEY), 1).otherwise(2)),
        }
    )


def find_constraints_to_disable(
    constraints_df: DataFrame, is_target_table: Column
) -> DataFrame:
    """Add the ``cause`` for disabling each enabled constraint that would block a reload.

    This covers the foreign and primary keys of tables matching ``is_target_table``, plus any
    foreign key that references one of those primary keys (``CASCADE``).
    """
    is_enabled = has_status(ENABLED)
    is_foreign_key = has_type(FOREIGN_KEY)
    is_target_primary_key = is_target_table & has_type(PRIMARY_KEY)
    cause = (
        when(is_target_table & is_foreign_key, "FOREIGN_KEY")
        .when(is_target_primary_key, "PRIMARY_KEY")
        .when(col("_incoming"), "CASCADE")
    )
    flagged_df = flag_referencing_foreign_keys(
        constraints_df, is_enabled & is_target_primary_key, "_incoming"
    )
    return flagged_df.withColumn("cause", when(is_enabled, cause)).drop("_incoming")


def find_constraints_to_revalidate(
    constraints_df: DataFrame,
    owner: str,
    table_names: Collection[str],
    exclude_pattern: str | None = RECYCLE_BIN_PATTERN,
) -> DataFrame:
    """Add the ``reason`` for revalidating each constraint after reloading an owner's tables.

    - ``OWN``: a primary or foreign key of a table in ``table_names``.
    - ``INCOMING``: a foreign key that references one of those primary keys.
    - ``SWEEP``: any other constraint of ``owner`` that is still disabled.
    - ``REFERENCED``: a key referenced by any of the foreign keys above.

    ``INCOMING`` and ``REFERENCED`` constraints may belong to other owners.
    """
    is_target_table = has_owner(owner) & col("table_name").isin(list(table_names))
    is_included = table_not_like(exclude_pattern)
    direct_reason = (
        when(is_target_table & has_type(PRIMARY_KEY, FOREIGN_KEY), "OWN")
        .when(col("_incoming"), "INCOMING")
        .when(has_owner(owner) & has_status(DISABLED), "SWEEP")
    )
    flagged_df = flag_referencing_foreign_keys(
        constraints_df, is_target_table & has_type(PRIMARY_KEY), "_incoming"
    )
    flagged_df = flagged_df.withColumn("reason", when(is_included, direct_reason))
    referenced_keys_df = flagged_df.where(
        has_type(FOREIGN_KEY) & col("reason").isNotNull()
    ).selectExpr("r_owner_name AS owner_name", "r_constraint_name AS constraint_name")
    is_referenced = is_included & col("_relied_on") & has_type(PRIMARY_KEY, UNIQUE_KEY)
    return (
        flag_matches(flagged_df, referenced_keys_df, "_relied_on")
        .withColumn("reason", coalesce("reason", when(is_referenced, REFERENCED)))
        .drop("_incoming", "_relied_on")
    )


def flag_referencing_foreign_keys(
    constraints_df: DataFrame, is_target: Column, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for foreign keys that reference a key matching ``is_target``."""
    target_keys_df = constraints_df.where(
        is_target & has_type(PRIMARY_KEY, UNIQUE_KEY)
    ).selectExpr("owner_name AS r_owner_name", "constraint_name AS r_constraint_name")
    flagged_df = flag_matches(constraints_df, target_keys_df, flag_col)
    return flagged_df.withColumn(flag_col, col(flag_col) & has_type(FOREIGN_KEY))
