"""Find expired soft-deleted rows that can be purged without orphaning other rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerframe.functions.audit import AuditContext, audit_timestamp
from ledgerframe.operators.cascade.descent import (
    INHERITED,
    OWN,
    THROUGH,
    LabelPropagation,
    foreign_keys_within,
)
from ledgerframe.operators.catalog.schema import ForeignKey, Key
from ledgerframe.sources.database import Tables

OUTCOME = "_outcome"
HELD = "HELD"
REMOVED = "REMOVED"


def flag_expired(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    cutoff: datetime,
    audit: AuditContext,
) -> dict[str, DataFrame]:
    """Add an ``OUTCOME`` of ``HELD``, ``REMOVED`` or null to every row of ``tables``.

    An audited row is expired if any user deleted it before ``cutoff``, and protected otherwise.
    An expired row is held if it is an ancestor of a protected row, and removed otherwise. A row
    without audit columns is removed if any parent is. ``audit`` is used only for its column names.
    """
    is_before_cutoff = (col(audit.time_col) < audit_timestamp(cutoff)).eqNullSafe(True)
    is_expired = audit.is_deleted() & is_before_cutoff
    internal_fks = foreign_keys_within(foreign_keys, tables)
    audited_tables = {name for name, df in tables.items() if audit.covers(df)}

    protection_sources = {
        name: df.withColumn(
            OWN, when(~is_expired if name in audited_tables else lit(False), True)
        )
        for name, df in tables.items()
    }
    # Protected rows are already sources, so only the other rows need to propagate inherited labels.
    upward_propagation = LabelPropagation(
        protection_sources,
        list(map(_reverse_foreign_key, internal_fks)),
        passable=col(OWN).isNull(),
    )
    outcome = when(is_expired, when(col(INHERITED).isNull(), REMOVED).otherwise(HELD))
    flagged = {
        name: upward_propagation.labelled(name).withColumn(OUTCOME, outcome)
        for name in audited_tables
    }

    removal_sources = {
        name: df.withColumn(OWN, when(col(OUTCOME) == REMOVED, True))
        for name, df in flagged.items()
    }
    downward_propagation = LabelPropagation(
        protection_sources | removal_sources,
        [key for key in internal_fks if key.table not in audited_tables],
    )
    for name in tables.keys() - audited_tables:
        df = downward_propagation.labelled(name)
        flagged[name] = df.withColumn(OUTCOME, when(col(INHERITED), REMOVED))
    return {name: flagged[name].drop(OWN, INHERITED, THROUGH) for name in tables}


def _reverse_foreign_key(key: ForeignKey) -> ForeignKey:
    """Reverse a foreign key so that it is traversed from child to parent."""
    child_key = Key(key.name, key.table, key.columns, primary=False)
    return ForeignKey(key.name, key.parent.table, key.parent.columns, child_key)
