"""Shared configuration and helpers for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.functions.audit import AuditContext
from ledgerframe.sources.database import Tables
from ledgerframe.sources.scratch import new_scratch_path
from ledgerframe.sources.store import TableStore

# Schema owner of the servicing tables in the constraint catalog.
OWNER = "estate"

# Audit user and timestamp for the batch run.
BATCH_RUN = AuditContext(user="ops_batch", at=datetime(2025, 1, 1))

# Tables that a listing soft delete or an asset restore can cascade to.
LINKED_AUDITED_TABLES = ("listings", "assets", "expenses")

# Tables included in the regular bulk reload.
RELOADED_TABLES = ("expenses",)


def create_empty_store(spark: SparkSession, source: str | Tables) -> TableStore:
    """Create an empty output store backed by the tables in ``source``."""
    return TableStore(spark, new_scratch_path(spark, "output"), source)


def cast_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Cast the named columns to the given types for reporting."""
    return df.withColumns(
        {name: df[name].cast(dtype) for name, dtype in column_types.items()}
    )
