"""Queries that validate the servicing tables against their declared constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.jobs import cleanup
from ledgerframe.jobs import constraints as jobs
from ledgerframe.jobs.maintenance import MAINTAINED_TABLES
from ledgerframe.operators.catalog.definitions import Catalog, has_owner
from ledgerframe.operators.catalog.schema import Schema, load_schema
from ledgerframe.operators.integrity import profiling, validation, violations
from ledgerframe.plans.estate import OWNER, RELOADED_TABLES, create_empty_store
from ledgerframe.plans.loans import parse_loans
from ledgerframe.sources.database import Tables, select_tables
from ledgerframe.sources.scratch import new_scratch_path
from ledgerframe.sources.store import open_database

_log = logging.getLogger(__name__)

DATA_TABLES = (*MAINTAINED_TABLES, "loans", "rate_changes")

# Candidate parent keys for foreign key discovery.
CANDIDATE_KEYS = (
    "assets.asset_id",
    "assets.asset_no",
    "listings.listing_id",
    "expenses.expense_id",
    "expenses.expense_no",
    "loans.loan_id",
)

_CONSTRAINT = ("constraint_name", "table_name")
_VALUE = ("constraint_name", "key_text", "table_name")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate and null values that violate primary or unique key constraints."""
    tables, schema = _load_tables_and_schema(spark, data_dir)
    violations_df = violations.offending_values(tables, schema.keys, [])
    return violations_df.select(*_VALUE, "problem", "row_count")


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that have no matching parent row."""
    tables, schema = _load_tables_and_schema(spark, data_dir)
    violations_df = violations.offending_values(tables, [], schema.foreign_keys)
    return violations_df.selectExpr(*_VALUE, "row_count AS orphan_rows")


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate a CHECK or NOT NULL constraint."""
    tables, schema = _load_tables_and_schema(spark, data_dir)
    return violations.failing_rows(
        tables, violations.runnable_conditions(tables, schema.checks)
    )


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and violation count for each constraint."""
    tables = open_database(spark, data_dir)
    results_df = validation.validate_constraints(tables, Catalog.of(tables), OWNER)
    return results_df.select(*_CONSTRAINT, "constraint_type", "verdict", "violations")


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which constraints are validated and which are re-enabled after the regular reload."""
    report_df = jobs.enable_table_constraints(
        create_empty_store(spark, data_dir), OWNER, RELOADED_TABLES
    )
    owner_report_df = report_df.where(has_owner(OWNER))
    return owner_report_df.select(
        *_CONSTRAINT, "reason", "verdict", "violations", "new_status"
    )


def enable_all_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to enable all disabled constraints. A validation failure is reported, not raised."""
    store = create_empty_store(spark, data_dir)
    try:
        jobs.enable_all(store, OWNER)
    except validation.ConstraintError as exc:
        _log.warning("%s", exc)
    return store[jobs.ENABLE_REPORT].drop("owner_name")


def reload_loans_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the unfiltered contract feed into ``loans``; report violations before and after."""
    store = create_empty_store(spark, data_dir)
    parsed_df = parse_loans(spark, data_dir).drop("intake_id", "errors")
    loans_df = store["loans"].unionByName(parsed_df, allowMissingColumns=True)
    return (
        jobs.reload_table(store, OWNER, "loans", loans_df)
        .where(has_owner(OWNER))
        .drop("owner_name")
    )


def quarantine_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that must be quarantined before every constraint can be enabled."""
    return jobs.quarantine_violations(create_empty_store(spark, data_dir), OWNER)


def schema_cleanup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-owner metrics at each servicing cleanup stage: disable, quarantine, re-enable."""
    output_dir = new_scratch_path(spark, "cleanup")
    try:
        cleanup.clean_up_schema(spark, data_dir, output_dir, OWNER, DATA_TABLES)
    except validation.ConstraintError as exc:
        _log.warning("%s", exc)
    return open_database(spark, output_dir)[cleanup.REPORT]


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each primary, unique and foreign key."""
    tables, schema = _load_tables_and_schema(spark, data_dir)
    column_sets = [*schema.keys, *schema.foreign_keys, *schema.unlinked]
    return profiling.estimate_key_uniqueness(tables, column_sets)


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values. The check is approximate and may miss a few."""
    tables, schema = _load_tables_and_schema(spark, data_dir)
    return profiling.find_orphans_approx(tables, schema.foreign_keys)


def approx_heavy_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: parent keys referenced by a large number of child rows."""
    tables, schema = _load_tables_and_schema(spark, data_dir)
    return profiling.estimate_heavy_hitters(
        tables, [*schema.foreign_keys, *schema.unlinked]
    )


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ID column's containment in each candidate key, without reading the catalog."""
    tables = select_tables(open_database(spark, data_dir), DATA_TABLES)
    return profiling.discover_foreign_keys(tables, CANDIDATE_KEYS)


def _load_tables_and_schema(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Schema]:
    tables = open_database(spark, data_dir)
    return tables, load_schema(tables, Catalog.of(tables), OWNER)
