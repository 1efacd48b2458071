"""Jobs that disable, validate and re-enable constraints around a bulk load.

Constraint status determines which foreign keys a cascade follows and which constraints count as
validated. Constraints are not enforced on subsequent writes.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number, when

from ledgerframe.operators.catalog import status
from ledgerframe.operators.catalog.definitions import (
    CONSTRAINT_ID,
    CONSTRAINTS_TABLE,
    DISABLED,
    ENABLED,
    FOREIGN_KEY,
    RECYCLE_BIN_PATTERN,
    Catalog,
    has_status,
    has_type,
    has_owner,
    table_not_like,
)
from ledgerframe.operators.catalog.schema import load_schema
from ledgerframe.operators.integrity import validation
from ledgerframe.operators.integrity.quarantine import (
    VIOLATED_CONSTRAINTS,
    ROUND_NO,
    assign_quarantine_rounds,
)
from ledgerframe.operators.integrity.validation import ConstraintError, VerdictCache
from ledgerframe.operators.keyed import union_all
from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.scratch import StagingArea, materialize
from ledgerframe.sources.store import TableStore

# Report tables published alongside the catalog.
SUSPENSION_REPORT = "suspension_report"
PHASE_COUNTS = "suspension_phase_counts"
EXCLUDED_TABLES = "spared_tables"
CONSTRAINT_RESULTS = "constraint_verdicts"
ENABLE_REPORT = "enable_report"
VALIDATION_REPORT = "validation_report"
RELOAD_REPORT = "reload_report"
QUARANTINE_SUFFIX = "_quarantine"

FAILED = "FAILED"


def disable_all(
    store: TableStore,
    owner: str | None = None,
    exclude: str | None = RECYCLE_BIN_PATTERN,
) -> DataFrame:
    """Disable the constraints of one or all owners, and return their old and new statuses."""
    constraints = store[CONSTRAINTS_TABLE]
    plan = status.plan_disable_phases(constraints, exclude, owner)
    should_disable = col("phase").isNotNull()
    excluded = constraints.where(
        has_status(ENABLED) & ~table_not_like(exclude) & has_owner(owner)
    )
    store.publish(
        {
            CONSTRAINTS_TABLE: _disable_where(plan, should_disable).select(
                constraints.columns
            ),
            SUSPENSION_REPORT: plan.selectExpr(
                *CONSTRAINT_ID,
                "table_name",
                "status AS old_status",
                "new_status",
                "phase",
            ),
            PHASE_COUNTS: plan.where(should_disable).groupBy("phase").count(),
            EXCLUDED_TABLES: excluded.select("owner_name", "table_name").distinct(),
        }
    )
    return store[SUSPENSION_REPORT]


def disable_tables(
    store: TableStore, tables: Collection[str], owner: str | None = None
) -> DataFrame:
    """Disable and return the constraints that would block reloading ``tables``.

    Applies to one or all owners. Unknown table names are ignored.
    """
    is_target_table = has_owner(owner) & col("table_name").isin(list(tables))
    plan = status.find_constraints_to_disable(store[CONSTRAINTS_TABLE], is_target_table)
    should_disable = col("cause").isNotNull()
    store.publish(
        {
            CONSTRAINTS_TABLE: _disable_where(plan, should_disable).drop("cause"),
            SUSPENSION_REPORT: plan.where(should_disable).select(
                *CONSTRAINT_ID, "table_name", "cause"
            ),
        }
    )
    return store[SUSPENSION_REPORT]


def validate(
    store: TableStore,
    owner: str,
    exclude: str | None = RECYCLE_BIN_PATTERN,
    strict: bool = False,
) -> DataFrame:
    """Publish and return validation results for an owner's constraints, changing nothing else.

    Raises:
        ConstraintError: in ``strict`` mode, if any is not valid. The report is published first.
    """
    results = validation.validate_constraints(store, Catalog.of(store), owner, exclude)
    store.publish({CONSTRAINT_RESULTS: results})
    if strict:
        validation.require_valid(store[CONSTRAINT_RESULTS])
    return store[CONSTRAINT_RESULTS]


def enable_all(
    store: TableStore,
    owner: str,
    exclude: str | None = RECYCLE_BIN_PATTERN,
    cache: VerdictCache | None = None,
) -> DataFrame:
    """Enable an owner's disabled constraints in order, stopping at the first validation failure.

    Keys and checks come before foreign keys, with ties broken by name. Constraints enabled before
    a failure stay enabled, so a rerun processes only the rest. Returns the report.

    Raises:
        ConstraintError: if a constraint fails. The catalog and report are published first.
    """
    is_pending = has_owner(owner) & has_status(DISABLED) & table_not_like(exclude)
    results = validation.judge_constraints(
        store, Catalog.of(store), owner, is_pending, cache
    )
    window = Window.partitionBy("owner_name").orderBy(
        has_type(FOREIGN_KEY), "constraint_name"
    )
    is_invalid = col("verdict") != validation.VALID
    is_attempted = count_if(is_invalid).over(window) == is_invalid.cast("bigint")
    steps = results.select(
        *CONSTRAINT_ID,
        "table_name",
        row_number().over(window).alias("step_no"),
        when(~is_attempted, "NOT_TRIED")
        .when(is_invalid, FAILED)
        .otherwise(ENABLED)
        .alias("outcome"),
        when(is_attempted, col("violations")).alias("violations"),
    )
    report = materialize(steps).frame
    enabled = report.where(col("outcome") == ENABLED).withColumn(
        "new_status", lit(ENABLED)
    )
    store.publish(
        {CONSTRAINTS_TABLE: _with_new_status(store, enabled), ENABLE_REPORT: report}
    )

    failure = report.where(col("outcome") == FAILED).first()
    if failure is not None:
        raise ConstraintError(
            f"cannot enable {failure.constraint_name} (violations: {failure.violations})"
        )
    return store[ENABLE_REPORT]


def enable_table_constraints(
    store: TableStore, owner: str, tables: Collection[str]
) -> DataFrame:
    """Enable the constraints that are valid after reloading ``tables``, continuing on failure.

    Returns the report from :func:`~ledgerframe.operators.integrity.validation.validate_tables`.
    """
    report = validation.validate_tables(store, Catalog.of(store), owner, tables)
    store.publish(
        {CONSTRAINTS_TABLE: _with_new_status(store, report), VALIDATION_REPORT: report}
    )
    return store[VALIDATION_REPORT]


def reload_table(store: TableStore, owner: str, table: str, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``df`` and return the validation results before and after.

    The table's constraints and all foreign keys referencing it, from any owner, are disabled in the
    same commit as the new rows. Each is then validated against the stored data and enabled if valid.
    """
    is_target_table = has_owner(owner) & (col("table_name") == table)
    catalog = Catalog.of(store)
    flagged = status.flag_referencing_foreign_keys(
        catalog.constraints, is_target_table, "incoming"
    )
    is_affected = is_target_table | col("incoming")
    flagged_catalog = Catalog(materialize(flagged).frame, catalog.columns)

    def validate_affected(suffix: str) -> DataFrame:
        return validation.judge_constraints(
            store, flagged_catalog, owner, is_affected
        ).selectExpr(
            *CONSTRAINT_ID,
            f"verdict AS verdict_{suffix}",
            f"violations AS violations_{suffix}",
        )

    results_before = validate_affected("before")
    updated_constraints = _disable_where(flagged_catalog.constraints, is_affected).drop(
        "incoming"
    )
    store.publish({table: df, CONSTRAINTS_TABLE: updated_constraints})
    report = results_before.join(validate_affected("after"), list(CONSTRAINT_ID))
    status_updates = report.withColumn(
        "new_status", validation.earned_status("verdict_after")
    )
    store.publish(
        {
            CONSTRAINTS_TABLE: _with_new_status(store, status_updates),
            RELOAD_REPORT: report,
        }
    )
    return store[RELOAD_REPORT]


def quarantine_violations(
    store: TableStore,
    owner: str,
    exclude: str | None = RECYCLE_BIN_PATTERN,
    cache: VerdictCache | None = None,
) -> DataFrame:
    """Quarantine rows until an owner's constraints all hold, and return counts per table and round.

    Each table is overwritten with its valid rows, and the rest go to ``<table>_quarantine``.

    Raises:
        ConstraintError: if the cleaned tables still violate a constraint when read back.
    """
    catalog = Catalog.of(store)
    schema = load_schema(store, catalog, owner, table_not_like(exclude))
    with StagingArea(store.spark) as staging:
        flagged_tables = assign_quarantine_rounds(store, schema, staging)
        changes = {}
        for name, df in flagged_tables.items():
            changes[name] = df.where(f"{ROUND_NO} IS NULL").drop(
                ROUND_NO, VIOLATED_CONSTRAINTS
            )
            changes[name + QUARANTINE_SUFFIX] = df.where(f"{ROUND_NO} IS NOT NULL")
        store.publish(changes)

    results = validation.validate_constraints(
        store, catalog, owner, exclude, cache=cache
    )
    validation.require_valid(results.where("violations > 0"))
    quarantined_dfs = [
        create_literal_table(store.spark, [], f"table_name string, {ROUND_NO} int")
    ] + [
        store[name + QUARANTINE_SUFFIX].select(lit(name).alias("table_name"), ROUND_NO)
        for name in flagged_tables
    ]
    return (
        union_all(quarantined_dfs)
        .groupBy("table_name", ROUND_NO)
        .agg(count("*").alias("quarantined"))
    )


def _disable_where(constraints: DataFrame, condition: Column) -> DataFrame:
    return constraints.withColumn(
        "status", when(condition, DISABLED).otherwise(col("status"))
    )


def _with_new_status(store: TableStore, status_updates: DataFrame) -> DataFrame:
    """Return the full constraints table with ``new_status`` applied from ``status_updates``."""
    constraints = store[CONSTRAINTS_TABLE]
    statuses = status_updates.select(*CONSTRAINT_ID, "new_status")
    updated = constraints.join(statuses, list(CONSTRAINT_ID), "left")
    return updated.withColumn("status", coalesce("new_status", "status")).select(
        constraints.columns
    )
