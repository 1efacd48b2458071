"""Cleanup job that leaves all of a schema's constraints satisfied and enabled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when

from ledgerframe.jobs import constraints
from ledgerframe.operators.catalog.definitions import (
    DISABLED,
    ENABLED,
    Catalog,
    has_status,
    has_owner,
)
from ledgerframe.operators.catalog.dependencies import fk_edges
from ledgerframe.operators.catalog.schema import list_constrained_tables
from ledgerframe.operators.integrity.validation import (
    ConstraintError,
    VerdictCache,
    validate_constraints,
)
from ledgerframe.session import map_concurrently
from ledgerframe.sources.store import Append, TableStore

REPORT = "cleanup_report"


def clean_up_schema(
    spark: SparkSession,
    source: str,
    output: str,
    owner: str,
    tables_to_count: Sequence[str] = (),
) -> DataFrame:
    """Disable an owner's constraints, quarantine violating rows, and re-enable the constraints.

    The report summarizes each owner's stored state before the run (stage 0) and after each of the
    three stages. For ``owner`` it also totals the violations and the rows in ``tables_to_count``,
    which defaults to all of its constrained tables. Other owners' constraints are never modified.
    Validation results are cached across stages, so each table version is checked only once.

    Raises:
        ConstraintError: if a constraint cannot be enabled. The full report is published first.
    """
    store = TableStore(spark, output, source)
    tables_to_count = tables_to_count or list_constrained_tables(
        store, Catalog.of(store), owner
    )
    cache = VerdictCache()

    def publish_stage_report(stage: int) -> None:
        report = _summarize_owners(store, owner, tables_to_count, cache).select(
            lit(stage).alias("stage_no"), "*"
        )
        store.publish({REPORT: Append(report) if stage else report})

    publish_stage_report(0)
    constraints.disable_all(store, owner)
    publish_stage_report(1)
    constraints.quarantine_violations(store, owner, cache=cache)
    publish_stage_report(2)
    try:
        constraints.enable_all(store, owner, cache=cache)
    except ConstraintError:
        publish_stage_report(3)
        raise
    publish_stage_report(3)
    return store[REPORT]


def _summarize_owners(
    store: TableStore, owner: str, tables_to_count: Sequence[str], cache: VerdictCache
) -> DataFrame:
    catalog = Catalog.of(store)
    row_counts = map_concurrently(
        store.spark, lambda name: store[name].count(), tables_to_count
    )
    results = validate_constraints(store, catalog, owner, cache=cache)
    violations = results.agg(F.sum("violations")).first()[0]
    totals = {"table_rows": sum(row_counts.values()), "violations": violations or 0}
    edges = fk_edges(catalog).selectExpr("owner_name", "true AS is_edge")
    constraints_and_edges = catalog.constraints.unionByName(
        edges, allowMissingColumns=True
    )
    owner_counts = constraints_and_edges.groupBy("owner_name").agg(
        count_if(has_status(ENABLED)).alias("enabled_constraints"),
        count_if(has_status(DISABLED)).alias("disabled_constraints"),
        count("is_edge").alias("edges"),
    )
    return owner_counts.withColumns(
        {
            name: when(has_owner(owner), total).cast("bigint")
            for name, total in totals.items()
        }
    )
