"""Queries that run or preview the deletes and restores in the request queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from ledgerframe.jobs import cascades as jobs
from ledgerframe.jobs.maintenance import MAINTAINED_TABLES, run_maintenance
from ledgerframe.operators import requests
from ledgerframe.operators.cascade import diagnostics, expiry, marking, previews, report
from ledgerframe.operators.catalog.definitions import Catalog
from ledgerframe.operators.catalog.schema import (
    ForeignKey,
    get_enabled_foreign_keys,
    load_schema,
)
from ledgerframe.operators.keyed import union_all
from ledgerframe.operators.requests import LOGICAL, PHYSICAL
from ledgerframe.plans.estate import (
    BATCH_RUN,
    LINKED_AUDITED_TABLES,
    OWNER,
    create_empty_store,
    cast_columns,
)
from ledgerframe.session import map_concurrently
from ledgerframe.sources.database import Tables, select_tables
from ledgerframe.sources.schemas import AUDITED_TABLES, ENTERED_SHARE
from ledgerframe.sources.scratch import new_scratch_path
from ledgerframe.sources.store import TableStore, open_database

DELETE_BATCH_SIZES = (10, 100, 1000)
# Rows soft-deleted before this timestamp are eligible for purging.
EXPIRY_CUTOFF = datetime(2024, 1, 1)

_REPORTED_RUNS = {
    "SOFT": requests.requested_soft_delete,
    "PURGE": requests.requested_purge,
    "RESTORE": requests.requested_restore,
}
_IMPACT_COLUMNS = {
    "listings": "listing_rows",
    "assets": "asset_rows",
    "expenses": "expense_rows",
    "expense_shares": "share_rows",
    "recharges": "recharge_rows",
}


def mark_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Return all listings after soft-deleting the requested ones, without cascading."""
    tables = open_database(spark, folder)
    seed = _get_delete_targets(tables, LOGICAL, PHYSICAL)
    marked = marking.mark_deleted(tables["listings"], seed, BATCH_RUN)
    return marked.select("listing_id", *BATCH_RUN.columns, "changed")


def restore_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all assets after restoring those on the requested properties, without cascading."""
    tables = open_database(spark, folder)
    restored = marking.restore_rows(
        tables["assets"], _get_restore_targets(tables), BATCH_RUN, "property_id"
    )
    return restored.select("asset_id", *BATCH_RUN.columns, "changed")


def delete_unaudited_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shares left after dropping those whose expense or asset is marked deleted."""
    tables = open_database(spark, folder)
    shares = tables["expense_shares"]
    for parent, key in (("expenses", "expense_id"), ("assets", "asset_id")):
        shares = marking.delete_unaudited_children(
            shares, tables[parent], [key], BATCH_RUN
        )
    return cast_columns(shares, share_pct=ENTERED_SHARE)


def mark_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all recharges after soft-deleting those whose share no longer exists."""
    tables = open_database(spark, folder)
    share_key = ["expense_id", "asset_id"]
    marked = marking.soft_delete_orphans(
        tables["recharges"], tables["expense_shares"], share_key, BATCH_RUN
    )
    return marked.select("recharge_id", *BATCH_RUN.columns, "orphan")


def nullify_marked_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return all assets after nulling the circular foreign keys of those marked deleted."""
    keys = ["parent_asset_id", "main_listing_id"]
    nullified = marking.nullify_marked_keys(
        open_database(spark, folder)["assets"], keys, BATCH_RUN
    )
    return nullified.select("asset_id", *keys, *BATCH_RUN.columns, "cleared")


def cascade_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Run the requested soft deletes and return the persisted audit state of all linked rows."""
    store = create_empty_store(spark, folder)
    jobs.delete_rows(
        store,
        OWNER,
        "listings",
        _get_delete_targets(store, LOGICAL),
        BATCH_RUN,
        LOGICAL,
    )
    return report.union_rows_with_ids(
        select_tables(store, LINKED_AUDITED_TABLES), *BATCH_RUN.columns
    )


def cascade_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Run the requested restores and return the persisted audit state of all linked rows."""
    store = create_empty_store(spark, folder)
    jobs.restore_deleted(
        store, OWNER, "assets", _get_restore_targets(store), BATCH_RUN, "property_id"
    )
    return report.union_rows_with_ids(
        select_tables(store, LINKED_AUDITED_TABLES), *BATCH_RUN.columns
    )


def cascade_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the requested purges and return the remaining rows."""
    store = create_empty_store(spark, folder)
    seed = _get_delete_targets(store, PHYSICAL)
    jobs.delete_rows(
        store, OWNER, "listings", seed, BATCH_RUN, PHYSICAL, AUDITED_TABLES
    )
    return _union_rows_with_share_ids(select_tables(store, MAINTAINED_TABLES))


def purge_and_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the requested purges and report removed, stranded and orphaned rows per foreign key."""
    store = create_empty_store(spark, folder)
    seed = _get_delete_targets(store, PHYSICAL)
    return jobs.purge_and_audit(
        store, OWNER, "listings", seed, BATCH_RUN, AUDITED_TABLES
    )


def expire_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each expired soft-deleted row's outcome: purged, or retained while referenced."""
    store = create_empty_store(spark, folder)
    flagged = jobs.expire_rows(
        store, OWNER, EXPIRY_CUTOFF, BATCH_RUN, MAINTAINED_TABLES
    )
    outcomes = _union_rows_with_share_ids(flagged, col(expiry.OUTCOME).alias("outcome"))
    return outcomes.dropna(subset="outcome")


def resume_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Start a purge, resume it from a reopened store, and return control totals per table."""
    initial_store = create_empty_store(spark, folder)
    seed = _get_delete_targets(initial_store, PHYSICAL)
    jobs.begin_purge(initial_store, OWNER, "listings", seed, BATCH_RUN, AUDITED_TABLES)
    resumed_store = TableStore(spark, initial_store.path)
    jobs.finish_purge(resumed_store)

    def compute_control_totals(name: str) -> DataFrame:
        df = resumed_store[name]
        is_marked = BATCH_RUN.is_marked() if BATCH_RUN.covers(df) else lit(False)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("rows_left"),
            expr(
                f"coalesce(sum(CAST({df.columns[0]} AS decimal(38,0))), 0) AS id_total"
            ),
            count_if(is_marked).alias("marked_left"),
        )

    return union_all(map(compute_control_totals, MAINTAINED_TABLES))


def cascade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the impact of the requested soft deletes, purges and restores, each in isolation."""
    tables = open_database(spark, folder)
    foreign_keys = _foreign_keys(tables)

    def build_run_report(name: str) -> DataFrame:
        cascade = _REPORTED_RUNS[name](
            tables["work_requests"], tables, foreign_keys, BATCH_RUN
        )
        counts = report.build_cascade_report(
            tables, foreign_keys, cascade, MAINTAINED_TABLES
        )
        return counts.select(lit(name).alias("run_name"), "*")

    return union_all(map_concurrently(spark, build_run_report, _REPORTED_RUNS).values())


def maintenance_run(spark: SparkSession, folder: str) -> DataFrame:
    """Process the entire request queue and return the maintenance report."""
    return run_maintenance(
        spark, folder, new_scratch_path(spark, "maintenance"), OWNER, BATCH_RUN
    )


def triage_work_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request as malformed, missing its target, a no-op or ready."""
    tables = open_database(spark, folder)
    return requests.triage_requests(tables["work_requests"], tables)


def replay_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest soft delete or restore request for each affected row."""
    tables = open_database(spark, folder)
    linked_tables = select_tables(tables, LINKED_AUDITED_TABLES)
    return requests.replay_requests(
        tables["work_requests"], linked_tables, _foreign_keys(tables)
    )


def delete_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dependent rows per table for each listing with a delete request."""
    tables = open_database(spark, folder)
    impact = previews.compute_delete_impact(
        tables, _foreign_keys(tables), "listings", _get_delete_targets(tables)
    )
    table_counts = (
        expr(f"sum(if(table_name = '{table}', row_count, 0)) AS {column}")
        for table, column in _IMPACT_COLUMNS.items()
    )
    return impact.groupBy("listing_id").agg(
        *table_counts, F.max("depth").alias("depth")
    )


def delete_batch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the soft delete workload per batch for batch sizes of 10, 100 and 1000."""
    tables = open_database(spark, folder)
    foreign_keys = _foreign_keys(tables)
    seed = _get_delete_targets(tables, LOGICAL)
    return previews.plan_delete_batches(
        tables, foreign_keys, "listings", seed, BATCH_RUN, DELETE_BATCH_SIZES
    )


def delete_restore_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that would differ after applying and undoing the requested soft deletes."""
    tables = open_database(spark, folder)
    foreign_keys = _foreign_keys(tables)
    seed = _get_delete_targets(tables, LOGICAL)
    return previews.find_delete_restore_drift(
        tables, foreign_keys, "listings", seed, BATCH_RUN
    )


def incomplete_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active rows that earlier cascades missed."""
    tables = open_database(spark, folder)
    linked_tables = select_tables(tables, LINKED_AUDITED_TABLES)
    return diagnostics.find_incomplete_cascades(
        linked_tables, _foreign_keys(tables), BATCH_RUN
    )


def purge_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows marked deleted that are still referenced by unmarked rows."""
    tables = open_database(spark, folder)
    linked_tables = select_tables(tables, [*LINKED_AUDITED_TABLES, "expense_shares"])
    return diagnostics.find_purge_blockers(
        linked_tables, _foreign_keys(tables), BATCH_RUN
    )


def purge_loose_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows, such as secured loans, that the requested purges would orphan."""
    tables = open_database(spark, folder)
    foreign_keys = load_schema(tables, Catalog.of(tables), OWNER).foreign_keys
    enabled_keys = [key for key in foreign_keys if key.enabled]
    purge = requests.requested_purge(
        tables["work_requests"], tables, enabled_keys, BATCH_RUN
    )
    return previews.find_purge_orphans(tables, foreign_keys, purge)


def restore_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the requests would restore while their parent remains deleted."""
    tables = open_database(spark, folder)
    foreign_keys = _foreign_keys(tables)
    restore = requests.requested_restore(
        tables["work_requests"], tables, foreign_keys, BATCH_RUN
    )
    return previews.find_restore_conflicts(tables, foreign_keys, restore)


def _union_rows_with_share_ids(tables: Tables, *columns: Column) -> DataFrame:
    """Union all rows with their table name and ID. Shares have no ID, so add their asset ID."""

    def select_row_ids(name: str) -> DataFrame:
        asset_id = (
            col("asset_id") if name == "expense_shares" else lit(None).cast("bigint")
        )
        return report.union_rows_with_ids(
            {name: tables[name]}, asset_id.alias("share_asset_id"), *columns
        )

    return union_all(map(select_row_ids, tables))


def _foreign_keys(tables: Tables) -> list[ForeignKey]:
    return get_enabled_foreign_keys(tables, Catalog.of(tables), OWNER)


def _get_delete_targets(tables: Tables, *modes: str) -> DataFrame:
    return requests.get_delete_targets(tables["work_requests"], *modes)


def _get_restore_targets(tables: Tables) -> DataFrame:
    return requests.get_restore_targets(tables["work_requests"])
