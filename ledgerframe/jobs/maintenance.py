"""Maintenance job that processes the entire request queue in one resumable run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from ledgerframe.functions.audit import AuditContext
from ledgerframe.jobs.cascades import cascade_keys, finish_purge, publish_marks
from ledgerframe.jobs.shares import SHARES, compute_repaired_shares
from ledgerframe.operators import requests
from ledgerframe.operators.cascade.cascades import CHANGED
from ledgerframe.operators.keyed import union_all
from ledgerframe.sources.store import Append, TableChange, TableStore

REPORT = "maintenance_report"
MALFORMED_REQUESTS = "malformed_requests"
MAINTAINED_TABLES = ("listings", "assets", "expenses", "expense_shares", "recharges")

# The purge must run before the soft deletes, or it would also remove the newly soft-deleted rows.
CASCADE_STAGES = {
    1: requests.requested_restore,
    2: requests.requested_purge,
    3: requests.requested_soft_delete,
}
REPAIR_STAGE = 4


def run_maintenance(
    spark: SparkSession, source: str, output: str, owner: str, audit: AuditContext
) -> DataFrame:
    """Apply all restores, purges, soft deletes and share repairs, and return the run's report.

    Each stage publishes its tables and report rows atomically. A run is identified by its user
    and timestamp: rerunning it skips completed stages, and a new timestamp starts a new run.
    """
    store = TableStore(spark, output, source)
    finish_purge(store)
    run_id = f"{audit.user} {audit.at.isoformat()}"
    last_completed_stage = (
        store.progress["finished_stage"] if store.progress.get("run") == run_id else 0
    )

    queue = store["work_requests"]
    foreign_keys = cascade_keys(store, owner, *MAINTAINED_TABLES)
    for stage, build_cascade in CASCADE_STAGES.items():
        if stage <= last_completed_stage:
            continue
        cascade = build_cascade(queue, store, foreign_keys.followed, audit)
        report = _build_stage_report(
            store, stage, cascade.flagged, audit, cascade.removes
        )
        extra_changes: dict[str, TableChange] = {REPORT: Append(report)}
        if stage == min(CASCADE_STAGES):
            extra_changes = {
                REPORT: report,
                MALFORMED_REQUESTS: requests.malformed_requests(queue),
            }
        publish_marks(
            store,
            cascade,
            extra_changes,
            foreign_keys.skipped,
            run=run_id,
            finished_stage=stage,
        )
        finish_purge(store)

    if last_completed_stage < REPAIR_STAGE:
        repaired = compute_repaired_shares(store, requests.get_repair_targets(queue))
        flagged_tables = {SHARES: repaired.withColumnRenamed("changed", CHANGED)}
        report = _build_stage_report(
            store, REPAIR_STAGE, flagged_tables, audit, removes=False
        )
        changes = {SHARES: repaired.drop("changed"), REPORT: Append(report)}
        store.publish(changes, finished_stage=REPAIR_STAGE)
    return store[REPORT]


def _build_stage_report(
    store: TableStore,
    stage: int,
    flagged_tables: Mapping[str, DataFrame],
    audit: AuditContext,
    removes: bool,
) -> DataFrame:
    """Build one report row per table for a stage that is about to publish ``flagged_tables``."""

    def summarize_table(name: str) -> DataFrame:
        df = flagged_tables[name] if name in flagged_tables else store[name]
        is_changed = col(CHANGED) if name in flagged_tables else lit(False)
        is_retained = ~is_changed if removes else lit(True)
        is_deleted = audit.is_deleted() if audit.covers(df) else lit(False)
        return df.agg(
            lit(stage).alias("stage_no"),
            lit(name).alias("table_name"),
            count_if(is_retained).alias("total_rows"),
            count_if(is_retained & is_deleted).alias("deleted_rows"),
            count_if(is_changed).alias("changed_rows"),
        )

    return union_all(map(summarize_table, MAINTAINED_TABLES))
