"""Streaming queries over expense share updates and the recharges billed against those shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.operators.cascade.marking import flag_orphans, filter_seed_rows
from ledgerframe.operators.keyed import flag_matches, get_latest_per_key
from ledgerframe.sources.database import Tables
from ledgerframe.sources.scratch import StagingArea
from ledgerframe.sources.store import (
    Append,
    TableChange,
    KeyRangePartitioner,
    TableStore,
    Upsert,
)
from ledgerframe.streaming.increments import add_to_totals, build_changelog
from ledgerframe.streaming.runner import FileFeed, publish_batches

# Tables maintained by these streaming queries.
CURRENT_SHARES = "current_shares"
SHARE_TOTALS = "share_totals"
UNBALANCED_EXPENSES = "unbalanced_expenses"
ACCEPTED_RECHARGES = "accepted_recharges"
QUARANTINED_RECHARGES = "quarantined_recharges"

SHARE_KEY = ("expense_id", "asset_id")
# For each share, the update that sorts highest on these columns is the current version.
EDIT_ORDER = ("row_version", "updated_at", "share_pct")

# Partition shares by asset to avoid skew: one expense can account for a large fraction of them.
_ASSET_PARTITIONER = KeyRangePartitioner("asset_id")
_EXPENSE_PARTITIONER = KeyRangePartitioner("expense_id")
_RECHARGE_PARTITIONER = KeyRangePartitioner("recharge_id")


def watch_residuals(store: TableStore, feed: FileFeed) -> StreamingQuery:
    """Maintain the table of expenses whose current shares do not sum to 100.

    Totals are maintained incrementally from each update's delta, so updating an expense
    with millions of shares costs no more than updating any other.
    """

    def process_batch(
        updates: DataFrame, staging: StagingArea
    ) -> dict[str, TableChange]:
        latest = get_latest_per_key(updates, SHARE_KEY, EDIT_ORDER)
        changelog = staging.keep(
            build_changelog(store, CURRENT_SHARES, latest, SHARE_KEY, EDIT_ORDER)
        )
        increments = changelog.selectExpr(
            "expense_id",
            "CAST(sign AS bigint) AS asset_count",
            "if(share_pct IS NULL, 0L, sign) AS given_shares",
            "CAST(sign * coalesce(share_pct, 0) AS decimal(20,4)) AS total_pct",
        )
        totals = staging.keep(
            add_to_totals(store, SHARE_TOTALS, increments, ["expense_id"])
        )
        residuals = totals.selectExpr(
            "expense_id",
            "asset_count",
            "CAST(if(given_shares > 0, 100 - total_pct, 0) AS decimal(20,4)) AS residual",
        )
        current = changelog.where("sign = 1").drop("sign")
        updated_keys = totals.select("expense_id")
        return {
            CURRENT_SHARES: Upsert(
                current, current.select(*SHARE_KEY), _ASSET_PARTITIONER
            ),
            SHARE_TOTALS: Upsert(totals, updated_keys, _EXPENSE_PARTITIONER),
            UNBALANCED_EXPENSES: Upsert(
                residuals.where("residual <> 0"), updated_keys, _EXPENSE_PARTITIONER
            ),
        }

    updates = feed.read(store.spark, "expense_shares")
    return publish_batches(updates, feed, store, UNBALANCED_EXPENSES, process_batch)


def check_recharges(store: TableStore, feed: FileFeed) -> StreamingQuery:
    """Quarantine recharges with a missing share or a soft-deleted parent, and accept the rest."""

    def process_batch(
        recharges: DataFrame, staging: StagingArea
    ) -> dict[str, TableChange]:
        validated = staging.keep(validate_recharges(recharges, store))
        return {
            ACCEPTED_RECHARGES: Append(
                validated.where("NOT quarantined"), _RECHARGE_PARTITIONER
            ),
            QUARANTINED_RECHARGES: Append(
                validated.where("quarantined"), _RECHARGE_PARTITIONER
            ),
        }

    recharges = feed.read(store.spark, "recharges")
    return publish_batches(recharges, feed, store, ACCEPTED_RECHARGES, process_batch)


def validate_recharges(recharges: DataFrame, tables: Tables) -> DataFrame:
    """Check referential integrity and add ``verdict`` and ``quarantined`` columns."""
    # Filter to the referenced shares first so a small batch scans the table without shuffling it.
    shares = filter_seed_rows(tables["expense_shares"], recharges.select(*SHARE_KEY))
    flagged = flag_orphans(recharges, shares, SHARE_KEY)
    for table, key in (("expenses", "expense_id"), ("assets", "asset_id")):
        deleted_keys = tables[table].where("deleted = 1").select(key)
        flagged = flag_matches(flagged, deleted_keys, f"deleted_in_{table}")
    verdict_expr = """
        CASE
            WHEN expense_id IS NULL OR asset_id IS NULL THEN 'UNCHECKED'
            WHEN orphan THEN 'ORPHAN'
            WHEN deleted_in_expenses OR deleted_in_assets THEN 'PARENT_DELETED'
            ELSE 'OK'
        END AS verdict"""
    validated = flagged.selectExpr(*recharges.columns, verdict_expr)
    return validated.withColumn(
        "quarantined", col("verdict").isin("ORPHAN", "PARENT_DELETED")
    )
