"""Queries for expense shares and cost allocation to assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.jobs import shares as jobs
from ledgerframe.operators import requests
from ledgerframe.operators.hierarchy import resolve_hierarchy
from ledgerframe.operators.keyed import flag_matches
from ledgerframe.operators.shares import allocation, repair
from ledgerframe.plans.estate import BATCH_RUN, OWNER, create_empty_store, cast_columns
from ledgerframe.sources.schemas import AUDITED_TABLES, ENTERED_SHARE
from ledgerframe.sources.store import open_database


def share_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expense's residual: 100 minus the sum of its share percentages."""
    return repair.compute_share_residuals(
        open_database(spark, data_dir)["expense_shares"]
    )


def smallest_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset with the smallest share for each expense in the expenses table."""
    tables = open_database(spark, data_dir)
    smallest_shares_df = repair.find_smallest_shares(tables["expense_shares"])
    matched_df = cast_columns(smallest_shares_df, smallest_pct=ENTERED_SHARE).join(
        tables["expenses"], "expense_id"
    )
    return matched_df.select(
        "expense_id", "expense_no", "asset_id", "smallest_pct", "tied_rows"
    )


def share_repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the repair for each unbalanced expense and flag whether it was requested."""
    tables = open_database(spark, data_dir)
    expense_numbers_df = tables["expenses"].select("expense_id", "expense_no")
    preview_df = repair.preview_repairs(tables["expense_shares"]).join(
        expense_numbers_df, "expense_id"
    )
    repair_targets_df = requests.get_repair_targets(tables["work_requests"])
    flagged_df = flag_matches(preview_df, repair_targets_df, "requested")
    return cast_columns(flagged_df, old_pct=ENTERED_SHARE).drop("expense_no")


def rebalance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the requested expenses, then write and return all shares."""
    store = create_empty_store(spark, data_dir)
    repaired_df = jobs.repair_shares(
        store, requests.get_repair_targets(store["work_requests"])
    )
    return cast_columns(repaired_df, share_pct="decimal(20,4)").drop("updated_at")


def rebalance_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requested purges and return the repairs that rebalance affected expenses to 100%."""
    store = create_empty_store(spark, data_dir)
    purge_targets_df = requests.get_delete_targets(
        store["work_requests"], requests.PHYSICAL
    )
    repairs_df = jobs.purge_and_rebalance(
        store, OWNER, "listings", purge_targets_df, BATCH_RUN, AUDITED_TABLES
    )
    repairs_df = cast_columns(repairs_df, old_pct=ENTERED_SHARE)
    return repairs_df.select(
        "expense_id", "lost_rows", "asset_id", "old_pct", "new_pct"
    )


def allocate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each non-deleted expense across its assets, exact to the cent."""
    tables = open_database(spark, data_dir)
    return allocation.allocate_expenses(tables["expenses"], tables["expense_shares"])


def asset_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's own allocated cost and the total including its descendants."""
    assets_df = open_database(spark, data_dir)["assets"]
    return allocation.roll_up_asset_costs(assets_df, allocate_expenses(spark, data_dir))


def asset_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each asset's root and depth, flagging dangling parent references and cycles."""
    assets_df = open_database(spark, data_dir)["assets"]
    hierarchy_df = resolve_hierarchy(assets_df, "asset_id", "parent_asset_id")
    return hierarchy_df.withColumnRenamed("root", "root_asset_id")
