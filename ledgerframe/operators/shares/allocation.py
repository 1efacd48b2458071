"""Allocate expense amounts across assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from ledgerframe.functions.money import MONEY_TOTAL, to_money
from ledgerframe.operators.hierarchy import compute_subtree_totals
from ledgerframe.operators.slices import SkewAwarePartitioning
from ledgerframe.sources.scratch import StagingArea


def allocate_expenses(expenses: DataFrame, shares: DataFrame) -> DataFrame:
    """Allocate each active expense across its assets, rounding to cents and preserving the total.

    Any remainder from rounding or invalid shares goes to the asset with the smallest share as its
    ``adjustment``. Expenses with a null amount or no non-null shares produce no rows.
    """
    partitioning = SkewAwarePartitioning(
        shares, ["expense_id"], shares.count() + expenses.count()
    )
    asset_shares = (
        partitioning.cut(shares, "asset_id")
        .groupBy(*partitioning.columns, "asset_id")
        .agg(
            expr("CAST(coalesce(sum(share_pct), 0) AS decimal(20,4)) AS share_pct"),
            expr("count(share_pct) > 0 AS is_given"),
        )
    )
    amounts = expenses.where("deleted = 0 AND amount IS NOT NULL").select(
        "expense_id", "amount"
    )
    # share_pct is on a 0-100 scale, so amount * share_pct is already in cents.
    base_allocation = to_money(expr("round(amount * share_pct)"), MONEY_TOTAL)
    agg_inputs = {"parts": base_allocation, "smallest": struct("share_pct", "asset_id")}
    totals = partitioning.summarize(
        partitioning.join(asset_shares, amounts).withColumns(agg_inputs),
        expr("sum(parts) AS parts"),
        expr("min(smallest) AS smallest"),
        expr("bool_or(is_given) AS is_given"),
        per=["amount"],
    )
    remainders = totals.where("is_given").selectExpr(
        "expense_id",
        "amount",
        "amount - parts AS leftover",
        "smallest.asset_id AS taker",
    )
    adjustment = expr("if(asset_id = taker, leftover, 0)").cast(MONEY_TOTAL)
    return partitioning.join(asset_shares, remainders).select(
        "expense_id",
        "asset_id",
        "share_pct",
        (base_allocation + adjustment).cast(MONEY_TOTAL).alias("allocated"),
        adjustment.alias("adjustment"),
    )


def roll_up_asset_costs(assets: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return each asset's own allocated cost and its total cost including all descendants."""
    with StagingArea(assets.sparkSession) as staging:
        costs = staging.keep(allocations.selectExpr("asset_id", "allocated AS cost"))
        partitioning = SkewAwarePartitioning(
            costs, ["asset_id"], costs.count() + assets.count()
        )
        salted = partitioning.cut(costs, monotonically_increasing_id())
        asset_costs = assets.join(
            partitioning.combine(salted, expr("sum(cost) AS cost")), "asset_id", "left"
        )
        own_cost = expr("coalesce(cost, 0)")
        totals = compute_subtree_totals(
            asset_costs, "asset_id", "parent_asset_id", own_cost
        )
    return totals.select(
        "asset_id",
        col("own").cast(MONEY_TOTAL).alias("own_cost"),
        "family_size",
        col("total").cast(MONEY_TOTAL).alias("total_cost"),
    )
