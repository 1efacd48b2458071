"""Jobs that repair the stored expense shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerframe.functions.audit import AuditContext
from ledgerframe.jobs.cascades import begin_purge, pending_removal
from ledgerframe.operators.cascade.marking import Seed, filter_seed_rows
from ledgerframe.operators.shares.repair import (
    count_removed_shares,
    preview_repairs,
    rebalance_shares,
)
from ledgerframe.sources.database import Tables
from ledgerframe.sources.schemas import STORED_SHARE
from ledgerframe.sources.scratch import StagingArea, materialize
from ledgerframe.sources.sieve import BloomFilter
from ledgerframe.sources.store import PartitionedOverwrite, TableStore

SHARES = "expense_shares"
PURGE_REPAIRS = "purge_repairs"


def compute_repaired_shares(
    tables: Tables, expense_nos: DataFrame | Sequence[int]
) -> DataFrame:
    """Rebalance the expenses in ``expense_nos`` and return all shares with a ``changed`` flag."""
    is_dataframe = isinstance(expense_nos, DataFrame)
    seed = expense_nos if is_dataframe else col("expense_no").isin(list(expense_nos))
    return _rebalance_and_cast(
        tables[SHARES], only=filter_seed_rows(tables["expenses"], seed)
    )


def repair_shares(
    store: TableStore, expense_nos: DataFrame | Sequence[int]
) -> DataFrame:
    """Rebalance the shares of each given expense to sum to 100, and publish the full table.

    ``expense_nos`` is a list of expense numbers or a DataFrame with a single ``expense_no``
    column. Returns the published rows, read back from the store, with a ``changed`` flag.
    """
    store.publish(
        {
            SHARES: PartitionedOverwrite(
                compute_repaired_shares(store, expense_nos), by="changed"
            )
        }
    )
    unchanged, changed = (
        store.parts(SHARES, [flag]).selectExpr("*", f"{flag} AS changed")
        for flag in ("false", "true")
    )
    return unchanged.union(changed)


def purge_and_rebalance(
    store: TableStore,
    owner: str,
    root: str,
    seed: Seed,
    audit: AuditContext,
    sweep_tables: Sequence[str] = (),
) -> DataFrame:
    """Run a purge, rebalance remaining expenses that lost shares to 100, and return the repairs.

    Deletes and repairs are committed atomically, so readers never see the intermediate state. If
    an interrupted run left a purge pending, that purge is completed instead of starting a new one.
    """
    if not store.progress.get("pending_purge"):
        begin_purge(store, owner, root, seed, audit, sweep_tables)
    purged_tables = pending_removal(store)
    shares, expenses = (
        purged_tables.get(name, store[name]) for name in (SHARES, "expenses")
    )
    with StagingArea(store.spark) as staging:
        shares = staging.keep(shares)
        removed_counts = count_removed_shares(store[SHARES], shares)
        affected_expenses = materialize(
            removed_counts.join(expenses, "expense_id", "left_semi")
        )
        affected_df = affected_expenses.for_join()
        candidate_shares = BloomFilter(
            affected_expenses, ["expense_id"], ["expense_id"]
        ).candidates(shares)
        repairs = preview_repairs(
            candidate_shares.join(affected_df, "expense_id", "left_semi")
        )
        changes = {
            **purged_tables,
            SHARES: _rebalance_and_cast(shares, only=affected_df).drop("changed"),
            PURGE_REPAIRS: repairs.join(affected_df, "expense_id"),
        }
        store.publish(changes, pending_purge=None)
    return store[PURGE_REPAIRS]


def _rebalance_and_cast(shares: DataFrame, only: DataFrame) -> DataFrame:
    """Rebalance the shares and cast ``share_pct`` to its declared storage type."""
    repaired = rebalance_shares(shares, only)
    return repaired.withColumn("share_pct", col("share_pct").cast(STORED_SHARE))
