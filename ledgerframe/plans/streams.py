"""Queries that run a stream over all available input and return the stored output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.operators.cascade.report import union_rows_with_ids
from ledgerframe.plans.estate import (
    BATCH_RUN,
    LINKED_AUDITED_TABLES,
    OWNER,
    create_empty_store,
)
from ledgerframe.sources.store import TableStore
from ledgerframe.streaming import loans, requests, shares
from ledgerframe.streaming.runner import FileFeed


def stream_loan_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted contract for each loan."""
    store = _run_stream_to_completion(
        spark, data_dir, loans.keep_contracts, "loan_intake"
    )
    return store[loans.CURRENT_CONTRACTS].drop("sent_at")


def stream_plan_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cash flow forecast for the contracts in the intake feed."""
    return _run_stream_to_completion(
        spark, data_dir, loans.keep_cash_forecast, "loan_intake"
    )[loans.FORECAST]


def stream_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one repricing quote per rate change."""
    return _run_stream_to_completion(
        spark, data_dir, loans.quote_reviews, "rate_changes"
    )[loans.QUOTES]


def stream_share_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses whose current shares do not sum to 100%."""
    store = _run_stream_to_completion(
        spark, data_dir, shares.watch_residuals, "expense_shares"
    )
    return store[shares.UNBALANCED_EXPENSES]


def stream_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referential integrity check result for each accepted or quarantined recharge."""
    store = _run_stream_to_completion(
        spark, data_dir, shares.check_recharges, "recharges"
    )
    checked_df = store[shares.ACCEPTED_RECHARGES].union(
        store[shares.QUARANTINED_RECHARGES]
    )
    return checked_df.select("recharge_id", "amount", "verdict", "quarantined")


def stream_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all soft-delete requests and return the rows marked as deleted."""
    start = partial(requests.apply_soft_deletes, owner=OWNER, audit=BATCH_RUN)
    store = _run_stream_to_completion(spark, data_dir, start, "work_requests")
    soft_deleted_by_table = {
        name: store[name].where(BATCH_RUN.is_marked()) for name in LINKED_AUDITED_TABLES
    }
    return union_rows_with_ids(soft_deleted_by_table, BATCH_RUN.time_col)


def stream_request_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by day and request kind."""
    store = _run_stream_to_completion(
        spark, data_dir, requests.count_activity, "work_requests"
    )
    return store[requests.DAILY_ACTIVITY]


def stream_undone_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair delete requests with restore requests for the same asset in the next seven days."""
    store = _run_stream_to_completion(
        spark, data_dir, requests.pair_undone_deletes, "work_requests"
    )
    return store[requests.UNDONE_DELETES]


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[TableStore, FileFeed], StreamingQuery],
    source_table: str,
) -> TableStore:
    store = create_empty_store(spark, data_dir)
    start(store, FileFeed(store.path_of(source_table))).awaitTermination()
    return store
