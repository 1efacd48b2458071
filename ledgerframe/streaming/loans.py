"""Streaming jobs for the loan contract and rate change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.functions.money import sum_money
from ledgerframe.operators.keyed import get_latest_per_key
from ledgerframe.operators.loans import intake
from ledgerframe.operators.loans.repricing import quote_rate_changes
from ledgerframe.operators.loans.schedules import (
    add_collection_dates,
    build_schedule_in_cents,
)
from ledgerframe.operators.loans.screening import get_valid_loans
from ledgerframe.sources.scratch import StagingArea, materialize
from ledgerframe.sources.store import (
    Append,
    TableChange,
    KeyRangePartitioner,
    TableStore,
    Upsert,
)
from ledgerframe.streaming.increments import (
    add_to_totals,
    get_matching_stored_rows,
    build_changelog,
)
from ledgerframe.streaming.runner import FileFeed, publish_batches

# Tables maintained by these streams.
CURRENT_CONTRACTS = "current_contracts"
REJECTED_INTAKE = "rejected_intake"
FORECAST = "cash_forecast"
FORECAST_CONTRACTS = "forecast_contracts"
QUOTES = "rate_quotes"

_LOAN_PARTITIONER = KeyRangePartitioner("loan_id")


def keep_contracts(store: TableStore, feed: FileFeed) -> StreamingQuery:
    """Upsert each loan's latest accepted contract and quarantine rejected messages."""

    def process_batch(
        batch_df: DataFrame, _staging: StagingArea
    ) -> dict[str, TableChange]:
        incoming_df = intake.get_latest_contracts(
            batch_df, count("*").alias("accepted_messages")
        )
        candidates_df = incoming_df.union(
            get_matching_stored_rows(store, CURRENT_CONTRACTS, incoming_df, ["loan_id"])
        )
        total_accepted = F.sum("accepted_messages").alias("total")
        latest_df = get_latest_per_key(
            candidates_df, ["loan_id"], intake.MESSAGE_ORDER, total_accepted
        )
        current_df = latest_df.withColumn("accepted_messages", col("total")).drop(
            "total"
        )
        return {
            CURRENT_CONTRACTS: Upsert(
                current_df, incoming_df.select("loan_id"), _LOAN_PARTITIONER
            ),
            REJECTED_INTAKE: Append(
                intake.rejected_messages(batch_df), KeyRangePartitioner("intake_id")
            ),
        }

    validated_df = intake.validate_messages(feed.read(store.spark, "loan_intake"))
    return publish_batches(
        validated_df,
        feed,
        store,
        CURRENT_CONTRACTS,
        process_batch,
        message_id="intake_id",
    )


def keep_cash_forecast(store: TableStore, feed: FileFeed) -> StreamingQuery:
    """Maintain a monthly collections forecast from each loan's latest accepted contract.

    Schedules are derived from contracts, so only contracts are stored. When one is replaced, its
    instalments are recomputed and subtracted without affecting other loans. The store's
    ``holidays`` table must therefore stay unchanged for the lifetime of the forecast.
    """

    def process_batch(
        batch_df: DataFrame, staging: StagingArea
    ) -> dict[str, TableChange]:
        incoming_df = intake.get_latest_contracts(batch_df)
        changelog_df = staging.keep(
            build_changelog(
                store,
                FORECAST_CONTRACTS,
                incoming_df,
                ["loan_id"],
                intake.MESSAGE_ORDER,
            )
        )
        deltas_df = staging.keep(
            _compute_forecast_deltas(changelog_df, store["holidays"])
        )
        monthly_totals_df = add_to_totals(store, FORECAST, deltas_df, ["cash_month"])
        contracts_df = changelog_df.where("sign = 1").drop("sign")
        return {
            FORECAST_CONTRACTS: Upsert(
                contracts_df, changelog_df.select("loan_id"), _LOAN_PARTITIONER
            ),
            FORECAST: Upsert(
                monthly_totals_df.where("instalments > 0"),
                deltas_df.select("cash_month"),
            ),
        }

    validated_df = intake.validate_messages(feed.read(store.spark, "loan_intake"))
    return publish_batches(
        validated_df.drop("as_typed", "errors"), feed, store, FORECAST, process_batch
    )


def quote_reviews(store: TableStore, feed: FileFeed) -> StreamingQuery:
    """Append one quote per rate change, using a snapshot of ``loans`` taken at stream start."""
    valid_loans = materialize(get_valid_loans(store["loans"]).drop("asset_id"))

    def process_batch(
        batch_df: DataFrame, _staging: StagingArea
    ) -> dict[str, TableChange]:
        quotes_df = quote_rate_changes(valid_loans.for_join(), batch_df)
        return {QUOTES: Append(quotes_df, KeyRangePartitioner("change_id"))}

    rate_changes_df = feed.read(store.spark, "rate_changes")
    return publish_batches(
        rate_changes_df, feed, store, QUOTES, process_batch, message_id="change_id"
    )


def _compute_forecast_deltas(
    changelog_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    sign = col("sign")
    instalments_df = add_collection_dates(
        build_schedule_in_cents(changelog_df), holidays_df
    )
    return instalments_df.groupBy(
        trunc("effective_date", "month").alias("cash_month")
    ).agg(
        F.sum(sign).alias("instalments"),
        sum_money(sign * col("payment")).alias("payment"),
        sum_money(sign * col("interest")).alias("interest"),
    )
