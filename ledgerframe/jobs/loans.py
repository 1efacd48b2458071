"""Jobs that maintain the loan book and its repayment plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgerframe.functions.amortization import PLAN_TYPES
from ledgerframe.operators.keyed import get_latest_per_key
from ledgerframe.operators.loans import intake, screening
from ledgerframe.operators.loans.closing import loan_positions
from ledgerframe.operators.loans.repricing import REVIEW_ORDER
from ledgerframe.operators.loans.schedules import (
    build_repayment_schedule,
    summarize_schedules,
)
from ledgerframe.operators.merge import merge_update
from ledgerframe.sources.database import create_literal_table, read_table
from ledgerframe.sources.scratch import materialize
from ledgerframe.sources.store import (
    TableChange,
    KeyRangePartitioner,
    TableStore,
    Upsert,
)

# Output tables.
CONTRACTS = "contracts"
PLAN = "repayment_plan"
LOAN_BOOK = "loan_book"
LOAN_VERDICTS = "loan_verdicts"
REJECTED_LOANS = "rejected_loans"
REJECTED_MESSAGES = "rejected_messages"
POSITIONS = "loan_positions"

# At about 200 instalments per loan, each key range of the plan holds close to a million rows.
PLAN_RANGES = KeyRangePartitioner("loan_id", width=4096)
_LOANS_PER_TASK = 4096


def build_plan(
    spark: SparkSession,
    intake_path: str,
    holidays_path: str,
    output: str,
    plan_type: str,
) -> DataFrame:
    """Build, publish and return the repayment plan for manually entered ``plan_type`` contracts.

    Each loan uses its latest accepted message. The parsed contracts, the plan and the rejected
    messages atomically overwrite the output of any previous run.
    """
    if plan_type not in PLAN_TYPES:
        raise ValueError(
            f"the plan type must be one of {PLAN_TYPES}, not {plan_type!r}"
        )
    validated_messages = _parse_and_validate_messages(
        read_table(spark, intake_path, "loan_intake")
    )
    contracts = intake.get_latest_contracts(validated_messages).where(
        col("plan_type") == plan_type
    )
    store = TableStore(spark, output)
    store.publish(
        {
            PLAN: build_repayment_schedule(
                contracts, read_table(spark, holidays_path, "holidays")
            ),
            CONTRACTS: contracts,
            REJECTED_MESSAGES: intake.rejected_messages(validated_messages),
        }
    )
    return store[PLAN]


def get_sorted_plan(store: TableStore) -> DataFrame:
    """Return the stored plan sorted by loan and instalment number."""
    return store[PLAN].orderBy("loan_id", "instalment_no")


def validate_loan_table(store: TableStore) -> DataFrame:
    """Publish and return a validation result for each loan, and quarantine the rejected rows."""
    loans = store["loans"]
    validated_loans = screening.validate_loans(loans)
    results = materialize(
        validated_loans.select("loan_id", "verdict", "instalments", "source_rows")
    ).frame
    store.publish(
        {
            LOAN_VERDICTS: results,
            REJECTED_LOANS: screening.get_rejected_loan_rows(loans, results),
        }
    )
    return store[LOAN_VERDICTS]


def merge_intake(store: TableStore) -> DataFrame:
    """Upsert the intake feed into the loan book and return the book.

    The first run initializes the book from the valid loans. ``outcome`` records the merge result
    for each loan. If the store contains a plan, the instalments of changed loans are rebuilt in
    the same commit.
    """
    if LOAN_BOOK not in store:
        store.publish({LOAN_BOOK: screening.get_valid_loans(store["loans"])})
    validated_messages = _parse_and_validate_messages(store["loan_intake"])
    book = intake.upsert_loans(
        store[LOAN_BOOK].drop("outcome"),
        intake.get_latest_contracts(validated_messages),
    )
    changes: dict[str, TableChange] = {
        LOAN_BOOK: book,
        REJECTED_MESSAGES: intake.rejected_messages(validated_messages),
    }
    if PLAN in store:
        changed_loans = book.where(col("outcome") != intake.UNCHANGED)
        changes[PLAN] = _build_plan_upsert(store, changed_loans)
    store.publish(changes)
    return store[LOAN_BOOK]


def refresh_plans(store: TableStore) -> DataFrame:
    """Refresh the plan from the intake feed and return a per-loan summary of the stored result.

    The first run builds the plan for the whole book. Later runs are incremental: they compute
    instalments only for new and amended loans and rewrite only the affected key ranges. The
    ``rebuilt`` column flags those loans.
    """
    if PLAN not in store:
        book = (
            store[LOAN_BOOK]
            if LOAN_BOOK in store
            else screening.get_valid_loans(store["loans"])
        )
        store.publish({PLAN: _build_plan_upsert(store, book), LOAN_BOOK: book})
    is_rebuilt = (col("outcome") != intake.UNCHANGED).alias("rebuilt")
    outcomes = merge_intake(store).select("loan_id", is_rebuilt)
    return summarize_schedules(store[PLAN]).join(outcomes, "loan_id")


def apply_latest_rates(store: TableStore) -> DataFrame:
    """Update each loan row with its latest reviewed rate, unless that is negative or missing.

    Returns the published rows with ``previous_rate_pct`` and an ``updated`` flag.
    """
    reviews = store["rate_changes"].select("loan_id", "annual_rate_pct", *REVIEW_ORDER)
    new_rate = col("source.annual_rate_pct")
    old_rate = col("target.annual_rate_pct")
    loans = store["loans"]
    merged = merge_update(
        target=loans,
        source=get_latest_per_key(reviews, ["loan_id"], REVIEW_ORDER).drop(
            *REVIEW_ORDER
        ),
        on=["loan_id"],
        assignments={"annual_rate_pct": new_rate, "previous_rate_pct": old_rate},
        where=(new_rate >= 0) & (new_rate != old_rate),
        flag="updated",
    )
    merged = materialize(merged).frame
    store.publish({"loans": merged.select(loans.columns)})
    return merged


def close_book(store: TableStore, day: date) -> DataFrame:
    """Publish and return the positions of active loans as of ``day``.

    Positions are upserted by ``closing_date``, replacing any existing rows for that date.
    """
    loans = screening.get_valid_loans(store["loans"])
    positions = loan_positions(loans, store["rate_changes"], store["holidays"], day)
    snapshot = positions.withColumn("closing_date", lit(day))
    upsert_keys = create_literal_table(store.spark, [(day,)], "closing_date date")
    store.publish(
        {
            POSITIONS: Upsert(
                snapshot, upsert_keys, KeyRangePartitioner("unix_date(closing_date)", 1)
            )
        }
    )
    return store.lookup(POSITIONS, upsert_keys).select(positions.columns)


def _build_plan_upsert(store: TableStore, loans: DataFrame) -> Upsert:
    """Build the plan upsert, pre-sorting loans by key range to avoid shuffling their instalments."""
    book = materialize(loans)
    num_partitions = max(
        book.rows // _LOANS_PER_TASK, store.spark.sparkContext.defaultParallelism
    )
    sort_keys = expr(PLAN_RANGES.sql()), "loan_id"
    sorted_loans = book.frame.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    plans = build_repayment_schedule(sorted_loans, store["holidays"], in_place=True)
    return Upsert(plans, book.frame.select("loan_id"), PLAN_RANGES, in_series=True)


def _parse_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Validate and materialize the messages so the accepted and rejected outputs share one parse."""
    return materialize(intake.validate_messages(messages)).frame
