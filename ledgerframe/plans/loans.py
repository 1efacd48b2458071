"""Queries for loan contracts, amortization schedules and portfolio reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerframe.functions.amortization import FRENCH, GERMAN
from ledgerframe.jobs import loans as jobs
from ledgerframe.operators.loans import (
    calendar,
    intake,
    ledger,
    portfolio,
    repricing,
    schedules,
    screening,
    yields,
)
from ledgerframe.plans.estate import BATCH_RUN, create_empty_store
from ledgerframe.sources.database import Tables
from ledgerframe.sources.scratch import new_scratch_path
from ledgerframe.sources.store import open_database

CLOSING_DATE = date(2024, 12, 31)
RATE_SHOCKS_BP = (-100, 0, 100, 200)
PAYMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_INSTALMENT = ("loan_id", "instalment_no")
_DATES = ("due_date", "effective_date")


def french_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the French (constant-payment) schedule for manually entered contracts."""
    return _run_plan_job(spark, data_dir, FRENCH)


def german_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the German (constant-principal) schedule for manually entered contracts."""
    return _run_plan_job(spark, data_dir, GERMAN)


def parse_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse loan intake messages, listing the fields that failed to parse."""
    intake_df = open_database(spark, data_dir)["loan_intake"]
    raw_terms_df = intake_df.selectExpr("intake_id", "loan_id", *screening.TERM_COLUMNS)
    return intake.parse_loans(raw_terms_df.distinct())


def screen_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each loan can be scheduled and report the reason for any rejection."""
    return jobs.validate_loan_table(create_empty_store(spark, data_dir))


def upsert_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest accepted intake contracts into the loan book and return the result."""
    return jobs.merge_intake(create_empty_store(spark, data_dir))


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each loan's latest rate change and return all loan rows."""
    merged_df = jobs.apply_latest_rates(create_empty_store(spark, data_dir))
    return merged_df.select(
        "loan_id", "principal", "annual_rate_pct", "previous_rate_pct", "updated"
    )


def refresh_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the schedules changed by the intake feed and summarize each loan's stored schedule."""
    return jobs.refresh_plans(create_empty_store(spark, data_dir))


def expand_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outstanding instalment with its counters and periodic rate."""
    instalments_df = schedules.expand_instalments(
        _load_valid_loans(open_database(spark, data_dir))
    )
    return instalments_df.select(
        *_INSTALMENT, "previous_no", "remaining", "periodic_rate"
    )


def due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instalment due dates at both monthly and contractual payment frequency."""
    loans_df = _load_valid_loans(open_database(spark, data_dir))
    monthly_df = schedules.add_due_dates(schedules.explode_instalments(loans_df))
    due_dates_df = schedules.add_due_dates(
        monthly_df, schedules.months_per_payment(), "period_due_date"
    )
    return due_dates_df.select(*_INSTALMENT, "due_date", "period_due_date")


def roll_business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instalment's collection date and the business-day rule applied."""
    return _compute_rolled_dates(open_database(spark, data_dir))


def closed_day_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instalments rolled onto another non-business day, with the next business day."""
    tables = open_database(spark, data_dir)
    collections_df = _compute_rolled_dates(tables).drop("rule_no")
    return calendar.find_closed_day_collections(collections_df, tables["holidays"])


def annuity_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded annuity factor and level payment per constant-payment instalment."""
    return schedules.compute_annuity_terms(
        _load_valid_loans(open_database(spark, data_dir), FRENCH)
    )


def french_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the amortization schedule for all French (constant-payment) loans."""
    tables = open_database(spark, data_dir)
    schedule_df = schedules.build_french_schedule(
        _load_valid_loans(tables, FRENCH), tables["holidays"]
    )
    return schedule_df.select(*_INSTALMENT, *schedules.AMOUNT_COLUMNS, *_DATES)


def german_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the amortization schedule for all German (constant-principal) loans."""
    tables = open_database(spark, data_dir)
    schedule_df = schedules.build_german_schedule(
        _load_valid_loans(tables, GERMAN), tables["holidays"]
    )
    return schedule_df.select(*_INSTALMENT, *schedules.AMOUNT_COLUMNS, *_DATES)


def reprice_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice loans using their latest valid rate change."""
    tables = open_database(spark, data_dir)
    return repricing.reprice_loans(_load_valid_loans(tables), tables["rate_changes"])


def rebase_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reissue repriced loans as new contracts with instalments numbered from 1."""
    return repricing.rebase_loans(reprice_loans(spark, data_dir))


def rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's rate history by instalment range."""
    tables = open_database(spark, data_dir)
    periods_df = repricing.build_rate_periods(
        _load_valid_loans(tables), tables["rate_changes"]
    )
    return periods_df.select(
        "loan_id", "period_no", "from_no", "to_no", "annual_rate_pct"
    )


def variable_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's schedule with all of its rate changes applied."""
    tables = open_database(spark, data_dir)
    return repricing.build_variable_rate_schedule(
        _load_valid_loans(tables), tables["rate_changes"]
    )


def close_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-end outstanding balance and next payment for each active loan."""
    return jobs.close_book(create_empty_store(spark, data_dir), CLOSING_DATE)


def first_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger breakdown of each constant-payment loan's first outstanding instalment."""
    breakdown_df = ledger.compute_first_instalments(
        _load_valid_loans(open_database(spark, data_dir), FRENCH)
    )
    return breakdown_df.select(*_INSTALMENT, *schedules.AMOUNT_COLUMNS)


def rolled_forward_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each constant-payment loan's balance forward to maturity in whole cents."""
    return ledger.build_roll_forward_schedule(
        _load_valid_loans(open_database(spark, data_dir), FRENCH)
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan collections by month and plan type."""
    tables = open_database(spark, data_dir)
    return portfolio.compute_monthly_cash_flow(
        _load_valid_loans(tables), tables["holidays"]
    )


def year_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate year-end outstanding balances by loan vintage and year."""
    return portfolio.compute_year_end_balances(
        _load_valid_loans(open_database(spark, data_dir))
    )


def compare_plan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loan's cost under constant-payment and constant-principal amortization."""
    return portfolio.compare_plan_types(
        _load_valid_loans(open_database(spark, data_dir))
    )


def reconcile_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rounding differences in each loan's schedule."""
    return portfolio.reconcile_schedules(
        _load_valid_loans(open_database(spark, data_dir))
    )


def rate_shock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of the standard rate shocks on loans active on the batch run date."""
    loans_df = _load_valid_loans(open_database(spark, data_dir))
    return portfolio.compute_rate_shock_impact(
        loans_df, BATCH_RUN.at.date(), RATE_SHOCKS_BP
    )


def effective_annual_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective annual yield of each loan with monthly payments."""
    tables = open_database(spark, data_dir)
    return yields.compute_effective_annual_yield(
        _load_valid_loans(tables), tables["holidays"]
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 instalment payments by year and plan type."""
    loans_df = _load_valid_loans(open_database(spark, data_dir))
    return portfolio.estimate_payment_quantiles(loans_df, PAYMENT_QUANTILES)


def _load_valid_loans(tables: Tables, plan_type: str | None = None) -> DataFrame:
    loans_df = screening.get_valid_loans(tables["loans"])
    return loans_df.where(col("plan_type") == plan_type) if plan_type else loans_df


def _compute_rolled_dates(tables: Tables) -> DataFrame:
    due_dates_df = schedules.add_due_dates(
        schedules.explode_instalments(_load_valid_loans(tables))
    )
    rolled_df = calendar.roll_business_dates(
        due_dates_df, "due_date", tables["holidays"], rule_col="rule_no"
    )
    return rolled_df.select(*_INSTALMENT, *_DATES, "rule_no")


def _run_plan_job(spark: SparkSession, data_dir: str, plan_type: str) -> DataFrame:
    tables = open_database(spark, data_dir)
    return jobs.build_plan(
        spark,
        intake_path=tables.path_of("loan_intake"),
        holidays_path=tables.path_of("holidays"),
        output=new_scratch_path(spark, "plan"),
        plan_type=plan_type,
    )
