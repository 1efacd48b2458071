"""Outstanding amounts for each active loan as of a given date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from ledgerframe.functions.dates import add_months_preserving_month_end, month_index
from ledgerframe.functions.money import divide_rounded, to_money
from ledgerframe.operators.loans.repricing import reamortize_rate_periods
from ledgerframe.operators.loans.schedules import (
    add_collection_dates,
    price_instalments,
)


def loan_positions(
    loans: DataFrame,
    rate_changes: DataFrame,
    holidays: DataFrame | None,
    as_of_date: date,
) -> DataFrame:
    """Return the balance, accrued interest, payoff and next instalment of each active loan.

    Instalments due on or before ``as_of_date`` count as paid. The next instalment's interest
    accrues evenly over the days of its period. Rate changes apply, but only that instalment is
    priced.
    """
    as_of = lit(as_of_date)
    start_date = col("start_date")
    elapsed_months = month_index(as_of) - month_index(start_date)
    next_no = elapsed_months + (
        add_months_preserving_month_end(start_date, elapsed_months) <= as_of
    ).cast("int")
    active_loans = loans.withColumn("next_no", next_no).where(
        "next_no BETWEEN first_no AND term"
    )
    periods = reamortize_rate_periods(
        active_loans, rate_changes, "start_date", "next_no"
    )
    current_periods = periods.where("next_no BETWEEN from_no AND to_no")
    next_instalments = price_instalments(
        current_periods.withColumn("instalment_no", col("next_no"))
    )

    accrual_start = add_months_preserving_month_end(start_date, col("next_no") - 1)
    accrued_interest = divide_rounded(
        col("interest") * datediff(as_of, accrual_start),
        datediff("due_date", accrual_start),
    )
    return add_collection_dates(next_instalments, holidays).select(
        "loan_id",
        "next_no",
        to_money(col("opening_balance")).alias("balance"),
        to_money(accrued_interest).alias("accrued_interest"),
        to_money(col("opening_balance") + accrued_interest).alias("payoff"),
        to_money(col("payment")).alias("next_payment"),
        col("effective_date").alias("next_collection"),
    )
