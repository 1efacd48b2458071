"""Portfolio-level metrics over the repayment schedules of valid loans.

Instalments are aggregated in the task that generates them, so only partial totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    sequence,
    trunc,
    try_divide,
    when,
)

from ledgerframe.functions import amortization
from ledgerframe.functions.amortization import FRENCH, GERMAN, RATE_UNITS_PER_PERCENT
from ledgerframe.functions.dates import add_months_preserving_month_end, month_index
from ledgerframe.functions.money import MONEY, integer_divide, to_money, sum_money
from ledgerframe.operators.keyed import repartition_by_key
from ledgerframe.operators.loans.calendar import roll_business_dates
from ledgerframe.operators.loans.repricing import build_reamortized_terms
from ledgerframe.operators.loans.schedules import (
    add_collection_dates,
    build_contract_terms,
    add_due_dates,
    explode_instalments,
    remaining_instalments,
    price_instalments,
    build_schedule_in_cents,
)

RATE_UNITS_PER_BASIS_POINT = RATE_UNITS_PER_PERCENT // 100


def compute_monthly_cash_flow(
    loans: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Aggregate collections by plan type and month of the effective date.

    Business-day adjustment can put two of a loan's instalments in one month. A loan's collection
    months are non-decreasing, so ``paying_loans`` counts only its first instalment in each
    month, which avoids a distinct count over all instalments.
    """
    previous_due = add_months_preserving_month_end(
        col("start_date"), col("previous_no")
    )
    schedule = add_collection_dates(build_schedule_in_cents(loans), holidays)
    with_previous_date = roll_business_dates(
        schedule.withColumn("previous_due", previous_due),
        "previous_due",
        holidays,
        "previous_date",
    )
    return (
        with_previous_date.withColumn("cash_month", trunc("effective_date", "month"))
        .groupBy("plan_type", "cash_month")
        .agg(
            expr("count(*) AS instalments"),
            expr(
                "count_if(instalment_no = first_no OR previous_date < cash_month)"
            ).alias("paying_loans"),
            sum_money(col("payment")).alias("payment"),
            sum_money(col("interest")).alias("interest"),
            sum_money(col("principal_paid")).alias("principal_paid"),
        )
    )


def compute_year_end_balances(loans: DataFrame) -> DataFrame:
    """Compute year-end outstanding balances and weighted average rates by origination year.

    Only the last instalment due in each year is computed, not the whole schedule.
    """
    start_month = col("start_month")
    year = col("balance_year")
    balance = col("cents")
    first_year, last_year = (
        integer_divide(start_month + col(name), 12).cast("int")
        for name in ("first_no", "term")
    )
    remaining_at_year_end = greatest(
        col("term") - (year * 12 + 11 - start_month), lit(0)
    )
    with_terms = loans.withColumns(
        {
            "terms": build_contract_terms(),
            "start_month": month_index(col("start_date")),
            "vintage": F.year("start_date"),
        }
    )
    weighted_rate_sum = F.sum(balance.cast("decimal(18,0)") * col("terms.rate")).cast(
        "double"
    )
    total_balance = sum_money(balance)
    average_rate_units = try_divide(
        weighted_rate_sum, (total_balance * 100).cast("double")
    )
    return (
        repartition_by_key(with_terms, "loan_id")
        .withColumn("balance_year", explode(sequence(first_year, last_year)))
        .withColumn("cents", amortization.balance(col("terms"), remaining_at_year_end))
        .groupBy("vintage", "balance_year")
        .agg(
            count_if(balance > 0).alias("open_loans"),
            total_balance.alias("balance"),
            (average_rate_units / RATE_UNITS_PER_PERCENT).alias("average_rate_pct"),
        )
    )


def compare_plan_types(loans: DataFrame) -> DataFrame:
    """Compare each loan's total interest and first payment under French and German amortization.

    ``crossover_no`` is the first instalment with a lower payment under constant principal.
    """
    remaining = remaining_instalments()
    is_first = expr("instalment_no = first_no")
    schedule = explode_instalments(
        loans.withColumns(
            {
                "french": build_contract_terms(FRENCH),
                "german": build_contract_terms(GERMAN),
            }
        )
    )
    totals, first_payments = [], []
    for plan in ("french", "german"):
        terms = col(plan)
        interest_col = f"{plan}_interest"
        payment_col = f"{plan}_payment"
        schedule = schedule.withColumn(
            interest_col, amortization.interest(terms, remaining)
        )
        schedule = schedule.withColumn(
            payment_col, amortization.payment(terms, col(interest_col))
        )
        totals.append(sum_money(col(interest_col)).alias(interest_col))
        first_payment = to_money(F.max(when(is_first, col(payment_col))))
        first_payments.append(first_payment.alias(f"{plan}_first_payment"))
    crossover = expr("min(if(german_payment < french_payment, instalment_no, NULL))")
    return schedule.groupBy("loan_id").agg(
        *totals, *first_payments, crossover.alias("crossover_no")
    )


def reconcile_schedules(loans: DataFrame) -> DataFrame:
    """Measure the rounding differences in each loan's schedule.

    ``drift`` is the principal repaid minus the principal lent. A row is *uneven* if its
    principal paid does not equal its opening balance minus its closing balance.
    """
    has_mismatch = expr("opening_balance - principal_paid <> closing_balance")
    total_repaid = sum_money(col("principal_paid"))
    return (
        build_schedule_in_cents(loans)
        .groupBy("loan_id")
        .agg(
            total_repaid.alias("total_principal"),
            sum_money(col("interest")).alias("total_interest"),
            (total_repaid - to_money(F.max("terms.principal")))
            .cast(MONEY)
            .alias("drift"),
            count_if(has_mismatch).cast("int").alias("uneven_rows"),
            F.min(when(has_mismatch, col("instalment_no"))).alias("first_uneven_no"),
        )
    )


def compute_rate_shock_impact(
    loans: DataFrame, as_of: date, shocks_bp: Sequence[int]
) -> DataFrame:
    """Reamortize loans active on ``as_of`` under each rate shock and aggregate the impact.

    Reamortization starts at the first instalment due on or after that date. Rates are floored
    at zero.
    """
    start = col("start_date")
    as_of_date = lit(as_of.isoformat()).cast("date")
    months = month_index(as_of_date) - month_index(start)
    next_no = months + (
        add_months_preserving_month_end(start, months) < as_of_date
    ).cast("int")
    active_loans = (
        loans.withColumn("instalment_no", greatest(next_no, "first_no"))
        .where("instalment_no <= term")
        .withColumn("terms", build_contract_terms())
        .withColumn("owed", amortization.balance(col("terms"), remaining_instalments()))
        .drop("first_no")
        .withColumnRenamed("instalment_no", "first_no")
    )
    rate_shift = col("shock_bp").cast("bigint") * RATE_UNITS_PER_BASIS_POINT
    rate = greatest(col("terms.rate") + rate_shift, lit(0))
    scenarios = active_loans.withColumn("shock_bp", explode(lit(list(shocks_bp))))
    reamortized = scenarios.withColumn(
        "terms", build_reamortized_terms(col("owed"), rate, col("first_no"))
    )
    is_first = expr("instalment_no = first_no")
    return (
        price_instalments(explode_instalments(reamortized))
        .groupBy("shock_bp", "plan_type")
        .agg(
            count_if(is_first).alias("running_loans"),
            sum_money(when(is_first, col("owed"))).alias("balance"),
            sum_money(when(is_first, col("payment"))).alias("next_payment"),
            sum_money(col("interest")).alias("remaining_interest"),
        )
    )


def estimate_payment_quantiles(
    loans: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the named payment quantiles by plan type and due year.

    Each estimate is an actual payment whose rank differs from the exact quantile's by at most
    ``rank_error`` times the group size.
    """
    estimates = percentile_approx(
        "payment", list(quantiles.values()), round(1 / rank_error)
    )
    aggregated = (
        add_due_dates(build_schedule_in_cents(loans))
        .groupBy("plan_type", F.year("due_date").alias("due_year"))
        .agg(count("*").alias("instalments"), estimates.alias("estimates"))
    )
    quantile_columns = {
        name: to_money(col("estimates")[i]) for i, name in enumerate(quantiles)
    }
    return aggregated.withColumns(quantile_columns).drop("estimates")
