"""Repayment schedules for a portfolio of valid loans.

Loans are shuffled once, before being exploded into roughly 200 times as many instalment rows.
Instalments and their amounts and dates are computed in a single stage with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerframe.functions import amortization
from ledgerframe.functions.amortization import FRENCH, GERMAN
from ledgerframe.functions.dates import add_months_preserving_month_end
from ledgerframe.functions.money import MONEY_TOTAL, to_cents, to_money
from ledgerframe.operators.keyed import repartition_by_key
from ledgerframe.operators.loans.calendar import roll_business_dates
from ledgerframe.operators.loans.screening import instalment_count

AMOUNT_COLUMNS = (
    "payment",
    "interest",
    "principal_paid",
    "opening_balance",
    "closing_balance",
)
SCHEDULE_COLUMNS = (
    "loan_id",
    "instalment_no",
    "periodic_rate",
    *AMOUNT_COLUMNS,
    "due_date",
    "effective_date",
    "remaining",
    "previous_no",
)


def build_contract_terms(plan_type: str | None = None) -> Column:
    """Build a loan's amortization terms, optionally overriding its ``plan_type``.

    Evaluation raises an error if the principal or rate is negative, or the frequency is below one.
    """
    principal = expr("""
        if(principal < 0 OR annual_rate_pct < 0 OR payments_per_year < 1,
           raise_error(concat('loan ', loan_id, ' cannot be scheduled; screen the loans first')),
           principal)""")
    return amortization.loan_terms(
        lit(plan_type) if plan_type else col("plan_type"),
        to_cents(principal),
        amortization.to_rate_units(col("annual_rate_pct")),
        col("payments_per_year"),
        instalment_count(),
    )


def remaining_instalments() -> Column:
    """Return the number of remaining instalments, including the current ``instalment_no``."""
    return expr("term - instalment_no + 1")


def explode_instalments(loans: DataFrame, in_place: bool = False) -> DataFrame:
    """Explode each loan into one row per ``instalment_no`` from ``first_no`` to ``term``.

    Set ``in_place`` to skip repartitioning when the loans already span enough partitions.
    """
    loans = loans.where("first_no <= term")
    if not in_place:
        loans = repartition_by_key(loans, "loan_id")
    return loans.selectExpr("*", "explode(sequence(first_no, term)) AS instalment_no")


def expand_instalments(loans: DataFrame, in_place: bool = False) -> DataFrame:
    """Return one row per outstanding instalment, with loan columns, counters and periodic rate."""
    rate = amortization.to_rate_units(col("annual_rate_pct"))
    periodic_rate = rate / amortization.rate_divisor(col("payments_per_year"))
    with_rate = loans.withColumn("periodic_rate", periodic_rate)
    return explode_instalments(with_rate, in_place).selectExpr(
        "*", "instalment_no - 1 AS previous_no", "term - instalment_no AS remaining"
    )


def add_due_dates(
    instalments: DataFrame,
    months_per_period: Column | int = 1,
    result_col: str = "due_date",
) -> DataFrame:
    """Add each instalment's due date, always calculated from the loan's ``start_date``.

    Due dates are monthly regardless of the loan's payment frequency unless ``months_per_period``
    is overridden; see :func:`months_per_payment`.
    """
    months = col("instalment_no") * months_per_period
    return instalments.withColumn(
        result_col, add_months_preserving_month_end(col("start_date"), months)
    )


def months_per_payment() -> Column:
    """Return the number of months between payments, or null if it is not an integer."""
    return expr(
        "if(12 % payments_per_year = 0, CAST(12 div payments_per_year AS int), NULL)"
    )


def compute_annuity_terms(loans: DataFrame) -> DataFrame:
    """Compute the unrounded annuity factor and level payment per constant-payment instalment."""
    terms = col("terms")
    level_payment = col("principal") / amortization.annuity_factor(
        terms, terms["count"]
    )
    with_terms = loans.withColumn("terms", build_contract_terms(FRENCH))
    return explode_instalments(
        with_terms.withColumn("level_payment", level_payment)
    ).select(
        "loan_id",
        "instalment_no",
        amortization.annuity_factor(terms, remaining_instalments()).alias(
            "annuity_factor"
        ),
        "level_payment",
    )


def price_instalments(instalments: DataFrame) -> DataFrame:
    """Add ``AMOUNT_COLUMNS``, in cents, to instalments that have a ``terms`` column."""
    terms = col("terms")
    remaining = remaining_instalments()
    interest = col("interest")
    payment = amortization.payment(terms, interest)
    return instalments.withColumns(
        {
            "interest": amortization.interest(terms, remaining),
            "opening_balance": amortization.balance(terms, remaining),
            "closing_balance": amortization.balance(terms, remaining - 1),
        }
    ).withColumns({"payment": payment, "principal_paid": payment - interest})


def build_schedule_in_cents(loans: DataFrame, in_place: bool = False) -> DataFrame:
    """Return every instalment with its loan columns and amounts in cents, for aggregation."""
    with_terms = loans.withColumn("terms", build_contract_terms())
    return price_instalments(expand_instalments(with_terms, in_place))


def convert_amounts_to_decimal(instalments: DataFrame) -> DataFrame:
    """Convert ``AMOUNT_COLUMNS`` from cents to decimals."""
    return instalments.withColumns(
        {name: to_money(col(name)) for name in AMOUNT_COLUMNS}
    )


def add_collection_dates(
    instalments: DataFrame, holidays: DataFrame | None
) -> DataFrame:
    """Add each instalment's ``due_date`` and the ``effective_date`` on which it is collected."""
    return roll_business_dates(add_due_dates(instalments), "due_date", holidays)


def build_repayment_schedule(
    loans: DataFrame, holidays: DataFrame | None = None, in_place: bool = False
) -> DataFrame:
    """Build each loan's full repayment schedule according to its ``plan_type``.

    With ``in_place``, the result preserves the partitioning and row order of ``loans``.
    """
    schedule = add_collection_dates(build_schedule_in_cents(loans, in_place), holidays)
    return convert_amounts_to_decimal(schedule).selectExpr(*SCHEDULE_COLUMNS)


def build_french_schedule(
    loans: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Build a constant-payment schedule for every loan."""
    return build_repayment_schedule(
        loans.withColumn("plan_type", lit(FRENCH)), holidays
    )


def build_german_schedule(
    loans: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Build a constant-principal schedule, with decreasing payments, for every loan."""
    return build_repayment_schedule(
        loans.withColumn("plan_type", lit(GERMAN)), holidays
    )


def summarize_schedules(schedule: DataFrame) -> DataFrame:
    """Return each loan's instalment count, first and last collection dates, and totals."""
    return schedule.groupBy("loan_id").agg(
        expr("count(*) AS instalments"),
        expr("min(effective_date) AS first_effective_date"),
        expr("max(effective_date) AS last_effective_date"),
        F.sum("payment").cast(MONEY_TOTAL).alias("total_payment"),
        F.sum("interest").cast(MONEY_TOTAL).alias("total_interest"),
    )
