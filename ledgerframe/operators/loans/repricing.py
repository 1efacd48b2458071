"""Apply rate reviews by reamortizing the balance outstanding at the reviewed instalment.

A review is valid if its loan is valid, its rate is non-negative and its instalment is one of
the loan's outstanding instalments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from ledgerframe.functions import amortization
from ledgerframe.functions.arrays import running_states
from ledgerframe.functions.dates import add_months_preserving_month_end
from ledgerframe.functions.money import to_cents, to_money
from ledgerframe.operators.keyed import get_latest_per_key, repartition_by_key
from ledgerframe.operators.loans.schedules import (
    AMOUNT_COLUMNS,
    convert_amounts_to_decimal,
    build_contract_terms,
    remaining_instalments,
    price_instalments,
)
from ledgerframe.operators.loans.screening import MAX_TERM

# Sort key for reviews; the highest value identifies the latest review.
REVIEW_ORDER = ("agreed_at", "change_id")


def build_reamortized_terms(
    principal: Column, rate: Column, first_no: Column
) -> Column:
    """Build terms from ``first_no`` on, with ``principal`` in cents and ``rate`` in rate units."""
    count = col("term") - first_no + 1
    return amortization.loan_terms(
        col("plan_type"), principal, rate, col("payments_per_year"), count
    )


def reprice_loans(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Reprice each loan using its latest valid review, preserving instalment numbers.

    ``old_payment`` and ``new_payment`` are the reviewed instalment's payment before and after
    repricing. The result contains valid loans and can be scheduled directly.
    """
    latest = get_latest_per_key(
        _get_valid_reviews(loans, changes), ["loan_id"], REVIEW_ORDER
    )
    return _add_quote(latest).selectExpr(
        "loan_id",
        "plan_type",
        "start_date",
        "term",
        "payments_per_year",
        "balance AS principal",
        "new_rate_pct AS annual_rate_pct",
        "instalment_no AS first_no",
        "old_payment",
        "new_payment",
    )


def rebase_loans(loans: DataFrame) -> DataFrame:
    """Renumber mid-term loans from instalment 1, with a later start date and a shorter term.

    ``shifted_dates`` counts the instalments whose due date changes. This happens only when the
    new start date is a month end and the original was not.
    """
    start = col("start_date")
    new_start = col("new_start")
    offset = col("first_no") - 1
    new_term = col("term") - offset

    def is_due_date_shifted(instalment_no: Column) -> Column:
        old_due = add_months_preserving_month_end(start, instalment_no + offset)
        return add_months_preserving_month_end(new_start, instalment_no) != old_due

    becomes_month_end = (last_day(new_start) == new_start) & (last_day(start) != start)
    shifted_count = size(F.filter(sequence(lit(1), new_term), is_due_date_shifted))
    with_new_start = loans.withColumn(
        "new_start", add_months_preserving_month_end(start, offset)
    )
    return with_new_start.withColumn(
        "shifted_dates", when(becomes_month_end, shifted_count).otherwise(0)
    ).select(
        "loan_id",
        "plan_type",
        new_start.alias("start_date"),
        new_term.alias("term"),
        "payments_per_year",
        "principal",
        "annual_rate_pct",
        lit(1).alias("first_no"),
        "shifted_dates",
    )


def quote_rate_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Quote each review independently; ``verdict`` gives the rejection reason for invalid ones."""
    verdict = expr("""
        CASE
            WHEN term IS NULL THEN 'NO_LOAN'
            WHEN (new_rate_pct >= 0) IS NOT TRUE THEN 'BAD_RATE'
            WHEN (instalment_no BETWEEN first_no AND term) IS NOT TRUE THEN 'BAD_INSTALMENT'
            ELSE 'QUOTED'
        END""")
    validated = (
        _select_review_columns(changes)
        .join(loans, "loan_id", "left")
        .withColumn("verdict", verdict)
    )
    is_quoted = col("verdict") == "QUOTED"
    # Null out these two inputs for rejected reviews so that all three amounts evaluate to null.
    masked_inputs = {
        name: when(is_quoted, col(name)) for name in ("principal", "instalment_no")
    }
    return _add_quote(validated.withColumns(masked_inputs)).select(
        "change_id", "loan_id", "verdict", "balance", "old_payment", "new_payment"
    )


def build_rate_periods(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each loan's gapless rate history, with one row per run of instalments at one rate.

    ``annual_rate_pct`` is the period's rate, and ``from_no`` and ``to_no`` are its first and
    last instalment. Other loan columns are preserved. Only the latest review of each instalment
    is used, so a loan's window partition has at most one row per instalment.
    """
    passthrough_columns = [name for name in loans.columns if name != "annual_rate_pct"]
    reviews = _deduplicate_reviews(changes).withColumnRenamed(
        "loan_id", "reviewed_loan"
    )
    join_condition = expr(
        "loan_id = reviewed_loan AND instalment_no BETWEEN first_no AND term"
    )
    review_window = Window.partitionBy("loan_id").orderBy("instalment_no")
    # A loan's first row also emits a period at the contract rate, unless it reviews first_no.
    period_starts = expr(
        """
        inline(array_compact(array(
            if(is_first AND NOT instalment_no <=> first_no,
               named_struct('from_no', first_no, 'annual_rate_pct', annual_rate_pct), NULL),
            if(instalment_no IS NOT NULL,
               named_struct('from_no', instalment_no, 'annual_rate_pct', new_rate_pct), NULL))))"""
    )
    period_window = Window.partitionBy("loan_id").orderBy("from_no")
    rate = col("annual_rate_pct")
    return (
        loans.join(reviews, join_condition, "left")
        .withColumn("is_first", row_number().over(review_window) == 1)
        .select(*passthrough_columns, period_starts)
        .withColumn("continues", lag(rate).over(period_window).eqNullSafe(rate))
        .where("NOT continues")
        .select(
            *passthrough_columns,
            row_number().over(period_window).alias("period_no"),
            "from_no",
            coalesce(lead("from_no").over(period_window) - 1, "term").alias("to_no"),
            rate,
        )
    )


def build_variable_rate_schedule(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each loan's schedule across all its reviews, reamortizing at every rate change."""
    instalments = reamortize_rate_periods(loans, changes).selectExpr(
        "*", "explode(sequence(from_no, to_no)) AS instalment_no"
    )
    return convert_amounts_to_decimal(price_instalments(instalments)).selectExpr(
        "loan_id", "instalment_no", "period_no", "annual_rate_pct", *AMOUNT_COLUMNS
    )


def reamortize_rate_periods(
    loans: DataFrame, changes: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each rate period with its amortization ``terms`` and ``passthrough_columns``.

    Only the balance carried between periods needs a recurrence, which runs over the loan's array
    of periods. Instalments within each period can then be computed in closed form.
    """
    period_struct = struct(
        "period_no",
        "from_no",
        "to_no",
        "annual_rate_pct",
        amortization.to_rate_units(col("annual_rate_pct")).alias("rate"),
    )
    loan_columns = (
        "loan_id",
        "plan_type",
        "term",
        "payments_per_year",
        "principal",
        *passthrough_columns,
    )
    rate_histories = (
        build_rate_periods(loans, changes)
        .groupBy(*loan_columns)
        .agg(sort_array(collect_list(period_struct)).alias("periods"))
    )

    def compute_period_closing(opening: Column, period: Column) -> Column:
        terms = build_reamortized_terms(opening, period["rate"], period["from_no"])
        return amortization.balance(terms, col("term") - period["to_no"])

    openings = running_states(
        col("periods"), to_cents(col("principal")), compute_period_closing
    )
    return (
        repartition_by_key(rate_histories, "loan_id")
        .select(*loan_columns, inline(arrays_zip("periods", openings.alias("opening"))))
        .where("periods IS NOT NULL")
        .select(*loan_columns, "periods.*", "opening")
        .withColumn(
            "terms",
            build_reamortized_terms(col("opening"), col("rate"), col("from_no")),
        )
    )


def _select_review_columns(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "loan_id", "instalment_no", "annual_rate_pct AS new_rate_pct", *REVIEW_ORDER
    )


def _deduplicate_reviews(changes: DataFrame) -> DataFrame:
    """Keep the latest in-range review per loan and instalment (at most ``MAX_TERM`` per loan)."""
    range_filter = f"new_rate_pct >= 0 AND instalment_no BETWEEN 1 AND {MAX_TERM}"
    reviews = _select_review_columns(changes).where(range_filter)
    return get_latest_per_key(reviews, ["loan_id", "instalment_no"], REVIEW_ORDER)


def _get_valid_reviews(loans: DataFrame, changes: DataFrame) -> DataFrame:
    reviews = loans.join(_deduplicate_reviews(changes), "loan_id")
    return reviews.where("instalment_no BETWEEN first_no AND term")


def _add_quote(reviews: DataFrame) -> DataFrame:
    """Add ``balance``, ``old_payment`` and ``new_payment`` for the reviewed instalment."""
    old_terms = col("old")
    new_terms = col("new")
    balance = col("balance")
    remaining = col("unpaid")
    new_rate = amortization.to_rate_units(col("new_rate_pct"))
    return (
        reviews.withColumns(
            {"old": build_contract_terms(), "unpaid": remaining_instalments()}
        )
        .withColumn("balance", amortization.balance(old_terms, remaining))
        .withColumn(
            "new", build_reamortized_terms(balance, new_rate, col("instalment_no"))
        )
        .withColumns(
            {
                "balance": to_money(balance),
                "old_payment": to_money(amortization.payment_at(old_terms, remaining)),
                "new_payment": to_money(amortization.first_payment(new_terms)),
            }
        )
    )
