"""Ledger amortization of constant-payment loans, rolling balances forward with a rounded payment.

Results can differ by cents from the closed-form schedule, which rounds each row independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    when,
)

from ledgerframe.functions import amortization
from ledgerframe.functions.amortization import FRENCH
from ledgerframe.functions.arrays import running_states
from ledgerframe.functions.money import (
    MONEY_LIMIT_CENTS,
    WIDE_INTEGER,
    divide_rounded,
    rounded_ratio,
    to_cents,
    to_money,
)
from ledgerframe.operators.keyed import repartition_by_key
from ledgerframe.operators.loans.schedules import (
    AMOUNT_COLUMNS,
    convert_amounts_to_decimal,
    build_contract_terms,
)

# Number of instalments per block when generating balance arrays.
_BLOCK_SIZE = 24


def compute_first_instalments(loans: DataFrame) -> DataFrame:
    """Add each loan's first outstanding payment, split into interest and principal.

    Interest is kept as an exact fraction until each amount is rounded independently.
    """
    payment = col("payment")
    opening = col("opening_balance")
    first_instalments = _add_opening_position(loans).select(
        *loans.columns,
        col("first_no").alias("instalment_no"),
        payment,
        _add_interest(lit(0), opening).alias("interest"),
        _add_interest(payment, -opening).alias("principal_paid"),
        opening,
        _add_interest(opening - payment, opening).alias("closing_balance"),
    )
    return convert_amounts_to_decimal(first_instalments)


def carry_forward_balances(schedule: DataFrame) -> DataFrame:
    """Fill null opening balances, interest and principal from the previous closing balance.

    ``schedule`` has one row per loan and instalment, with the loan's ``annual_rate_pct`` and
    ``payments_per_year``. Existing values are kept; filled values do not propagate to later rows.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("instalment_no")
    prev_balance = col("carried")
    fill_values = {
        "opening_balance": prev_balance,
        "interest": _add_interest(lit(0), prev_balance),
        "principal_paid": _add_interest(to_cents(col("payment")), -prev_balance),
    }
    has_prev = prev_balance.isNotNull()
    return (
        schedule.withColumn(
            "carried", to_cents(lag("closing_balance").over(loan_window))
        )
        .withColumns(
            {
                name: when(has_prev, value)
                for name, value in _build_rate_columns().items()
            }
        )
        .withColumns(
            {
                name: coalesce(name, when(has_prev, to_money(value)))
                for name, value in fill_values.items()
            }
        )
        .select(schedule.columns)
    )


def build_roll_forward_schedule(loans: DataFrame) -> DataFrame:
    """Roll balances forward in whole cents, leaving the rounding residual in the final balance.

    If an amount overflows the money type, the loan's schedule ends before that instalment. The
    recurrence is evaluated twice within each loan's row: once to compute the opening balance of
    each block of instalments, and once within each block.
    """

    def build_steps(count: Column | int) -> Column:
        return array_repeat(lit(0), count)

    def compute_block_closing(opening: Column, _step: Column) -> Column:
        return aggregate(build_steps(_BLOCK_SIZE), opening, _compute_next_balance)

    opening = col("opening_balance")
    extra_block_count = expr(f"CAST((term - first_no) div {_BLOCK_SIZE} AS int)")
    block_openings = running_states(
        build_steps(extra_block_count), opening, compute_block_closing
    )
    block_length = expr(f"least({_BLOCK_SIZE}, term - from_no + 1)")
    blocks = (
        repartition_by_key(_add_opening_position(loans), "loan_id")
        .select("*", posexplode(block_openings).alias("block", "block_opening"))
        .withColumn("from_no", expr(f"first_no + block * {_BLOCK_SIZE}"))
    )
    balances = running_states(
        build_steps(block_length), col("block_opening"), _compute_next_balance
    )
    instalments = (
        blocks.select("loan_id", "payment", "from_no", balances.alias("balances"))
        .selectExpr(
            "*",
            f"posexplode(slice(balances, 2, {_BLOCK_SIZE})) AS (place, closing_balance)",
        )
        .selectExpr(
            "*",
            "from_no + place AS instalment_no",
            "balances[place] AS opening_balance",
        )
        .selectExpr("*", "opening_balance - closing_balance AS principal_paid")
        .selectExpr("*", "payment - principal_paid AS interest")
        .where("closing_balance IS NOT NULL")
        .where(greatest(*map(F.abs, AMOUNT_COLUMNS)) < MONEY_LIMIT_CENTS)
    )
    return convert_amounts_to_decimal(
        instalments.selectExpr("loan_id", "instalment_no", *AMOUNT_COLUMNS)
    )


def _build_rate_columns() -> dict[str, Column]:
    return {
        "rate": amortization.to_rate_units(col("annual_rate_pct")),
        "divisor": amortization.rate_divisor(col("payments_per_year")),
    }


def _add_opening_position(loans: DataFrame) -> DataFrame:
    """Add each loan's rate fraction, and its rounded payment and opening balance in cents."""
    return loans.withColumn("terms", build_contract_terms(FRENCH)).select(
        *loans.columns,
        "terms.rate",
        "terms.divisor",
        amortization.first_payment(col("terms")).alias("payment"),
        col("terms.principal").alias("opening_balance"),
    )


def _interest(balance: Column) -> Column:
    return rounded_ratio([balance, col("rate")], [col("divisor")])


def _add_interest(amount: Column, balance: Column) -> Column:
    """Add one period's exact interest on ``balance`` to ``amount``, rounding only the result."""
    divisor = col("divisor").cast(WIDE_INTEGER)
    return divide_rounded(
        amount * divisor + balance.cast(WIDE_INTEGER) * col("rate"), divisor
    )


def _compute_next_balance(opening: Column, _step: Column) -> Column:
    """Return the balance after one payment, or null if ``opening`` overflows the money type."""
    closing = opening - col("payment") + _interest(opening)
    return when(F.abs(opening) < MONEY_LIMIT_CENTS, closing)
