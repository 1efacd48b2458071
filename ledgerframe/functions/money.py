"""Exact monetary arithmetic. Amounts are represented as ``bigint`` cents until output."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, greatest, lit, shiftright, when

MONEY = "decimal(16,2)"
MONEY_TOTAL = "decimal(28,2)"
WIDE_INTEGER = "decimal(38,0)"

# Exclusive upper bound of MONEY, in cents.
MONEY_LIMIT_CENTS = 10**16

_CENT = Decimal("0.01")
_MAX_SAFE_PRODUCT = float(2**61)
_LOW_BITS = 24
# Slightly above the worst-case relative error of the annuity formulas in double precision.
_ROUNDING_TOLERANCE = 2e-15


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def to_money(cents: Column, money_type: str = MONEY) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * lit(_CENT)).cast(money_type)


def sum_money(cents: Column) -> Column:
    """Aggregate cents into an exact decimal total.

    The high and low bits are summed separately. This is several times faster than summing wide
    decimals and, unlike a plain ``bigint`` sum, supports totals of 10**24 without overflow.
    """
    high = F.sum(shiftright(cents, _LOW_BITS)).cast("decimal(19,0)")
    low = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return to_money(high * 2**_LOW_BITS + low, MONEY_TOTAL)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide two integers exactly, rounding half away from zero. ``divisor`` must be positive."""
    return _halve_away_from_zero(integer_divide(dividend * 2, divisor), dividend < 0)


def rounded_ratio(
    numerators: Sequence[Column], denominators: Sequence[Column]
) -> Column:
    """Like :func:`divide_rounded`, for two integer products that may overflow a ``bigint``.

    The slower wide decimals are used only for rows that need them. Only the first factor in
    ``numerators`` may be negative.
    """

    def compute_products(data_type: str) -> list[Column]:
        return [
            reduce(mul, factors[1:], factors[0].cast(data_type))
            for factors in (numerators, denominators)
        ]

    def compute_doubled_quotient(data_type: str) -> Column:
        dividend, divisor = compute_products(data_type)
        return integer_divide(dividend * 2, divisor)

    fits_bigint = greatest(*map(F.abs, compute_products("double"))) < _MAX_SAFE_PRODUCT
    doubled = when(fits_bigint, compute_doubled_quotient("bigint")).otherwise(
        compute_doubled_quotient(WIDE_INTEGER)
    )
    return _halve_away_from_zero(doubled, numerators[0] < 0)


def round_cents(cents: Column) -> Column:
    """Round non-negative ``double`` cents half-up, tolerating floating-point error just below .5."""
    return floor(cents * (1 + _ROUNDING_TOLERANCE) + 0.5)


def _halve_away_from_zero(doubled: Column, is_negative: Column) -> Column:
    return integer_divide(doubled + when(is_negative, -1).otherwise(1), 2)
