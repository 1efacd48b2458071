"""Closed-form amortization formulas for a single instalment, in cents.

A FRENCH loan has level payments; a GERMAN loan repays equal amounts of principal plus interest on
the opening balance. No amount depends on the previous row, so each instalment can be computed
independently. The final instalment is not adjusted for rounding.

The formulas take the struct built by :func:`loan_terms` and ``remaining``, the number of
instalments still to pay. Rational amounts use exact integer arithmetic. Annuities require
exponentiation and use doubles, with a relative error of about 1e-15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expm1, lit, log1p, nullif, struct, when

from ledgerframe.functions.money import divide_rounded, round_cents, rounded_ratio

FRENCH = "FRENCH"
GERMAN = "GERMAN"
PLAN_TYPES = (FRENCH, GERMAN)

# Rates are scaled to millionths of a percent so they can be represented as integers.
RATE_UNITS_PER_PERCENT = 10**6


def to_rate_units(annual_rate_pct: Column) -> Column:
    """Convert an annual percentage to rate units."""
    return (annual_rate_pct * RATE_UNITS_PER_PERCENT).cast("bigint")


def rate_divisor(payments_per_year: Column) -> Column:
    """Return the divisor that converts annual rate units to a periodic rate."""
    return payments_per_year.cast("bigint") * (100 * RATE_UNITS_PER_PERCENT)


def loan_terms(
    plan_type: Column,
    principal: Column,
    rate: Column,
    payments_per_year: Column,
    periods: Column,
) -> Column:
    """Build a struct of per-loan constants. ``principal`` is in cents and ``rate`` in rate units.

    The annuity fields are null unless the loan is FRENCH with a positive rate. At a zero rate
    the two plan types are equivalent, and both use the exact formulas.
    """
    divisor = rate_divisor(payments_per_year)
    periodic_rate = rate / divisor
    log_growth = when((plan_type == FRENCH) & (rate > 0), log1p(periodic_rate))
    full_discount = _discount_complement(log_growth, periods)
    return struct(
        principal.alias("principal"),
        rate.alias("rate"),
        divisor.alias("divisor"),
        periods.alias("count"),
        periodic_rate.alias("periodic_rate"),
        log_growth.alias("log_growth"),
        full_discount.alias("full_discount"),
        round_cents(principal * periodic_rate / full_discount).alias("level_payment"),
        divide_rounded(principal, periods).alias("even_principal"),
    )


def balance(terms: Column, remaining: Column) -> Column:
    """Return the outstanding balance with ``remaining`` instalments left."""
    straight_line = divide_rounded(terms["principal"] * remaining, terms["count"])
    return coalesce(round_cents(_annuity_balance(terms, remaining)), straight_line)


def interest(terms: Column, remaining: Column) -> Column:
    """Return one period's interest on the unrounded balance."""
    straight_line = rounded_ratio(
        [terms["principal"], remaining, terms["rate"]],
        [terms["divisor"], terms["count"]],
    )
    annuity = round_cents(_annuity_balance(terms, remaining) * terms["periodic_rate"])
    return coalesce(annuity, straight_line)


def payment(terms: Column, interest_due: Column) -> Column:
    """Return the total payment for an instalment, given its ``interest_due``."""
    return coalesce(terms["level_payment"], terms["even_principal"] + interest_due)


def payment_at(terms: Column, remaining: Column) -> Column:
    """Return the payment due with ``remaining`` instalments left."""
    return payment(terms, interest(terms, remaining))


def first_payment(terms: Column) -> Column:
    """Return the first payment, with interest charged on the full principal."""
    return payment(
        terms, rounded_ratio([terms["principal"], terms["rate"]], [terms["divisor"]])
    )


def annuity_factor(terms: Column, remaining: Column) -> Column:
    """Return the unrounded present value of ``remaining`` unit payments under FRENCH terms."""
    factor = _discount_complement(terms["log_growth"], remaining) / nullif(
        terms["periodic_rate"], lit(0.0)
    )
    return coalesce(factor, remaining.cast("double"))


def _discount_complement(log_growth: Column, periods: Column) -> Column:
    """Compute ``1 - (1 + i) ** -periods``, avoiding catastrophic cancellation at small rates."""
    return -expm1(-periods * log_growth)


def _annuity_balance(terms: Column, remaining: Column) -> Column:
    return terms["principal"] * (
        _discount_complement(terms["log_growth"], remaining) / terms["full_discount"]
    )
