"""Effective annual yield of a loan, based on its rounded payments and actual collection dates.

The yield is solved as a continuously compounded rate. The log present value of the payments is
convex and decreasing in that rate, so Newton's method converges from any initial guess. Starting
from the contract rate, almost all loans converge in one pass; only the rest are iterated further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, expr

from ledgerframe.functions.dates import add_months_preserving_month_end
from ledgerframe.operators.keyed import union_all
from ledgerframe.operators.loans.schedules import (
    add_collection_dates,
    build_schedule_in_cents,
)
from ledgerframe.operators.loans.screening import TERM_COLUMNS
from ledgerframe.sources.scratch import materialize

DAYS_PER_YEAR = 365

# A rate has converged when the first omitted term of its correction is below this threshold.
_TOLERANCE = 1e-11
# Iteration limit, well above what any valid loan needs.
_MAX_PASSES = 100


def compute_effective_annual_yield(
    loans: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Compute each monthly loan's internal rate of return as an annual growth factor.

    1.05 means 5% a year. Time is measured from ``origin_date``, one month before the first
    outstanding due date. Loans with no positive payments have no yield and are omitted.
    """
    pending = materialize(
        loans.where("payments_per_year = 12 AND principal > 0").select(
            "loan_id",
            *TERM_COLUMNS,
            add_months_preserving_month_end(
                col("start_date"), col("first_no") - 1
            ).alias("origin_date"),
            expr("12 * log1p(annual_rate_pct / 1200D) AS rate"),
        )
    )
    converged = []
    for _iteration in range(_MAX_PASSES):
        estimates = materialize(_refine_rates(pending.frame, holidays))
        converged.append(estimates.frame.where("settled"))
        unconverged = (
            estimates.for_join().where("NOT settled").select("loan_id", "rate")
        )
        pending = materialize(pending.frame.drop("rate").join(unconverged, "loan_id"))
        if not pending.rows:
            annual_factor = exp("rate").alias("annual_factor")
            return union_all(converged).select("loan_id", "origin_date", annual_factor)
    raise ArithmeticError(f"the yield of {pending.rows} loans did not converge")


def _refine_rates(loans: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """Refine ``rate`` for each loan with positive payments; ``settled`` indicates convergence.

    The derivatives of the log present value are the mean, variance and third moment of the
    payment times, weighted by present value. Near the solution, the last two extend the Newton
    step to third order.
    """
    cash_flows = (
        add_collection_dates(build_schedule_in_cents(loans), holidays)
        .withColumn("years", datediff("effective_date", "origin_date") / DAYS_PER_YEAR)
        .selectExpr(
            "*",
            "if(payment > 0, payment / terms.principal * exp(-rate * years), 0) AS part",
        )
    )
    moment_terms = (
        "part",
        "part * years",
        "part * years * years",
        "part * years * years * years",
    )
    moment_sums = (
        expr(f"sum({term}) AS sum_{power}") for power, term in enumerate(moment_terms)
    )
    return (
        cash_flows.groupBy("loan_id", "origin_date", "rate")
        .agg(*moment_sums, F.max("years").alias("horizon"))
        .where("sum_0 > 0")
        .selectExpr("*", "sum_1 / sum_0 AS mean", "ln(sum_0) * sum_0 / sum_1 AS step")
        .selectExpr(
            "*",
            "(sum_2 / sum_1 - mean) / 2 AS bend",
            "(sum_3 / sum_1 - 3 * sum_2 / sum_0 + 2 * mean * mean) / 6 AS twist",
            f"pow(step, 4) * pow(horizon, 3) < {_TOLERANCE} AS settled",
        )
        .selectExpr(
            "loan_id",
            "origin_date",
            "settled",
            "rate + step + if(settled, step * step * (bend + step * (2 * bend * bend - twist)), 0)"
            " AS rate",
        )
    )
