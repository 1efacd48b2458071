"""Impute missing interest rates for loans that are otherwise valid for scheduling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from ledgerframe.operators.loans.screening import OK, validate_loans, validate_terms
from ledgerframe.sources.scratch import materialize

# Loans whose ID is divisible by this are held out for evaluation. They still get predictions.
HOLDOUT_MODULUS = 5

# The rate is modelled as the market rate for the loan's year plus a product margin. Both features
# have low cardinality by construction, so the model stays small for any number of loans.
_FEATURES = {
    "market_year": "CAST(least(greatest(year(start_date), 1900), 2200) AS string)",
    "product": """concat_ws('/', asset_id IS NULL, payments_per_year = 12,
                            CAST(log2(1 + term / payments_per_year) AS int))""",
    "log_principal": "log1p(principal)",
}
_FORMULA = "~ market_year + product + plan_type + log_principal"


@dataclass(frozen=True)
class ImputedRates:
    """Per-loan ``predicted_rate_pct`` and mean absolute errors on the holdout set.

    The baseline predicts the mean training rate. Both errors are ``None`` for an empty holdout set.
    """

    predictions: DataFrame
    held_out_error: float | None
    baseline_error: float | None


def impute_loan_rates(loans: DataFrame) -> ImputedRates:
    """Regress the rate on the other terms of the ``TRAIN`` loans and predict it for every loan.

    Loans that fail validation for any reason other than a missing rate are excluded.
    """
    rate = col("annual_rate_pct").cast("double")
    examples = materialize(_prepare_examples(loans)).frame
    training = examples.where("data_split = 'TRAIN'").withColumn("label", rate)
    mean_rate, min_rate, max_rate = training.selectExpr(
        "avg(label)", "min(label)", "max(label)"
    ).first()

    if min_rate == max_rate:
        scored = examples.withColumn("prediction", lit(mean_rate or 0.0))
    else:
        formula = RFormula(formula=_FORMULA, handleInvalid="keep")
        regression = LinearRegression(solver="normal", regParam=1e-3)
        scored = (
            Pipeline(stages=[formula, regression]).fit(training).transform(examples)
        )
    predictions = scored.selectExpr(
        "loan_id",
        "data_split",
        "annual_rate_pct",
        "greatest(prediction, 0D) AS predicted_rate_pct",
    )

    errors = predictions.where("data_split = 'TEST'").agg(
        avg(F.abs(rate - col("predicted_rate_pct"))),
        avg(F.abs(rate - (mean_rate or 0.0))),
    )
    return ImputedRates(predictions, *errors.first())


def _prepare_examples(loans: DataFrame) -> DataFrame:
    """Build the features and data split for valid loans, allowing the rate to be missing."""
    rate = col("annual_rate_pct")
    non_conflicting = validate_loans(loans).where("verdict <> 'CONFLICT'")
    with_default_rate = non_conflicting.withColumns(
        {"given_rate": rate, "annual_rate_pct": coalesce(rate, lit(0))}
    )
    return with_default_rate.where(validate_terms() == OK).selectExpr(
        "loan_id",
        f"""CASE WHEN given_rate IS NULL THEN 'MISSING'
                 WHEN loan_id % {HOLDOUT_MODULUS} = 0 THEN 'TEST' ELSE 'TRAIN' END AS data_split""",
        "given_rate AS annual_rate_pct",
        "plan_type",
        *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
    )
