"""Tests for ML model quality on held-out data and the absence of data leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerframe.jobs import predictions as jobs
from ledgerframe.models.pools import segment_loans
from ledgerframe.models.rates import impute_loan_rates
from ledgerframe.models.undo_risk import predict_undone_deletes
from ledgerframe.operators.loans.screening import get_valid_loans
from ledgerframe.sources.store import TableStore
from tests.support import collect_by_key, loan, table


@pytest.fixture
def store(spark, data_dir, tmp_path):
    return TableStore(spark, str(tmp_path), f"{data_dir}/sf0.1")


def test_rate_model_beats_mean_baseline_without_label_leakage(store):
    rate = col("annual_rate_pct")
    is_held_out = (col("loan_id") % 5 == 0) & (rate >= 0)
    perturbed_df = store["loans"].withColumn(
        "annual_rate_pct", when(is_held_out, rate + 50).otherwise(rate)
    )

    predictions = jobs.propose_rates(store).toPandas().set_index("loan_id")
    perturbed_predictions = collect_by_key(
        impute_loan_rates(perturbed_df).predictions, "loan_id", "predicted_rate_pct"
    )

    test_set = predictions[predictions.data_split == "TEST"]
    mae = (
        (test_set.annual_rate_pct.astype(float) - test_set.predicted_rate_pct)
        .abs()
        .mean()
    )
    metrics = store[jobs.RATE_MODEL_QUALITY].first()
    assert mae == pytest.approx(metrics.held_out_error)
    assert mae < 0.5 * metrics.baseline_error
    assert set(predictions.data_split) == {"TRAIN", "TEST", "MISSING"}
    assert perturbed_predictions == pytest.approx(
        predictions.predicted_rate_pct.to_dict(), abs=1e-9
    )


@pytest.mark.parametrize("rates", [[], ["4"], ["4", "6"]])
def test_rate_model_handles_empty_or_tiny_training_set(spark, rates):
    records = [loan(loan_id, rate=rate) for loan_id, rate in enumerate(rates, 1)]
    loans_df = table(
        spark, "loans", [*records, loan(9, annual_rate_pct=None, term=240)]
    )

    predicted = collect_by_key(
        impute_loan_rates(loans_df).predictions, "loan_id", "predicted_rate_pct"
    )

    assert predicted[9] == pytest.approx(
        np.mean([float(rate) for rate in rates] or [0]), abs=0.01
    )


def test_pools_have_low_within_cluster_variance(store):
    pooled_df = jobs.pool_loans(store).join(get_valid_loans(store["loans"]), "loan_id")

    features_df = pooled_df.selectExpr(
        "pool_no",
        "log1p(principal)",
        "double(annual_rate_pct)",
        "ln(term - first_no + 1)",
    )
    features = features_df.toPandas().set_index("pool_no")
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby("pool_no").transform("mean")
    assert (residuals**2).sum().sum() < 0.27 * (scaled**2).sum().sum()
    pool_sizes = collect_by_key(store[jobs.POOL_PROFILES], "pool_no", "loans")
    assert pool_sizes == features.index.value_counts().to_dict() and set(
        pool_sizes
    ) == set(range(8))


def test_identical_loans_share_a_pool_with_fewer_loans_than_pools(spark):
    loans_df = table(spark, "loans", [loan(1), loan(2), loan(3, "90000")])

    pool_by_loan = collect_by_key(segment_loans(loans_df), "loan_id", "pool_no")

    assert pool_by_loan[1] == pool_by_loan[2] != pool_by_loan[3]
