"""Jobs that train a model and publish its predictions and evaluation metrics."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerframe.models import pools, rates, undo_risk
from ledgerframe.operators.loans.screening import get_valid_loans
from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.store import TableStore

_log = logging.getLogger(__name__)

# Output tables.
PREDICTED_RATES = "predicted_rates"
RATE_MODEL_QUALITY = "rate_model_quality"
LOAN_POOLS = "loan_pools"
POOL_PROFILES = "pool_profiles"
UNDO_RISKS = "undo_risks"
UNDO_MODEL_QUALITY = "undo_model_quality"


def propose_rates(store: TableStore) -> DataFrame:
    """Publish and return predicted rates. Also publish the model and baseline holdout errors."""
    imputed = rates.impute_loan_rates(store["loans"])
    errors = (imputed.held_out_error, imputed.baseline_error)
    _log.info("mean absolute error on held-out loans: %s (baseline: %s)", *errors)
    metrics = create_literal_table(
        store.spark, [errors], "held_out_error double, baseline_error double"
    )
    store.publish({PREDICTED_RATES: imputed.predictions, RATE_MODEL_QUALITY: metrics})
    return store[PREDICTED_RATES]


def pool_loans(store: TableStore) -> DataFrame:
    """Publish and return each valid loan's pool. Also publish pool sizes and mean loan terms."""
    segmented = pools.segment_loans(get_valid_loans(store["loans"]))
    assignments = segmented.select("loan_id", "pool_no")
    store.publish(
        {LOAN_POOLS: assignments, POOL_PROFILES: pools.describe_pools(segmented)}
    )
    return store[LOAN_POOLS]


def score_deletes(store: TableStore, test_start: datetime) -> DataFrame:
    """Publish and return each delete's risk of being undone. Also publish the holdout AUC."""
    risk = undo_risk.predict_undone_deletes(
        store["work_requests"], store["listings"], test_start
    )
    _log.info("area under the ROC curve on held-out deletes: %s", risk.held_out_auc)
    metrics = create_literal_table(
        store.spark, [(risk.held_out_auc,)], "held_out_auc double"
    )
    store.publish({UNDO_RISKS: risk.scores, UNDO_MODEL_QUALITY: metrics})
    return store[UNDO_RISKS]
