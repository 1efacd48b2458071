"""Predict the probability that a delete request will be undone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim, upper, when

from ledgerframe.operators.undo import (
    flag_undone,
    get_timestamped_deletes,
    get_timestamped_restores,
)
from ledgerframe.sources.scratch import materialize

# All features are known at request time. Hashing keeps the model small for any number of users.
_FEATURES = ["requested_by", "physical", "channel"]
_HASH_BUCKETS = 2**12


@dataclass(frozen=True)
class UndoRisk:
    """The ``risk`` score of each delete request and the ROC AUC on the holdout set.

    The AUC is ``None`` unless the holdout set contains both classes.
    """

    scores: DataFrame
    held_out_auc: float | None


def predict_undone_deletes(
    requests: DataFrame, listings: DataFrame, test_start: datetime
) -> UndoRisk:
    """Train on the deletes requested before ``test_start``, then score every delete request."""
    examples = materialize(_prepare_examples(requests, listings, test_start)).frame
    class_counts = {
        (split, undone): count
        for split, undone, count in examples.groupBy("data_split", "undone")
        .count()
        .collect()
    }

    def has_both_classes(split: str) -> bool:
        return (split, True) in class_counts and (split, False) in class_counts

    if has_both_classes("TRAIN"):
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
        )
        hashed = hasher.transform(examples)
        # L2 regularization (a unit Gaussian prior per weight) shrinks rare users towards the mean.
        reg_param = 1 / (class_counts["TRAIN", True] + class_counts["TRAIN", False])
        regression = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=25, tol=1e-4
        )
        model = regression.fit(hashed.where("data_split = 'TRAIN'"))
        scored = model.transform(hashed).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn(
            "risk", lit(float(("TRAIN", True) in class_counts))
        )

    auc = None
    if has_both_classes("TEST"):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        auc = evaluator.evaluate(scored.where("data_split = 'TEST'"))
    return UndoRisk(scored.select("request_id", "data_split", "undone", "risk"), auc)


def _prepare_examples(
    requests: DataFrame, listings: DataFrame, test_start: datetime
) -> DataFrame:
    cutoff = lit(test_start.isoformat()).cast("timestamp_ntz")
    deletes = get_timestamped_deletes(
        requests.distinct(), listings.select("listing_id", "asset_no", "channel")
    )
    return flag_undone(deletes, get_timestamped_restores(requests)).select(
        "request_id",
        when(col("requested_at") < cutoff, "TRAIN")
        .otherwise("TEST")
        .alias("data_split"),
        "undone",
        col("undone").cast("double").alias("label"),
        *(upper(trim(name)).alias(name) for name in _FEATURES),
    )
