"""Cluster a loan portfolio into pools with similar principal, rate and instalment count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, expr, lit

from ledgerframe.operators.loans.screening import instalment_count
from ledgerframe.sources.scratch import materialize

_TERM_COLUMNS = ("principal", "annual_rate_pct", "instalments")
_FEATURES = ("log1p(principal)", "double(annual_rate_pct)", "ln(instalments)")
# Training converges when no centroid moves more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def segment_loans(loans: DataFrame, num_pools: int = 8, seed: int = 0) -> DataFrame:
    """Assign each valid loan a ``pool_no`` below ``num_pools`` by k-means on standardized terms."""
    with_instalments = loans.withColumn("instalments", instalment_count())
    terms = materialize(with_instalments.select("loan_id", *_TERM_COLUMNS)).frame
    feature_stats = terms.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    )
    scaled_features = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(
            _FEATURES, feature_stats.first(), strict=True
        )
        if stddev
    ]
    if not scaled_features:
        return terms.withColumn("pool_no", lit(0))
    with_features = terms.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_pools, seed=seed, predictionCol="pool_no", tol=_CONVERGENCE_TOLERANCE
    ).fit(with_features)
    return model.transform(with_features).drop("features")


def describe_pools(segmented_loans: DataFrame) -> DataFrame:
    """Return the loan count and mean loan terms for each pool."""
    means = (avg(name).alias(f"mean_{name}") for name in _TERM_COLUMNS)
    return segmented_loans.groupBy("pool_no").agg(count("*").alias("loans"), *means)
