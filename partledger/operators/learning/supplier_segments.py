"""Cluster suppliers by order volume and delivery performance."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators.suppliers.delivery import MIN_LINES, count_deliveries
from partledger.parallel import run_concurrently
from partledger.scratch import materialize_with_count

FEATURES = ("log_lines", "on_time_share", "undelivered_share")
_NUM_INITIALIZATIONS = 3


def segment_suppliers(
    headers: DataFrame, lines: DataFrame, suppliers: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Return the ``FEATURES`` and a zero-based ``segment`` for each known supplier with enough deliveries.

    Runs k-means on the standardized features with several fixed seeds and keeps the model with the lowest cost.
    """
    ordered = F.col("total_po_lines")
    delivered = F.col("total_po_lines") - F.col("not_delivered")
    profiles, supplier_count = materialize_with_count(
        count_deliveries(headers, lines, "supplier_id")
        .filter(delivered >= MIN_LINES)
        .join(suppliers, "supplier_id", "left_semi")
        .select(
            "supplier_id",
            F.log(ordered).alias("log_lines"),
            (F.col("on_time_lines") / delivered).alias("on_time_share"),
            (F.col("not_delivered") / ordered).alias("undelivered_share"),
        )
    )
    if not supplier_count:
        return profiles.withColumn("segment", F.lit(0))

    feature_stats = profiles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment")
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
