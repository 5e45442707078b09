"""Impute missing material lead times."""

import math
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.numbers import parse_number
from partledger.functions.text import fill_template

# Each template yields one categorical feature.
_FEATURES = (
    "type={material_type}",
    "procurement={procurement_type}",
    "origin={country_of_origin}",
    "hazmat={hazmat_flag}",
    "type={material_type},procurement={procurement_type}",
    "procurement={procurement_type},origin={country_of_origin}",
)
_FEATURE_SLOTS = 1024
_DEFAULT_LEAD_TIME_DAYS = 14.0


def impute_lead_times(materials: DataFrame, training_cutoff: date) -> DataFrame:
    """Predict the lead time of every material outside the training set.

    A ridge regression is trained on materials with a positive lead time created before ``training_cutoff``. The target
    is log days, so type, procurement and origin have multiplicative effects and predictions are positive. Later
    materials with a lead time (role ``HOLDOUT``) indicate the accuracy of the imputed values (role ``IMPUTED``).
    """
    days = parse_number("lead_time_days")
    features_df = materials.select(
        "material_id",
        F.when(days > 0, days).alias("actual_days"),
        F.coalesce(
            (days > 0) & (F.col("created_date") < training_cutoff), F.lit(False)
        ).alias("is_example"),
        F.array(*[fill_template(template) for template in _FEATURES]).alias("traits"),
    )
    encoded_df = HashingTF(
        numFeatures=_FEATURE_SLOTS, inputCol="traits", outputCol="features"
    ).transform(features_df)
    training_df = encoded_df.filter("is_example").withColumn(
        "label", F.log("actual_days")
    )
    scoring_df = encoded_df.filter(~F.col("is_example"))
    if training_df.isEmpty():
        predictions = scoring_df.withColumn(
            "prediction", F.lit(math.log(_DEFAULT_LEAD_TIME_DAYS))
        )
    else:
        model = LinearRegression(
            solver="normal", regParam=1e-3, standardization=False
        ).fit(training_df)
        predictions = model.transform(scoring_df)
    return predictions.select(
        "material_id",
        F.when(F.isnull("actual_days"), "IMPUTED").otherwise("HOLDOUT").alias("role"),
        "actual_days",
        F.exp("prediction").alias("predicted_days"),
    )
