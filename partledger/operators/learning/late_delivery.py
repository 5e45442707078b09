"""Estimate how likely an order line is to arrive late."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.numbers import parse_number
from partledger.operators.learning.logistic import fit_probability
from partledger.scratch import materialize, materialize_with_metrics

# Columns encoded by their historical late-delivery rate.
_TARGET_ENCODED_COLUMNS = ("supplier_id", "plant")
_COUNT_COLUMNS = ("lines", "late", "fold_lines", "fold_late")
_NUM_FOLDS = 5
_PRIOR_LINES = 10.0
_RUSH_SHARE = 0.7


def predict_lateness(
    order_lines: DataFrame, suppliers: DataFrame, materials: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``late_probability`` for lines ordered on or after ``cutoff``, training on lines delivered before it.

    The model uses only features known at order time: supplier and plant delivery history, supplier risk, seasonality,
    and the promised lead time relative to the material's planned lead time. ``was_late`` is the actual outcome.
    """
    is_training = F.isnotnull("fold")
    lines, (overall_rate,) = materialize_with_metrics(
        _build_features(order_lines, materials, cutoff),
        (F.count_if(is_training & F.col("was_late")) + 1)
        / (F.count_if(is_training) + 2),
    )
    training_lines = lines.filter(is_training)
    new_lines = lines.filter(~is_training)
    risks = suppliers.select("supplier_id", "risk_category")
    counts_by_key = {
        "supplier_id": materialize(
            _count_late_lines(training_lines, "supplier_id").join(
                risks, "supplier_id", "full"
            )
        ),
        "plant": materialize(_count_late_lines(training_lines, "plant")),
    }

    def with_target_encoding(df: DataFrame) -> DataFrame:
        for key, counts in counts_by_key.items():
            df = (
                df.join(counts, key, "left")
                .withColumn(f"{key}_odds", _log_odds(overall_rate))
                .drop(*_COUNT_COLUMNS)
            )
        return df

    month_angle = F.month("promised_delivery_date") * (2 * math.pi / 12)
    features = [
        *[F.col(f"{key}_odds") for key in _TARGET_ENCODED_COLUMNS],
        F.col("risk_category") == "HIGH",
        F.col("risk_category") == "LOW",
        F.col("is_rush"),
        F.sin(month_angle),
        F.cos(month_angle),
    ]
    probability = fit_probability(
        with_target_encoding(training_lines), "was_late", features
    )
    return with_target_encoding(new_lines).select(
        "po_number",
        "line_number",
        "supplier_id",
        "was_late",
        probability.alias("late_probability"),
    )


def _build_features(
    order_lines: DataFrame, materials: DataFrame, cutoff: date
) -> DataFrame:
    """Build features for the training and scoring lines. Only training lines get a ``fold``, assigned per order."""
    is_new = F.col("po_date") >= cutoff
    is_training = ~is_new & (F.col("actual_delivery_date") < cutoff)
    lead_times = materials.select(
        "material_id",
        parse_number("lead_time_days").cast("double").alias("planned_days"),
    )
    return (
        order_lines.filter(
            F.isnotnull("promised_delivery_date") & (is_new | is_training)
        )
        .join(lead_times, "material_id", "left")
        .select(
            "po_number",
            "line_number",
            *_TARGET_ENCODED_COLUMNS,
            "promised_delivery_date",
            (
                F.datediff("promised_delivery_date", "po_date")
                < F.col("planned_days") * _RUSH_SHARE
            ).alias("is_rush"),
            (F.col("actual_delivery_date") > F.col("promised_delivery_date")).alias(
                "was_late"
            ),
            F.when(is_training, F.pmod(F.hash("po_number"), F.lit(_NUM_FOLDS))).alias(
                "fold"
            ),
        )
    )


def _count_late_lines(training_lines: DataFrame, key: str) -> DataFrame:
    """Count all lines and late lines per key, both overall and per fold."""
    fold_filters = [F.col("fold") == fold for fold in range(_NUM_FOLDS)]
    return training_lines.groupBy(key).agg(
        F.count("*").alias("lines"),
        F.count_if("was_late").alias("late"),
        F.array(*[F.count_if(in_fold) for in_fold in fold_filters]).alias("fold_lines"),
        F.array(
            *[F.count_if(in_fold & F.col("was_late")) for in_fold in fold_filters]
        ).alias("fold_late"),
    )


def _log_odds(overall_rate: float) -> Column:
    """Return the smoothed log odds of late delivery, excluding a training row's own fold to avoid target leakage."""

    def count_out_of_fold(name: str) -> Column:
        return F.zeroifnull(name) - F.zeroifnull(F.get(f"fold_{name}", "fold"))

    rate = (count_out_of_fold("late") + _PRIOR_LINES * overall_rate) / (
        count_out_of_fold("lines") + _PRIOR_LINES
    )
    return F.log(rate / (1 - rate))
