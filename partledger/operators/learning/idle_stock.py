"""Predict which stock will have no movement before the next snapshot."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.dates import days_since
from partledger.functions.numbers import clamp_non_negative
from partledger.operators.inventory import aggregate_stock_positions
from partledger.operators.learning.logistic import fit_probability
from partledger.operators.materials.lifecycle import is_unavailable
from partledger.scratch import materialize


def predict_idleness(
    stock_history: DataFrame, materials: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return ``days_idle`` and ``idle_probability`` for each material and plant in the ``snapshot_date`` snapshot.

    Each earlier stock position is a training example, labelled from its next snapshot. Later snapshots are ignored.
    """
    history_window = Window.partitionBy("material_id", "plant").orderBy("snapshot_date")
    days_idle = days_since("last_movement_date", F.col("snapshot_date"))
    positions = materialize(
        aggregate_stock_positions(
            stock_history.filter(F.col("snapshot_date") <= snapshot_date)
        )
        .withColumns(
            {
                "days_idle": days_idle,
                "days_idle_before": F.lag(days_idle).over(history_window),
                "idle_next": F.lead("last_movement_date").over(history_window)
                <= F.col("snapshot_date"),
            }
        )
        .join(
            materials.select("material_id", is_unavailable().alias("is_unavailable")),
            "material_id",
            "left",
        )
    )
    log_days = F.log1p(clamp_non_negative("days_idle"))
    features = [
        log_days,
        F.isnull("days_idle"),
        F.log1p(clamp_non_negative(F.coalesce("days_idle_before", "days_idle"))),
        F.col("is_unavailable"),
    ]
    probability = fit_probability(
        positions.filter(F.isnotnull("idle_next")), "idle_next", features
    )
    return positions.filter(F.col("snapshot_date") == snapshot_date).select(
        "material_id", "plant", "days_idle", probability.alias("idle_probability")
    )


def with_outcome(
    predictions: DataFrame, later_stock: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add ``stayed_idle``: whether the last movement in ``later_stock`` was on or before ``snapshot_date``.

    The value is null if there is no movement date.
    """
    outcomes = later_stock.groupBy("material_id", "plant").agg(
        (F.max("last_movement_date") <= snapshot_date).alias("stayed_idle")
    )
    return predictions.join(outcomes, ["material_id", "plant"], "left").select(
        "material_id", "plant", "days_idle", "stayed_idle", "idle_probability"
    )
