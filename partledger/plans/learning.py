"""Reports based on machine learning models trained on the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.defaults import AS_OF
from partledger.operators.learning import (
    idle_stock,
    late_delivery,
    lead_times,
    material_types,
    substitutes,
    supplier_matching,
    supplier_segments,
)
from partledger.plans import inputs
from partledger.plans.publishing import resolve_output_dir
from partledger.sources.readers import Extracts
from partledger.sources.writers import write_csv

MATCH_REVIEW_QUEUE = "exceptions/supplier_match_review"

# Default training cutoffs. Later records are scored and can be evaluated against their actual outcomes.
MATERIAL_TRAINING_CUTOFF = date(2022, 1, 1)
ORDER_TRAINING_CUTOFF = date(2024, 7, 1)
LAST_HISTORY_SNAPSHOT = date(2024, 9, 30)


def predict_late_delivery(
    spark: SparkSession, data_dir: str, *, cutoff: date = ORDER_TRAINING_CUTOFF
) -> DataFrame:
    """Predict the late-delivery probability of each order line on or after the cutoff, so buyers can expedite early."""
    tables = Extracts(spark, data_dir)
    return late_delivery.predict_lateness(
        inputs.placed_lines(tables),
        tables["supplier_master"],
        tables["material_master"],
        cutoff,
    )


def impute_lead_times(
    spark: SparkSession, data_dir: str, *, cutoff: date = MATERIAL_TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing lead times, training on materials created before the cutoff that have a known lead time."""
    return lead_times.impute_lead_times(
        Extracts(spark, data_dir)["material_master"], cutoff
    )


def suggest_material_types(
    spark: SparkSession, data_dir: str, *, cutoff: date = MATERIAL_TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a material type from the description, training on labeled materials created before the cutoff."""
    return material_types.suggest_types(
        Extracts(spark, data_dir)["material_master"], cutoff
    )


def predict_idle_stock(
    spark: SparkSession, data_dir: str, *, snapshot_date: date = LAST_HISTORY_SNAPSHOT
) -> DataFrame:
    """Predict which stock in a past snapshot will be idle next period, and add actual outcomes from current stock."""
    tables = Extracts(spark, data_dir)
    predictions = idle_stock.predict_idleness(
        tables["inventory_history"], tables["material_master"], snapshot_date
    )
    return idle_stock.with_outcome(
        predictions, tables["inventory_balance"], snapshot_date
    )


def segment_suppliers(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Cluster suppliers by order volume, on-time delivery and share of undelivered lines."""
    tables = Extracts(spark, data_dir)
    return supplier_segments.segment_suppliers(
        *inputs.get_orders(tables), tables["supplier_master"], segments
    )


def learn_supplier_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the match probability of candidate supplier pairs, and publish uncertain matches to a review queue."""
    scored_pairs = supplier_matching.score_pairs(
        Extracts(spark, data_dir)["supplier_master"]
    )
    review_queue = scored_pairs.filter(F.col("decision") == "REVIEW").orderBy(
        F.desc("match_probability"), "sup_id_a", "sup_id_b"
    )
    write_csv(
        review_queue, f"{resolve_output_dir(spark, output_dir)}/{MATCH_REVIEW_QUEUE}"
    )
    return scored_pairs


def suggest_substitute_components(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, count: int = 3
) -> DataFrame:
    """Suggest active materials as substitutes for each unavailable component with no approved alternate."""
    tables = Extracts(spark, data_dir)
    edges = inputs.current_edges(tables, as_of)
    return substitutes.suggest_substitutes(
        tables["material_master"], edges, tables["plm_design"], count
    )
