"""Build the curated material entity and its completeness metrics from conformed materials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.numbers import percent, sum_or_zero
from partledger.functions.text import join_sorted, fill_template, has_visible_text
from partledger.operators.materials.lifecycle import is_active

COMPLETENESS_THRESHOLD = 70

# Fields required for planning and purchasing.
CRITICAL_TEXT_FIELDS = ("description", "uom", "planner")
CRITICAL_NUMERIC_FIELDS = ("lead_time_days", "lot_size", "std_cost")
CRITICAL_FIELDS = CRITICAL_TEXT_FIELDS + CRITICAL_NUMERIC_FIELDS


def is_populated(field: str) -> Column:
    """Check whether a critical field is populated. Invalid units and zeros count as populated."""
    return (
        has_visible_text(field) if field in CRITICAL_TEXT_FIELDS else F.isnotnull(field)
    )


def with_completeness(materials: DataFrame) -> DataFrame:
    """Add ``completeness_score``, the percentage of populated critical fields, rounded to one decimal place."""
    return materials.withColumn(
        "completeness_score", percent(_populated_count(), F.lit(len(CRITICAL_FIELDS)))
    )


def summarize_plants(plant_views: DataFrame) -> DataFrame:
    """Aggregate plant views by material: plant count, plant list and whether any plant has blocked it.

    ``collect_set`` deduplicates before the shuffle, so each set is bounded by the total number of plants.
    """
    return plant_views.groupBy(F.col("material_id").alias("mat_id")).agg(
        F.size(F.collect_set("plant")).cast("bigint").alias("plant_count"),
        join_sorted(F.collect_set("plant")).alias("plants"),
        F.bool_or(F.col("plant_status").eqNullSafe("BLOCKED")).alias(
            "has_blocked_plant"
        ),
    )


def summarize_stock(inventory: DataFrame) -> DataFrame:
    """Aggregate inventory by material: total quantity and value, plant count and latest movement date."""
    return (
        inventory.filter(F.isnotnull("material_id"))
        .groupBy(F.col("material_id").alias("mat_id"))
        .agg(
            sum_or_zero("qty_on_hand").alias("total_qty_on_hand"),
            sum_or_zero("total_value_usd").alias("total_inventory_value"),
            F.count_distinct("plant").alias("plant_inventory_count"),
            F.max("last_movement_date").alias("last_movement_date"),
        )
    )


def with_plant_coverage(materials: DataFrame, plant_views: DataFrame) -> DataFrame:
    """Add the ``summarize_plants`` columns and ``has_plant_view``.

    For materials with no plant view, ``plant_count`` is 0, and ``plants`` and ``has_blocked_plant`` are null.
    """
    joined = materials.join(summarize_plants(plant_views), "mat_id", "left")
    return joined.withColumns(
        {
            "plant_count": F.zeroifnull("plant_count"),
            "has_plant_view": F.isnotnull("plant_count"),
        }
    )


def curate_materials(
    materials: DataFrame, plant_views: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Enrich every material with its plant coverage, completeness score and stock totals."""
    scored_materials = with_completeness(with_plant_coverage(materials, plant_views))
    enriched = scored_materials.join(summarize_stock(inventory), "mat_id", "left")
    return enriched.withColumns(
        {
            name: F.zeroifnull(name)
            for name in ("total_qty_on_hand", "total_inventory_value")
        }
    )


def find_invalid_unit_exceptions(materials: DataFrame) -> DataFrame:
    """Return exceptions for materials with an invalid unit of measure. These materials are reported, not removed."""
    template = "Invalid UOM '{uom}' - rejected from analytics layer"
    return _build_exceptions(
        materials.filter(~F.col("uom_is_valid")), "PIPE-MAT-001", "CRITICAL", template
    )


def find_low_completeness_exceptions(
    materials: DataFrame, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Return exceptions for active materials whose ``completeness_score`` is below the threshold."""
    template = (
        f"Completeness score {{completeness_score}}% below {threshold}% threshold"
    )
    incomplete = materials.filter(
        is_active("status") & (F.col("completeness_score") < threshold)
    )
    return _build_exceptions(incomplete, "PIPE-MAT-002", "HIGH", template)


def curation_exceptions(
    materials: DataFrame, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Union the invalid-unit and low-completeness exceptions. ``materials`` must have ``completeness_score``."""
    return find_invalid_unit_exceptions(materials).unionByName(
        find_low_completeness_exceptions(materials, threshold)
    )


def completeness_by_planner(
    materials: DataFrame, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Compute the completeness of active materials by planner and material type.

    Includes a missing-value count for each critical field other than ``planner``.
    """
    missing_count_fields = {
        "no_description": "description",
        "no_uom": "uom",
        "no_lead_time": "lead_time_days",
        "no_lot_size": "lot_size",
        "no_cost": "std_cost",
    }
    return (
        with_completeness(materials.filter(is_active("status")))
        .groupBy(
            F.when(is_populated("planner"), F.col("planner")).alias("planner"),
            F.col("mat_type").alias("material_type"),
        )
        .agg(
            F.count("*").alias("materials"),
            (
                F.sum(_populated_count()) * 100 / (F.count("*") * len(CRITICAL_FIELDS))
            ).alias("completeness_pct"),
            F.count_if(F.col("completeness_score") < threshold).alias(
                "below_threshold"
            ),
            *[
                F.count_if(~is_populated(field)).alias(name)
                for name, field in missing_count_fields.items()
            ],
        )
    )


def _populated_count() -> Column:
    return sum(is_populated(field).cast("int") for field in CRITICAL_FIELDS)


def _build_exceptions(
    materials: DataFrame, rule_id: str, severity: str, detail_template: str
) -> DataFrame:
    return materials.select(
        F.lit(rule_id).alias("rule_id"),
        F.col("mat_id").alias("entity_id"),
        F.lit(severity).alias("severity"),
        fill_template(detail_template).alias("detail"),
    )
