"""Component availability checks against each plant's stock and material master data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.numbers import clamp_non_negative
from partledger.operators.joins import join_summary


def compute_buildable_batches(edges: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return, per BOM, the number of batches buildable from its plant's available stock and the limiting component.

    Only direct components are considered. Each BOM is evaluated independently: BOMs do not compete for stock.
    """
    bom_keys = ["bom_number", "parent_material", "plant"]
    requirements = (
        edges.filter(F.col("component_material").isNotNull() & (F.col("quantity") > 0))
        .groupBy(*bom_keys, F.col("component_material").alias("material_id"))
        .agg(F.sum("quantity").alias("need"))
    )
    stock = inventory.groupBy("material_id", "plant").agg(
        F.sum("qty_available").alias("stock")
    )
    coverage = join_summary(
        requirements, stock, ["material_id", "plant"], "left"
    ).withColumn(
        "times", F.call_function("div", clamp_non_negative("stock"), F.col("need"))
    )
    return coverage.groupBy(*bom_keys).agg(
        F.min("times").alias("batches"),
        F.min_by("material_id", F.struct("times", "material_id")).alias(
            "limiting_component"
        ),
        F.count_if(F.col("times") == 0).alias("short_components"),
    )


def find_plant_gaps(edges: DataFrame, plant_views: DataFrame) -> DataFrame:
    """Find components that are used in a plant's BOMs but are blocked or not set up at that plant.

    Returns one row per plant and component, with the ``gap`` type, the count of affected BOMs and the lowest BOM number.
    """
    join_keys = ["plant", "component_material"]
    component_usage = (
        edges.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("bom_number").alias("current_boms"),
            F.min("bom_number").alias("first_bom"),
        )
    )
    plant_materials = plant_views.groupBy(
        "plant", F.col("material_id").alias("component_material")
    ).agg(F.bool_or(F.col("plant_status").eqNullSafe("BLOCKED")).alias("is_blocked"))
    gap = F.when(F.isnull("is_blocked"), "NOT_SET_UP").when(
        F.col("is_blocked"), "BLOCKED"
    )
    return (
        component_usage.join(plant_materials, join_keys, "left")
        .filter(gap.isNotNull())
        .select(*join_keys, gap.alias("gap"), "current_boms", "first_bom")
    )
