"""Analyze material obsolescence: remaining exposure, approved alternates and unused materials."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.numbers import TOTAL_TYPE, sum_or_zero
from partledger.operators.bom.structure import count_current_boms
from partledger.operators.frames import union_all
from partledger.operators.inventory import aggregate_stock_by_material
from partledger.operators.joins import join_summary
from partledger.operators.materials.engineering import get_latest_designs
from partledger.operators.materials.lifecycle import is_active, is_unavailable


def compute_remaining_exposure(
    materials: DataFrame, inventory: DataFrame, open_lines: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute stock value, open order value and current BOM count for each unavailable material.

    Stock that no BOM uses is flagged as a write-off candidate.
    """
    open_order_totals = open_lines.groupBy("material_id").agg(
        sum_or_zero("open_value").alias("open_order_value")
    )
    return (
        materials.filter(is_unavailable())
        .join(aggregate_stock_by_material(inventory), "material_id", "left")
        .join(open_order_totals, "material_id", "left")
        .join(count_current_boms(edges), "material_id", "left")
        .select(
            "material_id",
            "lifecycle_status",
            *[
                F.zeroifnull(name).alias(name)
                for name in ("stock_value", "open_order_value", "current_boms")
            ],
        )
        .withColumn(
            "write_off_candidate",
            (F.col("stock_value") > 0) & (F.col("current_boms") == 0),
        )
    )


def find_unavailable_components(materials: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``material_id`` and ``current_boms`` for unavailable materials still used as BOM components."""
    return count_current_boms(edges).join(
        materials.filter(is_unavailable()), "material_id", "left_semi"
    )


def get_approved_alternates(materials: DataFrame, designs: DataFrame) -> DataFrame:
    """Return distinct (``material_id``, ``alternate_id``) pairs for active alternates approved in the latest design."""
    active_ids = materials.filter(is_active()).select(
        F.col("material_id").alias("alternate_id")
    )
    return _explode_alternates(designs).join(active_ids, "alternate_id", "left_semi")


def select_best_alternates(
    materials: DataFrame, edges: DataFrame, designs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Select the approved active alternate with the most available stock for each unavailable component.

    Ties are broken by the lowest ``alternate_id``.
    """
    active_materials = (
        materials.filter(is_active())
        .join(aggregate_stock_by_material(inventory), "material_id", "left")
        .select(F.col("material_id").alias("alternate_id"), "available_qty")
    )
    available_qty = F.zeroifnull("available_qty").cast(TOTAL_TYPE)
    best_alternates = (
        join_summary(_explode_alternates(designs), active_materials, "alternate_id")
        .groupBy("material_id")
        .agg(
            F.count("*").alias("usable_alternates"),
            F.min_by("alternate_id", F.struct(-available_qty, "alternate_id")).alias(
                "best_alternate"
            ),
            F.max(available_qty).alias("alternate_stock"),
        )
    )
    joined = find_unavailable_components(materials, edges).join(
        best_alternates, "material_id", "left"
    )
    return joined.fillna({"usable_alternates": 0}).withColumnRenamed(
        "material_id", "component_material"
    )


def unused_materials(
    materials: DataFrame,
    edges: DataFrame,
    order_lines: DataFrame,
    inventory: DataFrame,
    as_of: date,
    idle_days: int,
) -> DataFrame:
    """Return materials older than ``idle_days`` that were not used during that period.

    A material counts as used if it is a BOM parent or component, is on a recent or open order, has non-zero stock,
    or has a recent stock movement.
    """
    cutoff_date = as_of - timedelta(idle_days)
    has_stock_or_movement = (F.col("qty_on_hand") != 0) | (
        F.col("last_movement_date") >= cutoff_date
    )
    used_ids = union_all(
        [
            edges.select(
                F.explode(F.array("parent_material", "component_material")).alias(
                    "material_id"
                )
            ),
            order_lines.filter(
                (F.col("po_date") >= cutoff_date) | (F.col("status") == "OPEN")
            ).select("material_id"),
            inventory.filter(has_stock_or_movement).select("material_id"),
        ]
    )
    return (
        materials.filter(
            F.isnull("created_date") | (F.col("created_date") < cutoff_date)
        )
        .join(used_ids.distinct(), "material_id", "left_anti")
        .select(
            "material_id",
            "material_type",
            "lifecycle_status",
            "mrp_controller",
            "created_date",
        )
    )


def _explode_alternates(designs: DataFrame) -> DataFrame:
    return get_latest_designs(designs).select(
        F.col("mat_id").alias("material_id"),
        F.explode(F.array_distinct("alternates")).alias("alternate_id"),
    )
