"""Production planning reports: material requirements, lead times and buildable quantities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import AS_OF, MAX_DEPTH
from partledger.functions.dates import is_valid_on
from partledger.operators.bom import planning
from partledger.operators.bom.availability import (
    compute_buildable_batches,
    find_plant_gaps,
)
from partledger.operators.bom.structure import get_unexpired_edges
from partledger.operators.inventory import aggregate_stock_by_material
from partledger.operators.materials import obsolescence
from partledger.operators.materials.lifecycle import get_finished_goods
from partledger.plans import inputs
from partledger.sources.readers import Extracts


def bom_cumulative_lead_time(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each assembly's cumulative lead time, assuming no stock, and identify its critical-path component."""
    tables = Extracts(spark, data_dir)
    return planning.compute_cumulative_lead_times(
        inputs.production_edges(tables, as_of), tables["material_master"]
    )


def bom_leaf_requirements(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Flatten each finished good's BOM into the leaf material quantities required per unit."""
    tables = Extracts(spark, data_dir)
    return planning.compute_leaf_requirements(
        inputs.production_edges(tables, as_of),
        get_finished_goods(tables["material_master"]),
    )


def bom_phantom_pick_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Build shop-floor pick lists from the items valid on ``as_of``, adding scrap and exploding phantom assemblies."""
    edges = inputs.production_edges(Extracts(spark, data_dir), as_of)
    return planning.build_pick_lists(edges.filter(is_valid_on(as_of)), max_depth)


def bom_net_requirements(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the make and buy quantities needed to reach finished goods' safety stock, netting stock at every level."""
    tables = Extracts(spark, data_dir)
    demand = planning.get_safety_stock_demand(tables["material_master"])
    stock = aggregate_stock_by_material(tables["inventory_balance"]).select(
        "material_id", "available_qty"
    )
    return planning.compute_net_requirements(
        inputs.production_edges(tables, as_of), demand, stock
    )


def bom_buildable_quantity(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute how many batches of each current BOM its plant's stock covers, and identify the limiting component."""
    tables = Extracts(spark, data_dir)
    return compute_buildable_batches(
        inputs.current_edges(tables, as_of), tables["inventory_balance"]
    )


def bom_plant_gaps(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find components of current BOMs that cannot be planned because they are blocked or not set up at the plant."""
    tables = Extracts(spark, data_dir)
    return find_plant_gaps(
        inputs.current_edges(tables, as_of), tables["plant_material_view"]
    )


def obsolete_material_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate the remaining stock, open orders and BOM usage of each obsolete, blocked or discontinued material."""
    tables = Extracts(spark, data_dir)
    edges = inputs.current_edges(tables, as_of)
    return obsolescence.compute_remaining_exposure(
        tables["material_master"],
        tables["inventory_balance"],
        inputs.open_lines(tables),
        edges,
    )


def obsolete_component_alternates(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Select the approved, active alternate with the most stock for each unavailable component of a current BOM."""
    tables = Extracts(spark, data_dir)
    edges = inputs.current_edges(tables, as_of)
    return obsolescence.select_best_alternates(
        tables["material_master"],
        edges,
        tables["plm_design"],
        tables["inventory_balance"],
    )


def unused_materials(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, idle_days: int = 365
) -> DataFrame:
    """List materials with no stock, recent orders or current or future BOM, to be archived rather than cleansed."""
    tables = Extracts(spark, data_dir)
    edges = get_unexpired_edges(tables["bom_header"], tables["bom_item"], as_of)
    return obsolescence.unused_materials(
        tables["material_master"],
        edges,
        inputs.placed_lines(tables),
        tables["inventory_balance"],
        as_of,
        idle_days,
    )
