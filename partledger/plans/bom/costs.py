"""Reports on product costs and the products affected by problem components."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import AS_OF, MAX_DEPTH, QUARTER_ENDS
from partledger.operators.bom import costing, impact, planning
from partledger.operators.bom.structure import get_edges_on_days
from partledger.operators.suppliers.sourcing import find_risky_supplies
from partledger.plans import inputs
from partledger.sources.readers import Extracts


def bom_cost_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Roll up each product's material cost and count its obsolete, blocked and phantom lines."""
    return costing.roll_up_costs(
        inputs.get_costed_paths(Extracts(spark, data_dir), as_of, max_depth)
    )


def bom_top_cost_products(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH,
    count: int = 10
) -> DataFrame:
    """List the products with the highest material cost."""
    return costing.get_top_cost_products(
        bom_cost_rollup(spark, data_dir, as_of=as_of, max_depth=max_depth), count
    )


def bom_cost_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH,
    count: int = 5
) -> DataFrame:
    """List the components that contribute most to each product's cost, to prioritize cost reduction."""
    return costing.get_top_cost_drivers(
        inputs.get_costed_paths(Extracts(spark, data_dir), as_of, max_depth), count
    )


def bom_affected_products(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return one row per obsolete, blocked or discontinued component and product that contains it."""
    tables = Extracts(spark, data_dir)
    return impact.find_affected_products(
        inputs.current_edges(tables, as_of), tables["material_master"], max_depth
    )


def bom_obsolete_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count and list the products affected by each obsolete, blocked or discontinued component."""
    affected = bom_affected_products(spark, data_dir, as_of=as_of, max_depth=max_depth)
    return impact.with_description(
        impact.list_affected_products(affected),
        Extracts(spark, data_dir)["material_master"],
    )


def bom_top_impact_components(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH,
    count: int = 5
) -> DataFrame:
    """List the obsolete, blocked or discontinued components that affect the most products."""
    affected = bom_affected_products(spark, data_dir, as_of=as_of, max_depth=max_depth)
    return impact.get_top_impact_components(
        impact.count_affected_products(affected), count
    )


def bom_explosion_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count exploded rows, products and problem components as control totals for a costing run."""
    paths = inputs.get_costed_paths(Extracts(spark, data_dir), as_of, max_depth)
    return costing.summarize_explosion(paths)


def bom_cost_by_quarter(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = QUARTER_ENDS,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Cost every product as of each date at current standard costs, to isolate the effect of BOM structure changes."""
    tables = Extracts(spark, data_dir)
    days = sorted(set(days))
    edges = get_edges_on_days(tables["bom_header"], tables["bom_item"], days)
    return costing.compute_cost_by_day(
        costing.build_costed_paths(edges, tables["material_master"], max_depth), days
    )


def bom_bottom_up_cost(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Roll up each assembly's cost from purchased materials only, to validate the material master's standard cost."""
    tables = Extracts(spark, data_dir)
    return planning.compute_rolled_costs(
        inputs.production_edges(tables, as_of), tables["material_master"]
    )


def risky_supplier_product_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """List the products that depend on high-risk single-source suppliers, with their cost exposure."""
    tables = Extracts(spark, data_dir)
    risky_supplies = find_risky_supplies(
        inputs.placed_lines(tables), tables["supplier_master"]
    )
    return costing.compute_supplier_exposure(
        inputs.get_costed_paths(tables, as_of, max_depth), risky_supplies
    )
