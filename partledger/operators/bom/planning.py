"""Planning calculations over production BOMs of any depth.

All ``edges`` inputs come from ``structure.get_production_edges``. Paths that reach the same material are aggregated at
every level, so the work scales with the number of edges rather than paths, which grow exponentially with depth.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.defaults import MAX_DEPTH
from partledger.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    clamp_non_negative,
    parse_number,
    scale_quantity,
)
from partledger.operators.bom.structure import (
    get_distinct_links,
    get_inner_edges,
    join_next_level,
    materialize_sliced_structure,
    materialize_structure,
    usage_per_unit,
    initialize_paths,
)
from partledger.operators.bom.topology import get_acyclic_edges, mark_cycles
from partledger.operators.iteration import expand_levels, iterate_until_converged
from partledger.operators.joins import join_summary
from partledger.scratch import materialize
from partledger.vocabulary import FINISHED_GOOD

_REQUIREMENT_TYPE = "decimal(38,3)"


def compute_rolled_costs(edges: DataFrame, materials: DataFrame) -> DataFrame:
    """Return each assembly's stated cost and its unit cost rolled up from purchased materials' standard costs only.

    An assembly that is in a cycle or can reach one has a null rolled cost and is flagged ``reaches_cycle``.
    """
    costs = materials.select(
        "material_id", parse_number("standard_cost_usd").alias("stated_cost")
    )
    rolled_costs = _aggregate_bottom_up(
        materialize_structure(_aggregate_usages(edges), costs),
        bought_value=F.zeroifnull("stated_cost").cast("double"),
        contribution=F.col("usage") * F.col("value"),
        combine=F.sum,
    )
    return rolled_costs.join(costs, "material_id", "left").select(
        "material_id",
        F.col("value").alias("rolled_cost"),
        "stated_cost",
        F.isnull("value").alias("reaches_cycle"),
    )


def compute_cumulative_lead_times(edges: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute each assembly's cumulative lead time, assuming no stock, and the direct component on its critical path.

    Both are null for an assembly that is in a cycle or can reach one.
    """
    lead_times = materials.select(
        "material_id", parse_number("lead_time_days").alias("component_days")
    )
    links = get_distinct_links(edges).join(
        lead_times.toDF("parent_material", "own_days"), "parent_material", "left"
    )
    structure = materialize_structure(links, lead_times).withColumns(
        {
            name: clamp_non_negative(name).cast(AMOUNT_TYPE)
            for name in ("own_days", "component_days")
        }
    )
    cumulative = _aggregate_bottom_up(
        structure,
        bought_value=F.col("component_days"),
        contribution=(F.col("own_days") + F.col("value")).cast(TOTAL_TYPE),
        combine=F.max,
    )
    component_lead_time = F.when(F.col("is_inner"), F.col("value")).otherwise(
        F.col("component_days")
    )
    all_known = F.every(component_lead_time.isNotNull())
    return (
        structure.join(
            cumulative.withColumnRenamed("material_id", "component_material"),
            "component_material",
            "left",
        )
        .groupBy(F.col("parent_material").alias("material_id"), "own_days")
        .agg(
            F.when(all_known, F.col("own_days") + F.max(component_lead_time))
            .cast(TOTAL_TYPE)
            .alias("cumulative_days"),
            F.when(
                all_known,
                F.min_by(
                    "component_material",
                    F.struct(-component_lead_time, "component_material"),
                ),
            ).alias("critical_component"),
        )
    )


def compute_leaf_requirements(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Compute the quantity of each leaf material required per unit of each root (``material_id``), excluding cyclic edges."""
    structure = materialize_sliced_structure(
        get_acyclic_edges(mark_cycles(materialize_structure(_aggregate_usages(edges))))
    )
    total_qty = F.sum(F.col("total_qty") * F.col("usage")).alias("total_qty")
    path_count = F.sum(F.col("path_count") * F.col("item_count")).alias("path_count")

    def expand_requirements(requirements: DataFrame) -> DataFrame:
        children = join_next_level(requirements, get_inner_edges(structure))
        next_parent = F.col("component_material").alias("parent_material")
        return children.groupBy("root_material", next_parent, "slices").agg(
            total_qty, path_count
        )

    root_requirements = initialize_paths(structure, roots).selectExpr(
        "*", "parent_material AS root_material", "1D AS total_qty", "1L AS path_count"
    )
    return (
        join_next_level(
            expand_levels(root_requirements, expand_requirements),
            structure.filter(~F.col("is_inner")),
        )
        .groupBy("root_material", F.col("component_material").alias("leaf_material"))
        .agg(total_qty, path_count, F.max("level").alias("max_level"))
    )


def build_pick_lists(edges: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Build the pick list for one unit of each parent, including scrap and replacing phantoms with their components.

    Items at ``max_depth`` are listed without further expansion, so cycles of phantom assemblies terminate.
    """
    usage_edges = edges.filter(F.col("quantity") > 0).select(
        "parent_material",
        "component_material",
        F.col("is_phantom").eqNullSafe("Y").alias("is_phantom"),
        (usage_per_unit() * (1 + F.zeroifnull("scrap_factor")).cast("double")).alias(
            "usage"
        ),
    )
    structure = materialize_sliced_structure(usage_edges)
    is_phantom_assembly = F.col("is_phantom") & F.col("is_inner")
    pick_qty = F.sum(F.col("pick_qty") * F.col("usage")).alias("pick_qty")

    def expand_phantoms(frontier: DataFrame) -> DataFrame:
        children = join_next_level(
            frontier, get_inner_edges(structure).filter("is_phantom")
        )
        return children.groupBy(
            "product", F.col("component_material").alias("parent_material"), "slices"
        ).agg(pick_qty)

    products = initialize_paths(structure).selectExpr(
        "*", "parent_material AS product", "1D AS pick_qty"
    )
    return (
        join_next_level(expand_levels(products, expand_phantoms, max_depth), structure)
        .filter(~is_phantom_assembly | (F.col("level") == max_depth))
        .groupBy(F.col("product").alias("parent_material"), "component_material")
        .agg(pick_qty, (F.max("level") > 1).alias("via_phantom"))
    )


def get_safety_stock_demand(materials: DataFrame) -> DataFrame:
    """Return the positive safety stock of active finished goods as ``material_id`` and ``gross_qty``."""
    active_goods = materials.filter(
        (F.col("material_type") == FINISHED_GOOD)
        & (F.col("lifecycle_status") == "ACTIVE")
    )
    return active_goods.select(
        "material_id", parse_number("safety_stock").alias("gross_qty")
    ).filter("gross_qty > 0")


def compute_net_requirements(
    edges: DataFrame, demand: DataFrame, stock: DataFrame
) -> DataFrame:
    """Propagate ``demand`` (``gross_qty``) down the BOM, netting each material's ``stock`` (``available_qty``) once.

    Each iteration recomputes the requirements of all assemblies from those of their parents, so after k iterations all
    materials within k levels of the demand have converged. Cyclic edges are excluded.
    """
    usage_edges = edges.filter(F.col("quantity") > 0)
    usage_edges = usage_edges.select(
        "parent_material", "component_material", "quantity", "base_quantity"
    )
    structure = materialize(
        mark_cycles(materialize_structure(usage_edges, stock)).filter(
            ~F.col("is_cyclic")
        )
    )
    independent_demand = materialize(
        demand.join(stock, "material_id", "left").select(
            "material_id",
            "available_qty",
            F.col("gross_qty").cast(_REQUIREMENT_TYPE),
            F.lit(0).alias("depth"),
        )
    )
    net_qty = clamp_non_negative(
        F.col("gross_qty") - clamp_non_negative("available_qty").cast(_REQUIREMENT_TYPE)
    ).cast(_REQUIREMENT_TYPE)

    def propagate_demand(requirements: DataFrame, bom_edges: DataFrame) -> DataFrame:
        net_requirements = requirements.select(
            F.col("material_id").alias("parent_material"),
            net_qty.alias("net_qty"),
            "depth",
        )
        dependent_demand = join_summary(
            bom_edges, net_requirements.filter("net_qty > 0"), "parent_material"
        ).select(
            F.col("component_material").alias("material_id"),
            "available_qty",
            scale_quantity("net_qty", "quantity", "base_quantity").alias("gross_qty"),
            (F.col("depth") + 1).alias("depth"),
        )
        return (
            independent_demand.unionByName(dependent_demand)
            .groupBy("material_id", "available_qty")
            .agg(F.sum("gross_qty").alias("gross_qty"), F.max("depth").alias("depth"))
        )

    inner_edges = get_inner_edges(structure)
    assembly_requirements = iterate_until_converged(
        independent_demand,
        step=lambda df: propagate_demand(df, inner_edges),
        unsettled=lambda iteration: F.col("depth") == iteration,
    )
    return (
        propagate_demand(assembly_requirements, structure)
        .filter("gross_qty > 0")
        .select(
            "material_id",
            "gross_qty",
            clamp_non_negative("available_qty").cast(TOTAL_TYPE).alias("available_qty"),
            net_qty.alias("net_qty"),
        )
    )


def _aggregate_usages(edges: DataFrame) -> DataFrame:
    """Aggregate positive-quantity items into one edge per parent and component, with total ``usage`` and ``item_count``."""
    return (
        edges.filter(F.col("quantity") > 0)
        .groupBy("parent_material", "component_material")
        .agg(F.sum(usage_per_unit()).alias("usage"), F.count("*").alias("item_count"))
    )


def _aggregate_bottom_up(
    structure: DataFrame,
    bought_value: Column,
    contribution: Column,
    combine: Callable[[Column], Column],
) -> DataFrame:
    """Compute a ``value`` per assembly (``material_id``) by aggregating its edges' contributions with ``combine``.

    ``contribution`` is computed from an edge's columns and its component's ``value``, which is ``bought_value`` for
    a leaf component. An assembly is resolved once all its sub-assemblies are. One that is in a cycle or can reach
    one is never resolved, so its value is null.
    """
    leaf_aggregates = materialize(
        structure.withColumn("value", bought_value)
        .groupBy("parent_material")
        .agg(
            combine(F.when(~F.col("is_inner"), contribution)).alias("value"),
            F.count_if("is_inner").alias("waiting_for"),
            F.lit(0).alias("height"),
        )
    )
    inner_edges = get_inner_edges(structure)

    def resolve_parents(resolved: DataFrame) -> DataFrame:
        component_values = resolved.select(
            F.col("parent_material").alias("component_material"), "value", "height"
        )
        assembly_contributions = join_summary(
            inner_edges, component_values, "component_material"
        ).select(
            "parent_material",
            contribution.alias("value"),
            F.lit(-1).alias("waiting_for"),
            (F.col("height") + 1).alias("height"),
        )
        return (
            leaf_aggregates.unionByName(assembly_contributions)
            .groupBy("parent_material")
            .agg(
                combine(F.col("value")).alias("value"),
                F.sum("waiting_for").alias("waiting_for"),
                F.max("height").alias("height"),
            )
            .filter("waiting_for = 0")
        )

    initially_resolved = leaf_aggregates.filter("waiting_for = 0")
    resolved = iterate_until_converged(
        initially_resolved,
        step=resolve_parents,
        unsettled=lambda iteration: F.col("height") == iteration,
    )
    assemblies = leaf_aggregates.select("parent_material").join(
        resolved, "parent_material", "left"
    )
    return assemblies.select(F.col("parent_material").alias("material_id"), "value")
