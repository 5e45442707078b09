"""Cost exploded BOMs and report cost per product, cost over time and supplier exposure."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger.defaults import MAX_DEPTH
from partledger.functions.numbers import (
    TOTAL_TYPE,
    extended_cost,
    parse_number,
    sum_or_zero,
)
from partledger.operators.bom.explosion import explode
from partledger.operators.bom.structure import is_valid_on_day
from partledger.operators.groups import get_top_rows
from partledger.operators.joins import join_null_safe, join_summary
from partledger.operators.reach import count_reachable_targets
from partledger.scratch import materialize
from partledger.vocabulary import UNAVAILABLE_STATUSES

_COSTED_EDGE_COLUMNS = (
    "parent_material",
    "component_material",
    "quantity",
    "is_phantom",
    "day_bits",
)


def build_costed_paths(
    edges: DataFrame,
    materials: DataFrame,
    max_depth: int = MAX_DEPTH,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Explode the edges and cost each path at its component's standard cost (0 if unknown), rounded to cents.

    Each path also includes its component's ``lifecycle_status`` and the master data columns named in ``attributes``.
    These are joined to the edges before the explosion multiplies the rows, so the lookup never shuffles the paths.
    """
    components = materials.select(
        "material_id",
        parse_number("standard_cost_usd").alias("unit_cost"),
        "lifecycle_status",
        *attributes
    )
    items = edges.select(
        *[name for name in _COSTED_EDGE_COLUMNS if name in edges.columns]
    )
    paths = explode(items, max_depth, components)
    return paths.withColumn(
        "extended_cost_usd", extended_cost("path_qty", F.zeroifnull("unit_cost"))
    )


def build_costed_explosion(
    edges: DataFrame, materials: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return costed paths with component master data in the published schema. Unknown components are kept with nulls."""
    return build_costed_paths(
        edges, materials, max_depth, attributes=["description", "material_type", "uom"]
    ).select(
        "root_material",
        "bom_level",
        "parent_material",
        "component_material",
        F.col("description").alias("component_description"),
        "material_type",
        "lifecycle_status",
        F.col("path_qty").cast("decimal(38,4)").alias("extended_qty"),
        "uom",
        "extended_cost_usd",
        "is_phantom",
    )


def roll_up_costs(paths: DataFrame) -> DataFrame:
    """Aggregate each root's distinct component count, depth, total cost, and obsolete, blocked and phantom path counts.

    The total sums all levels, so it includes both a sub-assembly's own standard cost and the cost of its parts.
    Use ``planning.compute_rolled_costs`` to avoid this double counting.
    """
    return paths.groupBy("root_material").agg(
        F.count_distinct("component_material").alias("total_components"),
        F.max("bom_level").alias("max_depth"),
        sum_or_zero("extended_cost_usd").alias("total_bom_cost_usd"),
        F.count_if(F.col("lifecycle_status") == "OBSOLETE").alias(
            "obsolete_components"
        ),
        F.count_if(F.col("lifecycle_status") == "BLOCKED").alias("blocked_components"),
        F.count_if(F.col("is_phantom") == "Y").alias("phantom_components"),
    )


def roll_up_materialized_costs(paths: DataFrame) -> DataFrame:
    """Return the same result as ``roll_up_costs``, optimized for paths that are cheap to scan twice.

    The distinct count shuffles one row per root and component. Computing it separately keeps the sums out of that shuffle.
    """
    rollup = roll_up_costs(paths)
    counts = rollup.select("root_material", "total_components")
    sums = rollup.drop("total_components")
    return join_null_safe(sums, counts, ["root_material"]).select(*rollup.columns)


def get_top_cost_products(rollup: DataFrame, count: int = 10) -> DataFrame:
    """Return the roots with the highest total cost, breaking ties by ascending ID."""
    return get_top_rows(
        rollup.drop("phantom_components"),
        [F.desc("total_bom_cost_usd"), "root_material"],
        count,
    )


def get_top_cost_drivers(paths: DataFrame, count: int = 5) -> DataFrame:
    """Return each root's top components by cost across all paths, with their share of its ``roll_up_costs`` total.

    Only components with a positive cost are included. Ties are broken by ascending ID.
    """
    costs = paths.groupBy("root_material", "component_material").agg(
        sum_or_zero("extended_cost_usd").alias("cost_usd")
    )
    totals = costs.groupBy("root_material").agg(
        F.sum("cost_usd").cast("double").alias("root_cost")
    )
    rank_window = Window.partitionBy("root_material").orderBy(
        F.desc("cost_usd"), "component_material"
    )
    share = F.when(F.col("root_cost") > 0, F.col("cost_usd") / F.col("root_cost"))
    return (
        costs.filter("cost_usd > 0")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .join(totals, "root_material")
        .select(
            "root_material",
            "position",
            "component_material",
            "cost_usd",
            share.alias("cost_share"),
        )
    )


def summarize_explosion(
    paths: DataFrame, statuses: Collection[str] = UNAVAILABLE_STATUSES
) -> DataFrame:
    """Return one row with counts of exploded rows, distinct roots and distinct components in one of the ``statuses``."""
    problem_component = F.when(
        F.col("lifecycle_status").isin(*statuses), F.col("component_material")
    )
    path_counts = paths.groupBy(
        "root_material", problem_component.alias("problem")
    ).count()
    return path_counts.agg(
        sum_or_zero("count", "bigint").alias("exploded_rows"),
        F.count_distinct("root_material").alias("root_count"),
        F.count_distinct("problem").alias("problem_components"),
    )


def compute_cost_by_day(dated_paths: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute each root's component count and cost per day, and the cost change since the previous listed day.

    ``days`` must be in ascending order. ``dated_paths`` are costed paths built from ``get_edges_on_days``. A path that
    is valid on several days is built and shuffled once; days are exploded into rows only after aggregating by root.
    """
    indexes = range(len(days))
    component_costs = dated_paths.groupBy("root_material", "component_material").agg(
        F.array(
            *[
                F.sum(F.when(is_valid_on_day(index), F.col("extended_cost_usd")))
                for index in indexes
            ]
        ).alias("costs")
    )
    daily_costs = [F.col("costs")[index] for index in indexes]
    root_totals = component_costs.groupBy("root_material").agg(
        F.array(
            *[
                F.count(F.when(F.isnotnull("component_material"), cost))
                for cost in daily_costs
            ]
        ).alias("counts"),
        F.array(*[F.sum(cost) for cost in daily_costs]).alias("totals"),
    )
    day_index = F.col("day_index")
    return (
        root_totals.select(
            "*", F.posexplode(F.lit(list(days))).alias("day_index", "as_of")
        )
        .select(
            "as_of",
            "root_material",
            F.get("counts", day_index).alias("total_components"),
            F.get("totals", day_index).alias("total_bom_cost_usd"),
            (F.get("totals", day_index) - F.get("totals", day_index - 1))
            .cast(TOTAL_TYPE)
            .alias("cost_change"),
        )
        .filter(F.isnotnull("total_bom_cost_usd"))
    )


def compute_supplier_exposure(paths: DataFrame, supplies: DataFrame) -> DataFrame:
    """Compute each root's component and cost exposure to ``supplies`` (distinct ``supplier_id``, ``material_id`` pairs)."""
    supplies = materialize(
        supplies.withColumnRenamed("material_id", "component_material")
    )
    exposed_components = (
        supplies.select("component_material")
        .distinct()
        .withColumn("exposed", F.lit(True))
    )
    costs = paths.groupBy("root_material", "component_material").agg(
        F.sum("extended_cost_usd").alias("cost")
    )
    costs = materialize(
        join_summary(costs, exposed_components, "component_material", "left")
    )
    supplier_counts = count_reachable_targets(
        costs.filter("exposed").selectExpr(
            "root_material AS source", "component_material AS via"
        ),
        supplies.selectExpr("component_material AS via", "supplier_id AS target"),
    ).toDF("root_material", "risky_suppliers")
    totals = costs.groupBy("root_material").agg(
        F.count("exposed").alias("exposed_components"),
        sum_or_zero(F.when(F.col("exposed"), F.col("cost"))).alias("exposed_cost_usd"),
        sum_or_zero("cost").alias("total_bom_cost_usd"),
    )
    return totals.join(supplier_counts, "root_material").select(
        "root_material",
        "exposed_components",
        "risky_suppliers",
        "exposed_cost_usd",
        "total_bom_cost_usd",
    )
