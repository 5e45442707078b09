"""Find the products affected by obsolete, blocked or discontinued components. Every parent counts as a product."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.defaults import MAX_DEPTH
from partledger.operators.bom.structure import get_distinct_links
from partledger.operators.groups import collect_sorted_lists, get_top_rows
from partledger.operators.iteration import expand_levels
from partledger.operators.joins import follow_links, slice_links
from partledger.scratch import materialize
from partledger.vocabulary import UNAVAILABLE_STATUSES

_COMPONENT_COLUMNS = ("component_material", "lifecycle_status")


def find_affected_products(
    edges: DataFrame,
    materials: DataFrame,
    max_depth: int = MAX_DEPTH,
    statuses: Collection[str] = UNAVAILABLE_STATUSES,
) -> DataFrame:
    """Pair each component in one of the ``statuses`` with each ``root_material`` containing it within ``max_depth``.

    Traverses upward from those components and deduplicates at every level. Other components are never exploded, so
    the work scales with the result size rather than the number of paths.
    """
    parent_links = get_distinct_links(edges).toDF("root_material", "material_id")
    links = materialize(slice_links(parent_links, "material_id", "root_material"))
    problem_components = materials.filter(F.col("lifecycle_status").isin(*statuses))
    columns = [*_COMPONENT_COLUMNS, "root_material", "slices"]

    def expand_to_parents(frontier: DataFrame) -> DataFrame:
        parents = follow_links(
            frontier.withColumnRenamed("root_material", "material_id"),
            links,
            "material_id",
        )
        return parents.select(*columns).distinct()

    direct_parents = links.join(problem_components, "material_id").withColumnRenamed(
        "material_id", "component_material"
    )
    return (
        expand_levels(direct_parents.select(*columns), expand_to_parents, max_depth)
        .drop("level", "slices")
        .distinct()
    )


def find_affected_products_from_paths(
    paths: DataFrame, statuses: Collection[str] = UNAVAILABLE_STATUSES
) -> DataFrame:
    """Derive the result of ``find_affected_products`` from costed paths that are already materialized."""
    return (
        paths.filter(F.col("lifecycle_status").isin(*statuses))
        .select(*_COMPONENT_COLUMNS, "root_material")
        .distinct()
    )


def count_affected_products(affected: DataFrame) -> DataFrame:
    """Count the roots that contain each component in the output of ``find_affected_products``."""
    return affected.groupBy(*_COMPONENT_COLUMNS).agg(
        F.count("*").alias("affected_finished_goods")
    )


def list_affected_products(affected: DataFrame) -> DataFrame:
    """Return the same counts as ``count_affected_products``, plus a comma-separated list of the roots.

    Each list must fit in a single column value. For a part shared by tens of millions of products, use the unaggregated rows.
    """
    root_lists = collect_sorted_lists(affected, _COMPONENT_COLUMNS, "root_material")
    return root_lists.withColumnsRenamed(
        {"count": "affected_finished_goods", "list": "finished_goods_list"}
    )


def with_description(impact: DataFrame, materials: DataFrame) -> DataFrame:
    """Add ``component_description`` after the component ID column."""
    descriptions = materials.selectExpr(
        "material_id AS component_material", "description AS component_description"
    )
    return descriptions.join(impact, "component_material")


def get_top_impact_components(impact: DataFrame, count: int = 5) -> DataFrame:
    """Return the components that affect the most roots, breaking ties by ascending ID."""
    counts = impact.select(*_COMPONENT_COLUMNS, "affected_finished_goods")
    return get_top_rows(
        counts, [F.desc("affected_finished_goods"), "component_material"], count
    )
