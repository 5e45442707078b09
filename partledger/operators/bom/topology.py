"""Analyze BOM topology at any depth: cycles, processing order and where-used counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators import graph
from partledger.operators.bom.structure import (
    to_graph,
    get_distinct_links,
    get_inner_edges,
    join_next_level,
    materialize_sliced_structure,
    materialize_structure,
    initialize_paths,
)
from partledger.operators.iteration import expand_levels
from partledger.operators.joins import join_summary
from partledger.parallel import run_concurrently
from partledger.scratch import materialize


def find_cycle_groups(edges: DataFrame) -> DataFrame:
    """Find the materials that are part of a cycle, grouped by strongly connected component."""
    inner_graph = to_graph(
        get_inner_edges(materialize_structure(get_distinct_links(edges)))
    )
    self_loops = inner_graph.filter(F.col("src") == F.col("dst")).select(
        F.col("src").alias("node"), F.lit(True).alias("lists_itself")
    )
    members = graph.find_strongly_connected_components(inner_graph).join(
        self_loops, "node", "full"
    )
    members = members.withColumn("component", F.coalesce("component", "node")).fillna(
        {"lists_itself": False}
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("cycle_group"), F.count("*").alias("group_size")
    )
    return (
        join_summary(members, groups, "component")
        .filter((F.col("group_size") > 1) | F.col("lists_itself"))
        .select(
            F.col("node").alias("material_id"),
            "cycle_group",
            "group_size",
            "lists_itself",
        )
    )


def mark_cycles(structure: DataFrame) -> DataFrame:
    """Add ``is_cyclic`` to a materialized structure, flagging edges whose component equals or contains their parent."""
    is_cyclic = F.col("parent_group") == F.col("component_group")
    return _with_cycle_groups(structure).select(
        *structure.columns, is_cyclic.alias("is_cyclic")
    )


def get_acyclic_edges(marked_edges: DataFrame) -> DataFrame:
    """Drop the edges flagged by ``mark_cycles``. A parent with only cyclic edges no longer counts as an assembly."""
    return marked_edges.filter(~F.col("is_cyclic")).drop("is_inner", "is_cyclic")


def compute_low_level_codes(edges: DataFrame) -> DataFrame:
    """Compute each material's deepest level in any product and its height above purchased parts, excluding cyclic edges.

    Only assemblies are traversed. Each link then gives a lower bound on its component's depth and its parent's height.
    """
    links = mark_cycles(materialize_structure(get_distinct_links(edges)))
    longest_paths = graph.compute_longest_paths(
        to_graph(get_inner_edges(materialize_structure(get_acyclic_edges(links))))
    )
    endpoints = join_summary(
        links,
        longest_paths.withColumnRenamed("node", "parent_material"),
        "parent_material",
        "left",
    ).select(
        "is_cyclic",
        F.zeroifnull("depth").alias("parent_depth"),
        (F.zeroifnull("height") + 1).alias("parent_height"),
        F.posexplode(F.array("parent_material", "component_material")).alias(
            "steps_down", "material_id"
        ),
    )
    is_parent = F.col("steps_down") == 0
    is_acyclic = ~F.col("is_cyclic")
    depth = F.when(is_acyclic, F.col("parent_depth") + F.col("steps_down")).otherwise(0)
    height = F.when(is_acyclic & is_parent, F.col("parent_height")).otherwise(0)
    return endpoints.groupBy("material_id").agg(
        F.max(depth).alias("low_level_code"),
        F.max(height).alias("height"),
        F.bool_or("is_cyclic").alias("on_cycle"),
    )


def compute_where_used(edges: DataFrame, finished_goods: DataFrame) -> DataFrame:
    """Count the other materials that contain each component, and the ``finished_goods`` (``material_id``) among them."""
    structure = materialize_structure(get_distinct_links(edges))
    finished_ids = finished_goods.select(F.col("material_id").alias("parent_material"))
    ancestor_counts, nearest_levels = run_concurrently(
        edges.sparkSession,
        lambda: _count_ancestors(structure, finished_ids),
        lambda: _find_nearest_finished_levels(structure, finished_ids),
    )
    parent_counts = structure.groupBy("component_material").agg(
        F.count_if(F.col("parent_material") != F.col("component_material")).alias(
            "direct_parents"
        )
    )
    return parent_counts.join(ancestor_counts, "component_material").join(
        nearest_levels, "component_material", "left"
    )


def _with_cycle_groups(structure: DataFrame) -> DataFrame:
    """Add ``parent_group`` and ``component_group``: a shared ID for members of a cycle, otherwise the material's own ID."""
    scc_labels = graph.find_strongly_connected_components(
        to_graph(get_inner_edges(structure))
    )
    for material_column, group_column in (
        ("parent_material", "parent_group"),
        ("component_material", "component_group"),
    ):
        labeled = structure.join(
            scc_labels.toDF(material_column, group_column), material_column, "left"
        )
        structure = labeled.withColumn(
            group_column, F.coalesce(group_column, material_column)
        )
    return structure


def _count_ancestors(structure: DataFrame, finished_ids: DataFrame) -> DataFrame:
    """Count each component's ancestors (``assemblies``) and the ``finished_goods`` among them.

    Members of a cycle share the same ancestors, so each cycle is collapsed into one node weighted by its member count.
    """
    links = materialize(_with_cycle_groups(structure))
    finished_flags = finished_ids.withColumn("is_finished", F.lit(1))
    group_sizes = (
        links.select("parent_material", "parent_group")
        .distinct()
        .join(finished_flags, "parent_material", "left")
        .groupBy(F.col("parent_group").alias("ancestor"))
        .agg(
            F.count("*").alias("members"),
            F.count("is_finished").alias("finished_members"),
        )
    )
    cross_group_links = links.filter("parent_group != component_group").select(
        "parent_group", "component_group"
    )
    group_edges = materialize_sliced_structure(
        cross_group_links.distinct().toDF("parent_material", "component_material")
    )

    def expand_to_children(frontier: DataFrame) -> DataFrame:
        children = join_next_level(frontier, get_inner_edges(group_edges))
        return children.select(
            *group_sizes.columns,
            "slices",
            F.col("component_material").alias("parent_material")
        ).distinct()

    initial_paths = initialize_paths(group_edges).join(
        group_sizes, F.col("parent_material") == F.col("ancestor")
    )
    ancestors = join_next_level(
        expand_levels(initial_paths, expand_to_children), group_edges
    ).select("component_material", *group_sizes.columns)
    totals = (
        ancestors.unionByName(
            group_sizes.withColumn("component_material", F.col("ancestor"))
        )
        .distinct()
        .groupBy(F.col("component_material").alias("component_group"))
        .agg(
            F.sum("members").alias("members"),
            F.sum("finished_members").alias("finished_members"),
        )
    )
    components = links.select(
        "component_material", "component_group", "is_inner"
    ).distinct()
    # Subtract the assembly itself, which was counted as a member of its own group.
    return (
        join_summary(components, totals, "component_group")
        .join(
            finished_flags.withColumnRenamed("parent_material", "component_material"),
            "component_material",
            "left",
        )
        .selectExpr(
            "component_material",
            "members - int(is_inner) AS assemblies",
            "finished_members - int(is_inner) * zeroifnull(is_finished) AS finished_goods",
        )
    )


def _find_nearest_finished_levels(
    structure: DataFrame, finished_ids: DataFrame
) -> DataFrame:
    """Find each component's distance in levels from the nearest finished good that contains it.

    Tracks the two nearest finished goods per assembly because, in a cycle, one of them may be the component itself.
    """
    nearest_sources = graph.find_nearest_sources(
        to_graph(get_inner_edges(structure)), finished_ids.toDF("source"), count=2
    )
    return (
        structure.join(nearest_sources, F.col("parent_material") == F.col("node"))
        .filter("source != component_material")
        .groupBy("component_material")
        .agg((F.min("distance") + 1).alias("nearest_finished_level"))
    )
