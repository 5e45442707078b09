"""Select the BOM versions that are valid on a given day and convert their items to edges."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.dates import is_valid_on
from partledger.operators.groups import get_first_per_group
from partledger.operators.joins import (
    follow_links,
    hide_partitioning,
    join_summary,
    slice_links,
)
from partledger.scratch import materialize

MAX_DAYS = 63


def get_active_headers(headers: DataFrame) -> DataFrame:
    """Return the headers that are active and valid on at least one day."""
    return headers.filter(
        (F.col("bom_status") == "ACTIVE") & (F.col("valid_from") <= F.col("valid_to"))
    )


def get_current_headers(headers: DataFrame, as_of: date) -> DataFrame:
    """Return the headers that are active and valid on ``as_of``."""
    return get_active_headers(headers).filter(is_valid_on(as_of))


def get_current_edges(headers: DataFrame, items: DataFrame, as_of: date) -> DataFrame:
    """Return the items of current headers with each header's parent and plant, including all alternative BOMs."""
    edges = items.join(
        get_current_headers(headers, as_of).select(
            "bom_number", "parent_material", "plant"
        ),
        "bom_number",
    )
    # Hide the partitioning so downstream per-BOM aggregations don't prevent Spark from splitting a skewed partition.
    return hide_partitioning(edges, ["bom_number"])


def get_unexpired_edges(headers: DataFrame, items: DataFrame, as_of: date) -> DataFrame:
    """Return the edges that are current on ``as_of`` or any later day."""
    unexpired_headers = get_active_headers(headers).filter(F.col("valid_to") >= as_of)
    return items.join(
        unexpired_headers.select("bom_number", "parent_material", "plant"), "bom_number"
    )


def get_edges_on_days(
    headers: DataFrame, items: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return one row per edge that is current on any of ``days``. Bit i of ``day_bits`` marks validity on ``days[i]``."""
    if not 0 < len(days) <= MAX_DAYS:
        raise ValueError(f"Give between 1 and {MAX_DAYS} days, not {len(days)}.")
    bitmask = sum(
        F.when(is_valid_on(day), 1 << index).otherwise(0).cast("bigint")
        for index, day in enumerate(days)
    )
    dated_headers = get_active_headers(headers).select(
        "bom_number", "parent_material", bitmask.alias("day_bits")
    )
    return items.join(dated_headers.filter(F.col("day_bits") != 0), "bom_number")


def is_valid_on_day(index: int | Column) -> Column:
    """Check whether the bit for the given day index is set in ``day_bits``."""
    return F.bit_get("day_bits", F.lit(index)) == 1


def get_production_edges(
    headers: DataFrame, items: DataFrame, as_of: date
) -> DataFrame:
    """Return items with a non-null component from each parent's production BOM (its latest current header of usage 1).

    ``base_quantity`` is the parent quantity that the items produce. It defaults to 1 if null or not positive.
    """
    candidates = get_current_headers(headers, as_of).filter(F.col("bom_usage") == "1")
    latest_headers = get_first_per_group(
        candidates, ["parent_material"], [F.desc("valid_from"), F.desc("bom_number")]
    )
    base_quantity = F.when(
        F.col("base_quantity") > 0, F.col("base_quantity")
    ).otherwise(1)
    latest_headers = latest_headers.select(
        "bom_number", "parent_material", base_quantity.alias("base_quantity")
    )
    return items.filter(F.col("component_material").isNotNull()).join(
        latest_headers, "bom_number"
    )


def usage_per_unit() -> Column:
    """Return a production edge's component quantity per unit of its parent."""
    return F.col("quantity").cast("double") / F.col("base_quantity").cast("double")


def get_distinct_links(edges: DataFrame) -> DataFrame:
    """Return the distinct (parent, component) pairs, excluding nulls."""
    return edges.select("parent_material", "component_material").dropna().distinct()


def materialize_structure(
    edges: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Materialize the edges for traversal, flagging those whose component is itself an assembly as ``is_inner``.

    Most edges end in a purchased part, and those parts include the hottest join keys. Traversals therefore iterate
    over the inner edges only and join the leaf edges once, at the end.

    ``components`` provides additional lookup columns, with one row per ``material_id``. They are added in the same
    join, so the edges of a hot key are shuffled once and their skewed partition can be split.
    """
    lookup = (
        edges.select(F.col("parent_material").alias("material_id"))
        .distinct()
        .withColumn("is_inner", F.lit(True))
    )
    if components is not None:
        lookup = lookup.join(components, "material_id", "full")
    lookup = lookup.withColumnRenamed("material_id", "component_material")
    return materialize(
        join_summary(edges, lookup, "component_material", "left").fillna(
            {"is_inner": False}
        )
    )


def materialize_sliced_structure(
    edges: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Like ``materialize_structure``, but sliced to limit ``join_next_level`` skew when many paths reach a large sub-assembly."""
    lookup = (
        None
        if components is None
        else components.withColumnRenamed("material_id", "component_material")
    )
    sliced_edges = slice_links(edges, "parent_material", "component_material", lookup)
    return materialize(sliced_edges.withColumn("is_inner", F.isnotnull("slices")))


def initialize_paths(structure: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Create a zero-length path per parent in a sliced structure, optionally limited to ``roots`` (``material_id``)."""
    paths = structure.groupBy("parent_material").agg(
        (F.max("slice") + 1).alias("slices")
    )
    return (
        paths
        if roots is None
        else paths.join(roots, F.col("parent_material") == F.col("material_id"), "semi")
    )


def join_next_level(paths: DataFrame, structure: DataFrame) -> DataFrame:
    """Join each path to the outgoing edges of its ``parent_material``, using that parent's slice count (``slices``)."""
    return follow_links(paths, structure, "parent_material")


def get_inner_edges(structure: DataFrame) -> DataFrame:
    """Return the edges of a materialized structure whose component is an assembly."""
    return drop_null_endpoints(structure.filter("is_inner"))


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop edges with a null parent or component.

    Filtering once before a traversal stops Spark from inferring the null filter at only some levels, which would
    prevent shuffle reuse across levels.
    """
    return edges.filter(
        "parent_material IS NOT NULL AND component_material IS NOT NULL"
    )


def to_graph(edges: DataFrame) -> DataFrame:
    """Convert edges to the (``src``, ``dst``) schema that the graph algorithms expect."""
    return edges.select(
        F.col("parent_material").alias("src"), F.col("component_material").alias("dst")
    )


def count_current_boms(edges: DataFrame) -> DataFrame:
    """Count the distinct BOMs in ``edges`` that use each ``material_id`` as a component (``current_boms``)."""
    return edges.groupBy(F.col("component_material").alias("material_id")).agg(
        F.count_distinct("bom_number").alias("current_boms")
    )
