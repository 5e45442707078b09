"""Explode BOMs into one row per path of items. Paths are not deduplicated: repeated items produce repeated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.defaults import MAX_DEPTH
from partledger.operators.bom.structure import (
    get_inner_edges,
    join_next_level,
    materialize_sliced_structure,
    initialize_paths,
)
from partledger.operators.iteration import expand_levels

PATH_QUANTITY_TYPE = "decimal(38,6)"


def explode(
    edges: DataFrame, max_depth: int = MAX_DEPTH, components: DataFrame | None = None
) -> DataFrame:
    """Return every path of up to ``max_depth`` edges from each parent. Cycles repeat until that depth.

    Each row has ``root_material``, ``bom_level``, ``path_qty``, all columns of the path's last edge, and the columns of
    ``components`` for its final ``material_id``. If the edges have ``day_bits``, a path keeps only the days on which
    all its edges are valid and is dropped if there are none.
    """
    if max_depth < 1:
        raise ValueError(f"max_depth must be at least 1, not {max_depth}.")
    structure = materialize_sliced_structure(edges, components)
    has_day_bits = "day_bits" in edges.columns
    path_columns = ["root_material", "bom_level", "path_qty"]
    output_columns = [
        *path_columns,
        *structure.drop("is_inner", "slice", "slices").columns,
    ]
    prefix_columns = [
        *path_columns,
        "component_material",
        "slices",
        *(["day_bits"] if has_day_bits else []),
    ]

    def start_paths(first_edges: DataFrame) -> DataFrame:
        quantity = F.zeroifnull("quantity").cast(PATH_QUANTITY_TYPE)
        return first_edges.withColumns(
            {
                "root_material": F.col("parent_material"),
                "bom_level": F.lit(1),
                "path_qty": quantity,
            }
        )

    def extend_paths(paths: DataFrame, next_edges: DataFrame) -> DataFrame:
        frontier = paths.select(
            "root_material",
            (F.col("bom_level") + 1).alias("bom_level"),
            "path_qty",
            F.col("component_material").alias("parent_material"),
            "slices",
            *([F.col("day_bits").alias("path_days")] if has_day_bits else []),
        )
        extended = join_next_level(frontier, next_edges).withColumn(
            "path_qty", _next_path_quantity()
        )
        if has_day_bits:
            extended = extended.withColumn(
                "day_bits", F.expr("day_bits & path_days")
            ).filter("day_bits != 0")
        return extended

    if max_depth == 1:
        return start_paths(structure).select(*output_columns)
    inner_edges = get_inner_edges(structure)
    initial_prefixes = start_paths(inner_edges).select(*prefix_columns)
    prefixes = expand_levels(
        initial_prefixes,
        lambda paths: extend_paths(paths, inner_edges).select(*prefix_columns),
        max_depth - 1,
    )
    return (
        start_paths(structure)
        .select(*output_columns)
        .unionByName(extend_paths(prefixes, structure).select(*output_columns))
    )


def explode_indented(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return every path from ``roots`` (a DataFrame of ``material_id``), at any depth, with the materials along it.

    A path that revisits a material is flagged ``is_cycle`` and is not extended further.
    """
    structure = materialize_sliced_structure(
        edges.filter(F.col("component_material").isNotNull())
    )
    inner_edges = get_inner_edges(structure)

    def extend_paths(prefixes: DataFrame, next_edges: DataFrame) -> DataFrame:
        return join_next_level(prefixes, next_edges).withColumns(
            {
                "is_cycle": F.array_contains("materials", F.col("component_material")),
                "materials": F.array_append("materials", F.col("component_material")),
                "path_qty": _next_path_quantity(),
            }
        )

    def get_next_prefixes(prefixes: DataFrame) -> DataFrame:
        extended = extend_paths(prefixes, inner_edges).filter(~F.col("is_cycle"))
        return extended.select(
            "materials",
            "path_qty",
            "slices",
            F.col("component_material").alias("parent_material"),
        )

    initial_prefixes = initialize_paths(structure, roots).withColumns(
        {
            "materials": F.array("parent_material"),
            "path_qty": F.lit(1).cast(PATH_QUANTITY_TYPE),
        }
    )
    return extend_paths(
        expand_levels(initial_prefixes, get_next_prefixes), structure
    ).select(
        F.col("materials")[0].alias("root_material"),
        F.array_join("materials", "/").alias("material_path"),
        F.col("level").alias("bom_level"),
        "parent_material",
        "component_material",
        "bom_number",
        "item_number",
        F.col("quantity").alias("qty_per_parent"),
        F.col("path_qty").alias("extended_qty"),
        "is_phantom",
        "valid_from",
        "valid_to",
        "is_cycle",
    )


def _next_path_quantity() -> Column:
    """Multiply the path quantity by the next edge's quantity. The cast rounds to six decimal places."""
    return (F.col("path_qty") * F.zeroifnull("quantity")).cast(PATH_QUANTITY_TYPE)
