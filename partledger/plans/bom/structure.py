"""Reports on BOM structure and structural defects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.defaults import AS_OF, MAX_DEPTH, PRIOR_YEAR_END
from partledger.operators.bom import explosion, topology, versions
from partledger.operators.bom.structure import get_distinct_links
from partledger.operators.materials.lifecycle import get_finished_goods
from partledger.operators.similarity.sets import find_similar_pairs
from partledger.plans import inputs
from partledger.sources.readers import Extracts


def bom_exploded_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Explode every current BOM without costs, keeping the last BOM item of each path for traceability."""
    return explosion.explode(
        inputs.current_edges(Extracts(spark, data_dir), as_of), max_depth
    ).select(
        "root_material",
        "bom_level",
        "parent_material",
        "component_material",
        F.col("quantity").alias("qty_per_parent"),
        F.col("path_qty").alias("extended_qty"),
        "bom_number",
        "is_phantom",
        "valid_from",
        "valid_to",
    )


def bom_indented_explosion(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Explode each finished good to any depth with the full path of every line, flagging lines that close a cycle."""
    tables = Extracts(spark, data_dir)
    return explosion.explode_indented(
        inputs.current_edges(tables, as_of),
        get_finished_goods(tables["material_master"]),
    )


def bom_where_used_closure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count the assemblies and finished goods that contain each component at any depth."""
    tables = Extracts(spark, data_dir)
    return topology.compute_where_used(
        inputs.current_edges(tables, as_of),
        get_finished_goods(tables["material_master"]),
    )


def bom_cycles(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Find materials that cannot be built because of circular BOM references, grouped by cycle."""
    return topology.find_cycle_groups(
        inputs.current_edges(Extracts(spark, data_dir), as_of)
    )


def bom_low_level_codes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each material's low-level code. MRP must process the codes in ascending order."""
    return topology.compute_low_level_codes(
        inputs.current_edges(Extracts(spark, data_dir), as_of)
    )


def bom_structure_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = PRIOR_YEAR_END,
    as_of: date = AS_OF
) -> DataFrame:
    """List each product's added, removed and changed components between ``since`` and ``as_of``."""
    tables = Extracts(spark, data_dir)
    return versions.find_structure_changes(
        tables["bom_header"], tables["bom_item"], since, as_of
    )


def bom_validity_overlaps(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find active BOM versions with overlapping validity, which causes an explosion to double-count components."""
    return versions.find_validity_overlaps(
        Extracts(spark, data_dir)["bom_header"], as_of
    )


def bom_validity_gaps(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find validity gaps between BOM versions, during which an explosion omits the BOM's components."""
    return versions.find_validity_gaps(Extracts(spark, data_dir)["bom_header"], as_of)


def similar_boms(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, threshold: float = 0.7
) -> DataFrame:
    """Find all pairs of products with nearly the same direct components, as candidates for merging variants."""
    links = get_distinct_links(inputs.current_edges(Extracts(spark, data_dir), as_of))
    pairs = find_similar_pairs(links.toDF("id", "token"), threshold)
    return pairs.withColumnsRenamed(
        {"id_a": "parent_a", "id_b": "parent_b", "shared": "shared_components"}
    )
