"""Entity resolution for supplier records where exact name matching is not enough."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.names import tax_key
from partledger.functions.text import null_to_empty
from partledger.operators import graph
from partledger.operators.groups import get_first_per_group
from partledger.operators.joins import join_summary
from partledger.operators.similarity.edits import find_pairs_within_two_edits
from partledger.operators.suppliers.duplicates import (
    oldest_id,
    oldest_first_sort_key,
    with_match_key,
)
from partledger.scratch import materialize


def find_typo_matches(suppliers: DataFrame) -> DataFrame:
    """Find all pairs of golden records in the same country whose normalized names have an edit distance of 1 or 2."""
    named_suppliers = with_match_key(suppliers).filter(F.col("name_normalized") != "")
    golden_records = materialize(
        get_first_per_group(
            named_suppliers,
            ["name_normalized", null_to_empty("country")],
            [oldest_first_sort_key()],
        ).select(
            F.col("supplier_id").alias("id"),
            null_to_empty("country").alias("block"),
            F.col("name_normalized").alias("text"),
            tax_key("tax_id").alias("tax"),
        )
    )
    return find_pairs_within_two_edits(golden_records).select(
        F.col("a.id").alias("sup_id_a"),
        F.col("b.id").alias("sup_id_b"),
        "distance",
        (F.col("a.tax") == F.col("b.tax")).alias("same_tax_id"),
    )


def cluster_firms(suppliers: DataFrame) -> DataFrame:
    """Cluster records transitively by name and country or by tax id, returning each one's golden id and cluster size.

    Records that share a key are linked to their minimum id rather than pairwise, so the edge count stays linear.
    """
    name_key = F.when(
        F.col("name_normalized") != "",
        F.array("name_normalized", null_to_empty("country")),
    )
    normalized_tax_id = tax_key("tax_id")
    records = materialize(
        with_match_key(suppliers).select(
            "supplier_id",
            "created_date",
            F.array_compact(
                F.array(
                    name_key,
                    F.when(normalized_tax_id.isNotNull(), F.array(normalized_tax_id)),
                )
            ).alias("keys"),
        )
    )
    match_keys = records.select(
        F.col("supplier_id").alias("src"), F.explode("keys").alias("key")
    )
    edges = join_summary(
        match_keys, match_keys.groupBy("key").agg(F.min("src").alias("dst")), "key"
    )
    members = records.join(
        graph.find_connected_components(edges),
        F.col("supplier_id") == F.col("node"),
        "left",
    ).select(
        "supplier_id",
        "created_date",
        F.coalesce("component", "supplier_id").alias("firm"),
    )
    clusters = members.groupBy("firm").agg(
        oldest_id().alias("golden_sup_id"), F.count("*").alias("cluster_size")
    )
    return join_summary(members, clusters, "firm").select(
        "supplier_id", "golden_sup_id", "cluster_size"
    )
