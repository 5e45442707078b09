"""Deduplicate materials, keeping the oldest record as the survivor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.text import word_set
from partledger.operators.joins import join_summary
from partledger.operators.suppliers.duplicates import oldest_id
from partledger.scratch import materialize


def build_survivor_mapping(materials: DataFrame) -> DataFrame:
    """Map each ``material_id`` to its ``survivor_id``, the oldest material with the same match key.

    The match key consists of material type, unit and description tokens. A material missing any of them maps to itself.
    """
    match_key = F.struct("material_type", "uom", "words")
    has_key = (
        (F.array_size("words") > 0) & F.isnotnull("material_type") & F.isnotnull("uom")
    )
    tokenized = materials.withColumn("words", F.sort_array(word_set("description")))
    keyed = materialize(
        tokenized.select(
            "material_id", "created_date", F.when(has_key, match_key).alias("article")
        )
    )
    survivors = keyed.groupBy("article").agg(
        oldest_id("material_id").alias("survivor_id")
    )
    return join_summary(keyed, survivors, "article", "left").select(
        "material_id", F.coalesce("survivor_id", "material_id").alias("survivor_id")
    )


def remap_material_ids(
    df: DataFrame, column: str, survivor_mapping: DataFrame
) -> DataFrame:
    """Replace merged material IDs in ``column`` with their survivor IDs, preserving all rows and other values."""
    merged_ids = survivor_mapping.filter(
        "material_id != survivor_id"
    ).withColumnRenamed("material_id", column)
    return (
        df.join(merged_ids, column, "left")
        .withColumn(column, F.coalesce("survivor_id", column))
        .select(*df.columns)
    )
