"""The material merge job: deduplicate the material master and remap foreign keys to the surviving records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.frames import count_rows, union_all
from partledger.operators.materials.merging import (
    remap_material_ids,
    build_survivor_mapping,
)
from partledger.parallel import run_concurrently
from partledger.plans.publishing import resolve_output_dir, require_separate_dir
from partledger.sources.readers import Extracts
from partledger.sources.writers import write_parquet

CROSS_REFERENCE = "material_cross_reference.parquet"

# Maps each count column in the result to the (table, foreign key column) that references a material.
_REFERENCES = {
    "plant_views": ("plant_material_view", "material_id"),
    "bom_headers": ("bom_header", "parent_material"),
    "bom_items": ("bom_item", "component_material"),
    "order_lines": ("purchase_order_line", "material_id"),
    "stock_rows": ("inventory_balance", "material_id"),
}


def material_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate materials, remap foreign keys to the survivors, and return reference counts per survivor.

    Tables are written under their original names, so the output directory can be used as input to other jobs.
    """
    tables = Extracts(spark, data_dir).require(
        ["material_master", *[table for table, _ in _REFERENCES.values()]]
    )
    target_dir = require_separate_dir(
        spark, resolve_output_dir(spark, output_dir), data_dir
    )
    materials = tables["material_master"]
    cross_reference = write_parquet(
        build_survivor_mapping(materials), f"{target_dir}/{CROSS_REFERENCE}"
    )
    survivors = materials.join(
        cross_reference.filter("material_id != survivor_id"), "material_id", "left_anti"
    )

    def write_remapped_table(table: str, column: str) -> DataFrame:
        remapped_df = write_parquet(
            remap_material_ids(tables[table], column, cross_reference),
            f"{target_dir}/{table}.parquet",
        )
        input_count, output_count = count_rows(
            before=tables[table], after=remapped_df
        ).first()
        if input_count != output_count:
            raise RuntimeError(
                f"Repointing turned {input_count} rows of {table} into {output_count}. Are material ids unique?"
            )
        return remapped_df.select(column)

    merged_materials, *remapped_ids = run_concurrently(
        spark,
        partial(write_parquet, survivors, f"{target_dir}/material_master.parquet"),
        *[
            partial(write_remapped_table, *reference)
            for reference in _REFERENCES.values()
        ],
    )
    ids_by_metric = {
        "record_count": cross_reference.select("survivor_id"),
        **dict(zip(_REFERENCES, remapped_ids)),
    }
    counts = (
        union_all(
            ids.toDF("material_id").withColumn("heading", F.lit(metric))
            for metric, ids in ids_by_metric.items()
        )
        .groupBy("material_id")
        .agg(
            *[
                F.count_if(F.col("heading") == metric).alias(metric)
                for metric in ids_by_metric
            ]
        )
    )
    return counts.join(merged_materials, "material_id", "left_semi")
