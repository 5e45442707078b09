"""Material curation job: process the raw, standardized, curated and analytics zones, then write an audit record."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import AS_OF, RUN_TS
from partledger.functions.dates import local_timestamp
from partledger.operators import inventory
from partledger.operators.frames import count_rows
from partledger.operators.materials import curation
from partledger.operators.standardize import (
    standardize_materials,
    standardize_suppliers,
)
from partledger.operators.suppliers import duplicates
from partledger.parallel import run_concurrently
from partledger.plans import layout
from partledger.plans.publishing import (
    JobOutput,
    resolve_output_dir,
    build_report_writers,
    write_load_report,
    write_parquet_and_csv,
)
from partledger.scratch import materialize
from partledger.sources.readers import Extracts
from partledger.sources.writers import write_csv, write_json

INPUT_TABLES = (
    "material_master",
    "plant_material_view",
    "supplier_master",
    "inventory_balance",
)


def material_curation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Publish curated materials, golden suppliers, their exceptions and the aging mart; return the audit record."""
    tables = Extracts(spark, data_dir).require(INPUT_TABLES)
    return publish(tables, resolve_output_dir(spark, output_dir), as_of, run_ts).result


def publish(
    tables: Extracts, output_dir: str, as_of: date, run_ts: datetime
) -> JobOutput:
    """Write all outputs, then an audit record with row counts read back from the written tables."""
    material_tables, supplier_tables, load_report = run_concurrently(
        tables.spark,
        lambda: _publish_materials(tables, output_dir, as_of, run_ts),
        lambda: _publish_suppliers(tables, output_dir, run_ts),
        lambda: write_load_report(
            "curation", tables, INPUT_TABLES, output_dir, as_of, run_ts
        ),
    )
    published = supplier_tables | material_tables
    audit = count_rows(
        raw_material_count=tables["material_master"],
        curated_material_count=published["curated_materials"],
        curated_supplier_count=published["golden_suppliers"],
        supplier_duplicates_flagged=published["supplier_duplicate_candidates"],
        exception_count=published["curation_exceptions"],
        inventory_mart_rows=published["inventory_aging_mart"],
    ).withColumn("run_ts", local_timestamp(run_ts))
    return JobOutput(
        write_json(audit, f"{output_dir}/{layout.CURATION_AUDIT}"),
        published,
        load_report,
    )


def publish_curated_materials(
    tables: Extracts, output_dir: str, run_ts: datetime
) -> DataFrame:
    """Overwrite the curated materials as Parquet and CSV, and return the stored table."""
    standardized = standardize_materials(tables["material_master"], run_ts)
    curated = curation.curate_materials(
        standardized, tables["plant_material_view"], tables["inventory_balance"]
    )
    return write_parquet_and_csv(curated, f"{output_dir}/{layout.CURATED_MATERIALS}")


def _publish_materials(
    tables: Extracts, output_dir: str, as_of: date, run_ts: datetime
) -> dict[str, DataFrame]:
    curated = publish_curated_materials(tables, output_dir, run_ts)
    stock = tables["inventory_balance"]
    exceptions, mart, _ = run_concurrently(
        tables.spark,
        lambda: write_csv(
            curation.curation_exceptions(curated),
            f"{output_dir}/{layout.CURATION_EXCEPTIONS}",
        ),
        lambda: write_csv(
            inventory.build_aging_mart(stock, curated, as_of),
            f"{output_dir}/{layout.AGING_MART}",
        ),
        *build_report_writers(
            output_dir,
            inventory_aging_summary=inventory.summarize_aging(
                inventory.with_age(stock, as_of)
            ),
        ),
    )
    return {
        "curated_materials": curated,
        "curation_exceptions": exceptions,
        "inventory_aging_mart": mart,
    }


def _publish_suppliers(
    tables: Extracts, output_dir: str, run_ts: datetime
) -> dict[str, DataFrame]:
    ranked = materialize(
        duplicates.rank_duplicates(
            standardize_suppliers(tables["supplier_master"], run_ts)
        )
    )
    golden, candidates = run_concurrently(
        tables.spark,
        lambda: write_parquet_and_csv(
            ranked.filter("dedup_rank = 1"), f"{output_dir}/{layout.GOLDEN_SUPPLIERS}"
        ),
        lambda: write_csv(
            duplicates.get_duplicate_candidates(ranked),
            f"{output_dir}/{layout.SUPPLIER_DUPLICATES}",
        ),
    )
    return {"golden_suppliers": golden, "supplier_duplicate_candidates": candidates}
