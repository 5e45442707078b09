"""Standalone material curation stages, ERP/PLM reconciliation and near-duplicate detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.defaults import RUN_TS
from partledger.functions.text import word_set
from partledger.operators import standardize
from partledger.operators.materials import curation, engineering
from partledger.operators.similarity.sets import find_similar_pairs
from partledger.parallel import run_concurrently
from partledger.plans import inputs
from partledger.plans.curation.job import publish_curated_materials
from partledger.plans.publishing import resolve_output_dir
from partledger.sources.readers import Extracts
from partledger.sources.writers import write_parquet

CONFORMED_MATERIALS = "curated/conformed_materials"
UNIDENTIFIED_DESIGNS = "quarantine/plm_design"


def standardize_materials(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Standardize material column names and types, and add flags, labels, lineage and a change-detection hash."""
    return standardize.standardize_materials(
        Extracts(spark, data_dir)["material_master"], run_ts
    )


def curated_materials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Publish every material with its plant coverage, completeness score and stock totals."""
    return publish_curated_materials(
        Extracts(spark, data_dir), resolve_output_dir(spark, output_dir), run_ts
    )


def curation_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = curation.COMPLETENESS_THRESHOLD,
) -> DataFrame:
    """Report materials with an invalid UOM, and active materials with a completeness score below the threshold."""
    return curation.curation_exceptions(
        inputs.get_scored_materials(Extracts(spark, data_dir)), threshold
    )


def completeness_by_planner(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = curation.COMPLETENESS_THRESHOLD,
) -> DataFrame:
    """Report completeness and missing-field counts for active materials by planner and material type."""
    conformed = standardize.conform_materials(
        Extracts(spark, data_dir)["material_master"]
    )
    return curation.completeness_by_planner(conformed, threshold)


def conform_erp_and_plm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a conformed table of ERP and PLM materials, and quarantine designs with a missing ID."""
    tables, output_dir = Extracts(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )
    materials = tables["material_master"]
    designs = tables["plm_design"]
    conformed, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            engineering.conform_sources(materials, designs),
            f"{output_dir}/{CONFORMED_MATERIALS}",
        ),
        lambda: write_parquet(
            engineering.find_designs_without_id(designs),
            f"{output_dir}/{UNIDENTIFIED_DESIGNS}",
        ),
    )
    return conformed


def reconcile_erp_with_plm(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level mismatches between the material master and the latest PLM design."""
    tables = Extracts(spark, data_dir)
    return engineering.find_design_mismatches(
        tables["material_master"], tables["plm_design"]
    )


def near_duplicate_materials(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of likely duplicate materials by the Jaccard similarity of their description tokens."""
    materials = Extracts(spark, data_dir)["material_master"]
    tokens = materials.select(
        F.col("material_id").alias("id"),
        F.explode(word_set("description")).alias("token"),
    )
    return find_similar_pairs(tokens, threshold).selectExpr(
        "id_a AS material_a", "id_b AS material_b", "similarity"
    )
