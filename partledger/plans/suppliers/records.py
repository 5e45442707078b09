"""Supplier standardization, deduplication and entity resolution reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import RUN_TS
from partledger.operators import standardize
from partledger.operators.suppliers import duplicates, resolution
from partledger.plans import layout
from partledger.plans.publishing import resolve_output_dir, write_parquet_and_csv
from partledger.scratch import materialize
from partledger.sources.readers import Extracts
from partledger.sources.writers import write_csv


def standardize_suppliers(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Standardize raw supplier column names and add boolean flags and lineage columns."""
    return standardize.standardize_suppliers(
        Extracts(spark, data_dir)["supplier_master"], run_ts
    )


def supplier_duplicate_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the supplier records that duplicate an older record's normalized name and country."""
    ranked_df = duplicates.rank_duplicates(standardize_suppliers(spark, data_dir))
    candidates_df = materialize(duplicates.get_duplicate_candidates(ranked_df))
    write_csv(
        candidates_df,
        f"{resolve_output_dir(spark, output_dir)}/{layout.SUPPLIER_DUPLICATES}",
    )
    return candidates_df


def golden_suppliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Publish the oldest record per normalized name and country as the golden record, without merging fields."""
    golden_df = duplicates.get_golden_records(
        standardize_suppliers(spark, data_dir, run_ts=run_ts)
    )
    return write_parquet_and_csv(
        golden_df, f"{resolve_output_dir(spark, output_dir)}/{layout.GOLDEN_SUPPLIERS}"
    )


def supplier_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate suppliers field by field, filling the golden record's missing values from its duplicates."""
    return duplicates.merge_duplicate_groups(
        Extracts(spark, data_dir)["supplier_master"]
    )


def supplier_fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of golden suppliers whose names have an edit distance of one or two."""
    return resolution.find_typo_matches(Extracts(spark, data_dir)["supplier_master"])


def supplier_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster supplier records into entities by transitive matches on name and tax ID."""
    return resolution.cluster_firms(Extracts(spark, data_dir)["supplier_master"])
