"""Reports on inventory aging, valuation and shortages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.defaults import AS_OF, PRIOR_YEAR_END
from partledger.operators import inventory
from partledger.plans import inputs, layout
from partledger.plans.publishing import resolve_output_dir
from partledger.scratch import materialize
from partledger.sources.readers import Extracts
from partledger.sources.writers import replace_partitions, write_csv, write_parquet

AGING_HISTORY = "analytics/inventory_aging_history"
TURNOVER_MART = "analytics/inventory_turnover_mart"


def inventory_aging_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish every stock row with its idle days, aging bucket, material attributes and excess-risk flags."""
    mart = materialize(_build_aging_mart(Extracts(spark, data_dir), as_of))
    write_csv(mart, f"{resolve_output_dir(spark, output_dir)}/{layout.AGING_MART}")
    return mart


def inventory_aging_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize record counts and stock value by aging bucket, sorted by bucket label."""
    aging_df = inventory.with_age(Extracts(spark, data_dir)["inventory_balance"], as_of)
    return inventory.summarize_aging(aging_df).orderBy("aging_bucket")


def inventory_risk_subtotals(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report the stock value at risk by plant and material type, with subtotals and a grand total."""
    return inventory.compute_risk_subtotals(
        _build_aging_mart(Extracts(spark, data_dir), as_of)
    )


def aging_mart_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the aging history, add the current snapshot, and return the period-over-period trend."""
    tables = Extracts(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    history = tables["inventory_history"]
    current = tables["inventory_balance"]
    write_aging_history(history, output_dir)
    # Date partitions are overwritten in full, so include the history rows that overlap the current snapshot's dates.
    min_date, max_date = current.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    overlapping_history = history.filter(
        F.col("snapshot_date").between(min_date, max_date)
    )
    return inventory.compute_aging_trend(
        write_aging_history(current.unionByName(overlapping_history), output_dir)
    )


def write_aging_history(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Compute aging as of each row's snapshot date, overwrite only those partitions, and return the full history."""
    aging_df = inventory.with_age(snapshots, F.col("snapshot_date"))
    return replace_partitions(
        aging_df, f"{output_dir}/{AGING_HISTORY}", "snapshot_date"
    )


def inventory_bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how stock moves between aging buckets across consecutive snapshots."""
    tables = Extracts(spark, data_dir)
    return inventory.compute_bucket_migration(
        tables["inventory_history"].unionByName(tables["inventory_balance"])
    )


def inventory_turnover_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = PRIOR_YEAR_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish consumption since an earlier snapshot, turns, days of supply and excess stock for purchased materials."""
    tables = Extracts(spark, data_dir)
    delivery_date = F.col("actual_delivery_date")
    mart = inventory.compute_turnover(
        opening=tables["inventory_history"].filter(F.col("snapshot_date") == since),
        receipts=inputs.placed_lines(tables).filter(
            (delivery_date > since) & (delivery_date <= as_of)
        ),
        closing=tables["inventory_balance"],
        period_days=(as_of - since).days,
    )
    purchased_df = mart.join(
        tables["material_master"].filter("procurement_type = 'E'"),
        "material_id",
        "left_semi",
    )
    return write_parquet(
        purchased_df, f"{resolve_output_dir(spark, output_dir)}/{TURNOVER_MART}"
    )


def inventory_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify materials as A, B or C by cumulative share of stock value, to prioritize cycle counts and review."""
    return inventory.classify_abc(Extracts(spark, data_dir)["inventory_balance"])


def inventory_xyz_classes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Classify materials as X, Y or Z by order variability; a fixed reorder point only suits stable demand."""
    return inventory.classify_xyz(
        inputs.placed_lines(Extracts(spark, data_dir)), as_of, months
    )


def reorder_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active materials below their reorder point, with a proposed order quantity rounded up to whole lots."""
    tables = Extracts(spark, data_dir)
    materials = tables["material_master"]
    stock = tables["inventory_balance"]
    return inventory.reorder_shortages(materials, stock, inputs.open_lines(tables))


def _build_aging_mart(tables: Extracts, as_of: date) -> DataFrame:
    return inventory.build_aging_mart(
        tables["inventory_balance"], inputs.get_scored_materials(tables), as_of
    )
