"""Purchasing spend, pricing and sourcing reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import AS_OF
from partledger.operators import purchasing
from partledger.operators.suppliers.sourcing import compute_sourcing_concentration
from partledger.plans import inputs
from partledger.plans.publishing import resolve_output_dir
from partledger.sources.readers import Extracts
from partledger.sources.writers import write_parquet

SOURCING_SKETCHES = "analytics/sourcing_sketches"


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with standard cost per material and quarter, to find stale costs and overspending."""
    tables = Extracts(spark, data_dir)
    return purchasing.compute_price_variance(
        inputs.placed_lines(tables), tables["material_master"]
    )


def purchase_price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Find order lines priced far from the material's median, e.g. because of a misplaced decimal point."""
    return purchasing.find_price_outliers(
        inputs.placed_lines(Extracts(spark, data_dir)), factor, min_lines
    )


def overdue_order_backlog(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize open and overdue order lines per supplier and plant."""
    return purchasing.compute_order_backlog(
        inputs.open_lines(Extracts(spark, data_dir)), as_of
    )


def material_sourcing_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration per material and find sole sources not flagged in the supplier master."""
    tables = Extracts(spark, data_dir)
    return compute_sourcing_concentration(
        inputs.placed_lines(tables), tables["supplier_master"]
    )


def approx_most_ordered_materials(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find each plant's most frequently ordered materials, where master data errors have the greatest impact."""
    return purchasing.find_most_ordered_materials(
        inputs.placed_lines(Extracts(spark, data_dir)), min_share
    )


def approx_sourcing_breadth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of ordered materials and their suppliers per plant and month, per plant and overall.

    The monthly sketches are written to Parquet, so other rollups can be computed without rescanning the orders.
    """
    sketches = purchasing.build_monthly_sourcing_sketches(
        inputs.placed_lines(Extracts(spark, data_dir))
    )
    stored_sketches = write_parquet(
        sketches, f"{resolve_output_dir(spark, output_dir)}/{SOURCING_SKETCHES}"
    )
    return purchasing.estimate_sourcing_breadth(stored_sketches)
