"""Supplier delivery performance reports."""

from pyspark.sql import DataFrame, SparkSession

from partledger.operators import purchasing
from partledger.operators.suppliers import delivery, duplicates
from partledger.plans import inputs
from partledger.sources.readers import Extracts


def supplier_otd_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = delivery.MIN_LINES,
    measure: str = "otd_pct"
) -> DataFrame:
    """Rank suppliers by on-time delivery (OTD), worst first.

    With ``measure="otd_pct_all_lines"``, undelivered lines count as late instead of being excluded.
    """
    return delivery.rank_worst_first(
        _compute_supplier_otd(Extracts(spark, data_dir), min_lines), measure
    )


def supplier_otd_worst_ten(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = delivery.MIN_LINES,
    measure: str = "otd_pct"
) -> DataFrame:
    """List the ten suppliers with the worst on-time delivery."""
    return delivery.get_worst_suppliers(
        _compute_supplier_otd(Extracts(spark, data_dir), min_lines), measure=measure
    )


def supplier_otd_monthly_trend(
    spark: SparkSession, data_dir: str, *, rolling_months: int = 3
) -> DataFrame:
    """Compute each supplier's monthly on-time delivery rate, with the previous and rolling-window rates."""
    return delivery.compute_monthly_otd_trend(
        inputs.placed_lines(Extracts(spark, data_dir)), rolling_months
    )


def golden_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, spend and on-time delivery per golden supplier, across all its duplicate records."""
    tables = Extracts(spark, data_dir)
    golden_ids = duplicates.with_golden_id(
        duplicates.with_match_key(tables["supplier_master"])
    )
    return delivery.compute_firm_performance(*inputs.get_orders(tables), golden_ids)


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of delivery delay per plant and supplier risk category."""
    tables = Extracts(spark, data_dir)
    return delivery.compute_delay_quantiles(
        *inputs.get_orders(tables), tables["supplier_master"]
    )


def lead_time_accuracy(
    spark: SparkSession, data_dir: str, *, min_deliveries: int = 3
) -> DataFrame:
    """Compare planned and actual lead times per material and plant."""
    tables = Extracts(spark, data_dir)
    return purchasing.lead_time_accuracy(
        inputs.placed_lines(tables),
        tables["material_master"],
        tables["plant_material_view"],
        min_deliveries,
    )


def _compute_supplier_otd(tables: Extracts, min_lines: int) -> DataFrame:
    return delivery.compute_supplier_otd(
        *inputs.get_orders(tables), tables["supplier_master"], min_lines
    )
