"""Single-source risk and supplier concentration per material."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.codes import parse_flag
from partledger.functions.numbers import sum_or_zero
from partledger.operators.purchasing import line_value, get_priced_lines


def is_risky_source() -> Column:
    """Return whether a supplier is active, single-source and high-risk."""
    return (
        (F.col("active") == "Y")
        & (F.col("single_source_flag") == "Y")
        & (F.col("risk_category") == "HIGH")
    )


def find_risky_supplies(order_lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the distinct (supplier, material) pairs for orders placed with risky suppliers."""
    risky_lines = order_lines.join(
        suppliers.filter(is_risky_source()), "supplier_id", "left_semi"
    )
    return risky_lines.select("supplier_id", "material_id").dropna().distinct()


def compute_sourcing_concentration(
    order_lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute the top supplier's share of spend and the Herfindahl index (sum of squared shares) per material."""
    spend = (
        get_priced_lines(order_lines)
        .groupBy("material_id", "supplier_id")
        .agg(F.sum(line_value()).alias("spend"))
    )
    spend_sort_key = F.struct(
        (-F.col("spend")).alias("rank"),
        "supplier_id",
        "spend",
        "risk_category",
        "single_source_flag",
    )
    material_stats = (
        spend.join(suppliers, "supplier_id")
        .groupBy("material_id")
        .agg(
            F.count("*").alias("supplier_count"),
            sum_or_zero("spend").alias("spend_usd"),
            F.sum(F.pow("spend", 2)).alias("squares"),
            F.min(spend_sort_key).alias("top"),
        )
    )
    total_spend = F.col("spend_usd").cast("double")
    return material_stats.select(
        "material_id",
        "supplier_count",
        "spend_usd",
        F.col("top.supplier_id").alias("top_supplier_id"),
        (F.col("top.spend") / total_spend).alias("top_share"),
        (F.col("squares") / F.pow(total_spend, 2)).alias("concentration"),
        F.col("top.risk_category").alias("top_risk_category"),
        ((F.col("supplier_count") == 1) & ~parse_flag("top.single_source_flag")).alias(
            "unflagged_sole_source"
        ),
    )
