"""Data quality rules for order line errors that distort the delivery and spend reports.

These rules are not part of the standard scorecard; pass them as extra rules to include them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators.materials.lifecycle import is_unavailable
from partledger.operators.purchasing import get_open_lines, get_placed_lines
from partledger.operators.quality.rules import RowRule, Tables


def order_lines(tables: Tables, _: date) -> DataFrame:
    """Return all lines of non-cancelled orders."""
    lines = get_placed_lines(
        tables["purchase_order_header"], tables["purchase_order_line"]
    )
    return lines.withColumn("entity_id", F.col("po_number"))


def awaited_problem_materials(tables: Tables, _: date) -> DataFrame:
    """Return open order lines for unavailable materials."""
    unavailable = (
        tables["material_master"]
        .filter(is_unavailable())
        .select("material_id", "lifecycle_status")
    )
    lines = get_open_lines(
        tables["purchase_order_header"], tables["purchase_order_line"]
    )
    return lines.join(unavailable, "material_id").withColumn(
        "entity_id", F.col("po_number")
    )


PURCHASING_RULES = (
    RowRule(
        rule_id="PUR-001",
        name="Open order for unavailable material",
        severity="CRITICAL",
        domain="Purchasing",
        business_impact="Goods will arrive that cannot be used.",
        subject=awaited_problem_materials,
        violated=is_unavailable,
        detail="Line: {line_number}, Material: {material_id}, Status: {lifecycle_status}",
    ),
    RowRule(
        rule_id="PUR-002",
        name="Order line without positive quantity and price",
        severity="HIGH",
        domain="Purchasing",
        business_impact="Spend and commitments are understated.",
        subject=order_lines,
        violated=lambda: (F.zeroifnull("quantity_ordered") <= 0)
        | (F.zeroifnull("unit_price_usd") <= 0),
        detail="Line: {line_number}, Qty: {quantity_ordered}, Price: {unit_price_usd}",
    ),
    RowRule(
        rule_id="PUR-003",
        name="Delivery dated before its order",
        severity="MEDIUM",
        domain="Purchasing",
        business_impact="The supplier looks more punctual than it is.",
        subject=order_lines,
        violated=lambda: F.col("actual_delivery_date") < F.col("po_date"),
        detail="Line: {line_number}, Ordered: {po_date}, Delivered: {actual_delivery_date}",
    ),
    RowRule(
        rule_id="PUR-004",
        name="Order line without promised date",
        severity="MEDIUM",
        domain="Purchasing",
        business_impact="The line is never chased and counts against the supplier.",
        subject=order_lines,
        violated=lambda: F.isnull("promised_delivery_date"),
        detail="Line: {line_number}",
    ),
)
