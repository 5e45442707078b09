"""The thirteen standard data quality rules. Data steward reports depend on their ids, names and messages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.codes import is_allowed
from partledger.functions.dates import days_since
from partledger.functions.numbers import parse_number
from partledger.functions.text import is_blank, null_to_empty
from partledger.operators.materials.lifecycle import is_active, is_unavailable
from partledger.operators.quality.rules import RowRule, Tables
from partledger.operators.suppliers.sourcing import is_risky_source
from partledger.vocabulary import VALID_UNITS

DORMANT_DAYS = 365
DORMANT_VALUE_USD = 10_000


def materials(tables: Tables, _: date) -> DataFrame:
    """Return all materials, with ``material_id`` as the ``entity_id``."""
    return tables["material_master"].withColumn("entity_id", F.col("material_id"))


def materials_without_plant(tables: Tables, as_of: date) -> DataFrame:
    """Return materials that have no plant view. A blocked view still counts as a plant view."""
    plant_material_ids = tables["plant_material_view"].select("material_id").distinct()
    return materials(tables, as_of).join(plant_material_ids, "material_id", "left_anti")


def doubtful_bom_items(tables: Tables, _: date) -> DataFrame:
    """Return BOM items whose component is unknown or unavailable, left-joined to their BOM header."""
    statuses = tables["material_master"].select("material_id", "lifecycle_status")
    headers = tables["bom_header"].select(
        "bom_number", "parent_material", "bom_status", "plant"
    )
    return (
        tables["bom_item"]
        .select("bom_number", F.col("component_material").alias("entity_id"))
        .join(statuses, F.col("entity_id") == F.col("material_id"), "left")
        .filter(F.isnull("material_id") | is_unavailable())
        .join(headers, "bom_number", "left")
    )


def active_suppliers(tables: Tables, _: date) -> DataFrame:
    """Return active supplier records, with ``supplier_id`` as the ``entity_id``."""
    return (
        tables["supplier_master"]
        .filter(F.col("active") == "Y")
        .withColumn("entity_id", F.col("supplier_id"))
    )


def stock(tables: Tables, as_of: date) -> DataFrame:
    """Return inventory balances with days since last movement, value in whole dollars and an ``in_master`` flag."""
    master_ids = tables["material_master"].select(
        "material_id", F.lit(True).alias("in_master")
    )
    return (
        tables["inventory_balance"]
        .join(master_ids, "material_id", "left")
        .withColumns(
            {
                "entity_id": F.col("material_id"),
                "idle_days": days_since("last_movement_date", as_of),
                "whole_dollars": F.round("total_value_usd").cast("decimal(20,1)"),
            }
        )
    )


def _is_lead_time_missing() -> Column:
    """Check for a null or empty lead time. Text such as ``TBD`` is not missing, as it shows the field was reviewed."""
    return null_to_empty("lead_time_days") == ""


STANDARD_RULES = (
    RowRule(
        rule_id="MAT-001",
        name="Missing material description",
        severity="HIGH",
        domain="Material",
        business_impact="Buyers cannot identify the material; procurement errors likely.",
        subject=materials,
        violated=lambda: is_blank("description"),
        detail="Description is blank or null",
    ),
    RowRule(
        rule_id="MAT-002",
        name="Invalid unit of measure",
        severity="CRITICAL",
        domain="Material",
        business_impact="Incorrect UOM breaks purchase orders, goods receipts, and inventory valuations.",
        subject=materials,
        violated=lambda: ~is_allowed("uom", VALID_UNITS),
        detail="UOM value: {uom}",
    ),
    RowRule(
        rule_id="MAT-003",
        name="Active material missing MRP controller",
        severity="HIGH",
        domain="Material",
        business_impact="MRP runs with no planner assigned; shortage goes unnoticed.",
        subject=materials,
        violated=lambda: is_active() & is_blank("mrp_controller"),
        detail="Lifecycle: {lifecycle_status}, MRP controller: NULL",
    ),
    RowRule(
        rule_id="MAT-004",
        name="Active material missing lead time",
        severity="HIGH",
        domain="Material",
        business_impact="MRP cannot schedule procurement; stockouts likely.",
        subject=materials,
        violated=lambda: is_active() & _is_lead_time_missing(),
        detail="Procurement type: {procurement_type}",
    ),
    RowRule(
        rule_id="MAT-005",
        name="Active material with no plant view",
        severity="CRITICAL",
        domain="Material",
        business_impact="Material cannot be used in any plant; invisible to MRP and procurement.",
        subject=materials_without_plant,
        violated=is_active,
        detail="Material type: {material_type}",
    ),
    RowRule(
        rule_id="MAT-006",
        name="Reorder point set without lead time",
        severity="MEDIUM",
        domain="Material",
        business_impact="Reorder trigger fires but replenishment time is unknown; wrong order timing.",
        subject=materials,
        violated=lambda: _is_lead_time_missing() & (parse_number("reorder_point") > 0),
        detail="Reorder point: {reorder_point}",
    ),
    RowRule(
        rule_id="BOM-001",
        name="Active BOM using obsolete/blocked component",
        severity="CRITICAL",
        domain="BOM",
        business_impact="Production orders will reference unavailable parts; line stoppages likely.",
        subject=doubtful_bom_items,
        violated=lambda: (F.col("bom_status") == "ACTIVE") & is_unavailable(),
        detail="BOM: {bom_number}, Parent: {parent_material}, Component status: {lifecycle_status}",
    ),
    RowRule(
        rule_id="BOM-002",
        name="BOM component references non-existent material",
        severity="CRITICAL",
        domain="BOM",
        business_impact="Referential integrity failure; MRP explosion produces phantom demand.",
        subject=doubtful_bom_items,
        violated=lambda: F.isnull("material_id"),
        detail="BOM: {bom_number}",
    ),
    RowRule(
        rule_id="SUP-001",
        name="Active supplier missing payment terms",
        severity="HIGH",
        domain="Supplier",
        business_impact="AP cannot process invoices; payment delays, supplier relationship risk.",
        subject=active_suppliers,
        violated=lambda: is_blank("payment_terms"),
        detail="{supplier_name}",
    ),
    RowRule(
        rule_id="SUP-002",
        name="Supplier missing tax ID",
        severity="HIGH",
        domain="Supplier",
        business_impact="Tax reporting non-compliance; potential regulatory fines.",
        subject=active_suppliers,
        violated=lambda: is_blank("tax_id"),
        detail="{supplier_name}",
    ),
    RowRule(
        rule_id="SUP-003",
        name="Single-source supplier with high risk category",
        exception_name="Single-source high-risk supplier",
        severity="HIGH",
        domain="Supplier",
        business_impact="Single point of failure in supply chain; any disruption halts production.",
        subject=active_suppliers,
        violated=is_risky_source,
        detail="{supplier_name} | Risk: {risk_category} | Country: {country}",
    ),
    RowRule(
        rule_id="INV-001",
        name="High-value inventory with no movement > 365 days",
        exception_name="High-value inventory no movement 365+ days",
        severity="HIGH",
        domain="Inventory",
        business_impact="Excess/obsolete inventory; cash tied up; potential write-off.",
        subject=stock,
        violated=lambda: (F.col("idle_days") > DORMANT_DAYS)
        & (F.col("total_value_usd") > DORMANT_VALUE_USD),
        detail="Plant: {plant}, Value: ${whole_dollars}, Last movement: {last_movement_date}",
    ),
    RowRule(
        rule_id="INV-002",
        name="Inventory record for non-existent material",
        exception_name="Inventory exists for non-existent material",
        severity="CRITICAL",
        domain="Inventory",
        business_impact="Ghost inventory; inflated balance sheet; audit risk.",
        subject=stock,
        violated=lambda: F.isnull("in_master"),
        detail="Plant: {plant}, Qty: {qty_on_hand}",
    ),
)

# These rules depend only on a single material master row, so they also apply to its change feed.
MATERIAL_ROW_RULES = tuple(rule for rule in STANDARD_RULES if rule.subject is materials)


def get_standard_rules(*rule_ids: str) -> list[RowRule]:
    """Return the standard rules with the given ids."""
    rules_by_id = {rule.rule_id: rule for rule in STANDARD_RULES}
    return [rules_by_id[rule_id] for rule_id in rule_ids]
