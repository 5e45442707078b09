"""DuckDB reference queries used to test the data quality reports."""

from partledger.plans.sql import (
    AS_OF,
    OPEN_LINES,
    PLACED_LINES,
    STOCK_BY_MATERIAL,
    UNAVAILABLE_STATUSES,
    VALID_UNITS,
    is_blank,
    parse_number,
    sum_or_zero,
)

# Standard rule metadata: ID, severity, domain, name used in the exception table, and business impact.
RULES = """(FROM (VALUES
    ('MAT-001', 'HIGH', 'Material', 'Missing material description',
     'Buyers cannot identify the material; procurement errors likely.'),
    ('MAT-002', 'CRITICAL', 'Material', 'Invalid unit of measure',
     'Incorrect UOM breaks purchase orders, goods receipts, and inventory valuations.'),
    ('MAT-003', 'HIGH', 'Material', 'Active material missing MRP controller',
     'MRP runs with no planner assigned; shortage goes unnoticed.'),
    ('MAT-004', 'HIGH', 'Material', 'Active material missing lead time',
     'MRP cannot schedule procurement; stockouts likely.'),
    ('MAT-005', 'CRITICAL', 'Material', 'Active material with no plant view',
     'Material cannot be used in any plant; invisible to MRP and procurement.'),
    ('MAT-006', 'MEDIUM', 'Material', 'Reorder point set without lead time',
     'Reorder trigger fires but replenishment time is unknown; wrong order timing.'),
    ('BOM-001', 'CRITICAL', 'BOM', 'Active BOM using obsolete/blocked component',
     'Production orders will reference unavailable parts; line stoppages likely.'),
    ('BOM-002', 'CRITICAL', 'BOM', 'BOM component references non-existent material',
     'Referential integrity failure; MRP explosion produces phantom demand.'),
    ('SUP-001', 'HIGH', 'Supplier', 'Active supplier missing payment terms',
     'AP cannot process invoices; payment delays, supplier relationship risk.'),
    ('SUP-002', 'HIGH', 'Supplier', 'Supplier missing tax ID',
     'Tax reporting non-compliance; potential regulatory fines.'),
    ('SUP-003', 'HIGH', 'Supplier', 'Single-source high-risk supplier',
     'Single point of failure in supply chain; any disruption halts production.'),
    ('INV-001', 'HIGH', 'Inventory', 'High-value inventory no movement 365+ days',
     'Excess/obsolete inventory; cash tied up; potential write-off.'),
    ('INV-002', 'CRITICAL', 'Inventory', 'Inventory exists for non-existent material',
     'Ghost inventory; inflated balance sheet; audit risk.')
) rules(rule_id, severity, domain, rule_name, business_impact))"""


def material_row_findings(source: str) -> str:
    """Build a subquery with one row per material record and violated row rule, adding ``rule_id`` and ``detail``."""
    is_active = "lifecycle_status = 'ACTIVE'"
    no_lead_time = "coalesce(lead_time_days, '') = ''"
    return f"""(
    SELECT m.*, rule_id, detail FROM {source} m, LATERAL (VALUES
        ('MAT-001', {is_blank("description")}, 'Description is blank or null'),
        ('MAT-002', coalesce(uom, '') NOT IN {VALID_UNITS}, concat('UOM value: ', uom)),
        ('MAT-003', {is_active} AND {is_blank("mrp_controller")}, 'Lifecycle: ACTIVE, MRP controller: NULL'),
        ('MAT-004', {is_active} AND {no_lead_time}, concat('Procurement type: ', procurement_type)),
        ('MAT-006', {parse_number("reorder_point")} > 0 AND {no_lead_time}, concat('Reorder point: ', reorder_point))
    ) checks(rule_id, violated, detail) WHERE violated)"""


_VIOLATIONS = f"""
WITH findings(rule_id, entity_id, plant, detail) AS (
    SELECT rule_id, material_id, NULL::VARCHAR, detail FROM {material_row_findings("material_master")}
    UNION ALL
    SELECT 'MAT-005', material_id, NULL, concat('Material type: ', material_type)
    FROM material_master ANTI JOIN plant_material_view USING (material_id) WHERE lifecycle_status = 'ACTIVE'
    UNION ALL
    SELECT 'BOM-001', component_material, plant,
           concat('BOM: ', bom_number, ', Parent: ', parent_material, ', Component status: ', lifecycle_status)
    FROM bom_item JOIN bom_header USING (bom_number) JOIN material_master ON material_id = component_material
    WHERE bom_status = 'ACTIVE' AND lifecycle_status IN {UNAVAILABLE_STATUSES}
    UNION ALL
    SELECT 'BOM-002', component_material, plant, concat('BOM: ', bom_number)
    FROM bom_item LEFT JOIN bom_header USING (bom_number) ANTI JOIN material_master ON material_id = component_material
    UNION ALL
    SELECT rule_id, supplier_id, NULL, concat(supplier_name, remark) FROM supplier_master, LATERAL (VALUES
        ('SUP-001', {is_blank("payment_terms")}, ''),
        ('SUP-002', {is_blank("tax_id")}, ''),
        ('SUP-003', single_source_flag = 'Y' AND risk_category = 'HIGH', concat(' | Risk: HIGH | Country: ', country))
    ) checks(rule_id, violated, remark) WHERE violated AND active = 'Y'
    UNION ALL
    SELECT 'INV-001', material_id, plant,
           concat('Plant: ', plant, ', Value: $', round(total_value_usd), '.0, Last movement: ', last_movement_date)
    FROM inventory_balance WHERE last_movement_date < {AS_OF} - 365 AND total_value_usd > 10000
    UNION ALL
    SELECT 'INV-002', material_id, plant, concat('Plant: ', plant, ', Qty: ', qty_on_hand)
    FROM inventory_balance ANTI JOIN material_master USING (material_id)
), violations AS (FROM findings JOIN {RULES} USING (rule_id))"""

_SEVERITY_COUNTS = """count(detail) FILTER (severity = 'CRITICAL') AS critical,
    count(detail) FILTER (severity = 'HIGH') AS high, count(detail) FILTER (severity = 'MEDIUM') AS medium"""

EXCEPTIONS = f"""{_VIOLATIONS}
SELECT rule_id, rule_name, severity, domain, entity_id, detail, business_impact FROM violations"""

MATERIAL_BASIC_EXCEPTIONS = f"{EXCEPTIONS} WHERE rule_id IN ('MAT-001', 'MAT-002')"
MATERIAL_PLANNING_EXCEPTIONS = (
    f"{EXCEPTIONS} WHERE rule_id IN ('MAT-003', 'MAT-004', 'MAT-006')"
)
MATERIAL_PLANT_EXCEPTIONS = f"{EXCEPTIONS} WHERE rule_id = 'MAT-005'"
BOM_EXCEPTIONS = f"{EXCEPTIONS} WHERE domain = 'BOM'"
SUPPLIER_EXCEPTIONS = f"{EXCEPTIONS} WHERE domain = 'Supplier'"
INVENTORY_EXCEPTIONS = f"{EXCEPTIONS} WHERE domain = 'Inventory'"

STEWARD_EXCEPTIONS = """
SELECT 'USR-001' AS rule_id, 'BOM unit differs from master' AS rule_name, 'MEDIUM' AS severity, 'BOM' AS domain,
       component_material AS entity_id, 'BOM: ' || bom_number AS detail, 'Quantities are misread.' AS business_impact
FROM bom_item i WHERE EXISTS (FROM material_master m WHERE material_id = component_material AND m.uom != i.uom)
UNION ALL
SELECT 'USR-002', 'Open order with inactive supplier', 'HIGH', 'Supplier', supplier_id, concat('PO: ', po_number),
       'Delivery is in doubt.'
FROM purchase_order_header
WHERE status = 'OPEN' AND supplier_id IN (SELECT supplier_id FROM supplier_master WHERE coalesce(active, '') != 'Y')"""

PURCHASING_EXCEPTIONS = f"""
SELECT 'PUR-001' AS rule_id, 'Open order for unavailable material' AS rule_name, 'CRITICAL' AS severity,
       'Purchasing' AS domain, po_number::VARCHAR AS entity_id,
       concat('Line: ', line_number, ', Material: ', material_id, ', Status: ', lifecycle_status) AS detail,
       'Goods will arrive that cannot be used.' AS business_impact
FROM {OPEN_LINES} JOIN material_master USING (material_id) WHERE open_qty > 0 AND lifecycle_status IN {UNAVAILABLE_STATUSES}
UNION ALL
SELECT 'PUR-002', 'Order line without positive quantity and price', 'HIGH', 'Purchasing', po_number::VARCHAR,
       concat('Line: ', line_number, ', Qty: ', quantity_ordered, ', Price: ', unit_price_usd),
       'Spend and commitments are understated.'
FROM {PLACED_LINES} WHERE (quantity_ordered > 0 AND unit_price_usd > 0) IS NOT TRUE
UNION ALL
SELECT 'PUR-003', 'Delivery dated before its order', 'MEDIUM', 'Purchasing', po_number::VARCHAR,
       concat('Line: ', line_number, ', Ordered: ', po_date, ', Delivered: ', actual_delivery_date),
       'The supplier looks more punctual than it is.'
FROM {PLACED_LINES} WHERE actual_delivery_date < po_date
UNION ALL
SELECT 'PUR-004', 'Order line without promised date', 'MEDIUM', 'Purchasing', po_number::VARCHAR,
       concat('Line: ', line_number), 'The line is never chased and counts against the supplier.'
FROM {PLACED_LINES} WHERE promised_delivery_date IS NULL"""

VIOLATION_TREND = f"""
WITH month_ends AS (
    SELECT *, date_trunc('month', changed_at)::DATE AS month FROM material_change
    QUALIFY row_number() OVER (PARTITION BY material_id, month ORDER BY changed_at DESC, change_id DESC) = 1
), periods AS (
    SELECT *, lead(month) OVER (PARTITION BY material_id ORDER BY month) AS next_month FROM month_ends
), steps AS (
    SELECT material_id, rule_id, unnest([month, next_month]) AS month, unnest([1, -1]) AS step
    FROM {material_row_findings("periods")} WHERE change_type != 'D'
), movements AS (
    SELECT month, rule_id, count(*) FILTER (net > 0) AS opened, count(*) FILTER (net < 0) AS resolved
    FROM (SELECT material_id, rule_id, month, sum(step) AS net FROM steps GROUP BY ALL)
    WHERE net != 0 AND month IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(month), (SELECT max(month) FROM month_ends), INTERVAL 1 MONTH))::DATE AS month,
           rule_id
    FROM movements GROUP BY rule_id
)
SELECT month, rule_id, coalesce(m.opened, 0) AS opened, coalesce(m.resolved, 0) AS resolved,
       (sum(m.opened - m.resolved) OVER (PARTITION BY rule_id ORDER BY month))::BIGINT AS still_open
FROM calendar LEFT JOIN movements m USING (month, rule_id)"""

RULE_COUNTS = f"""{_VIOLATIONS}
SELECT rule_id,
       CASE rule_id WHEN 'SUP-003' THEN 'Single-source supplier with high risk category'
                    WHEN 'INV-001' THEN 'High-value inventory with no movement > 365 days'
                    WHEN 'INV-002' THEN 'Inventory record for non-existent material' ELSE rule_name END AS rule_name,
       severity, domain, business_impact, count(detail) AS violations
FROM {RULES} LEFT JOIN findings USING (rule_id) GROUP BY ALL"""

DOMAIN_SCORECARD = f"""{_VIOLATIONS}
SELECT domain, {_SEVERITY_COUNTS}, count(detail) AS total FROM {RULES} LEFT JOIN findings USING (rule_id) GROUP BY 1"""

SCORECARD_WITH_TOTAL = f"{DOMAIN_SCORECARD} UNION ALL SELECT 'TOTAL', {_SEVERITY_COUNTS}, count(*) FROM violations"

PLANT_SCORECARD = f"""{_VIOLATIONS}
SELECT if(domain = 'Material', p.plant, v.plant) AS plant, domain, {_SEVERITY_COUNTS}, count(*) AS total
FROM violations v
LEFT JOIN (SELECT DISTINCT material_id, plant FROM plant_material_view) p
  ON material_id = if(domain = 'Material', entity_id, NULL)
GROUP BY 1, 2"""

STEWARD_WORKLIST = f"""{_VIOLATIONS},
scored AS (
    SELECT coalesce(nullif(trim(mrp_controller, ' '), ''), 'UNASSIGNED') AS planner, material_id, {_SEVERITY_COUNTS},
           string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) AS rule_ids, coalesce(worth, 0) AS stock_value
    FROM violations JOIN material_master ON material_id = entity_id LEFT JOIN {STOCK_BY_MATERIAL} USING (material_id)
    WHERE domain != 'Supplier' GROUP BY ALL
)
SELECT planner, (row_number() OVER worst_first)::INT AS position, * EXCLUDE (planner) FROM scored
WINDOW worst_first AS (
    PARTITION BY planner ORDER BY critical DESC, high DESC, medium DESC, stock_value DESC, material_id)
QUALIFY row_number() OVER worst_first <= 20"""

REFERENTIAL_INTEGRITY = "\nUNION ALL".join(
    f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows,
       count(*) - count(c.{column}) AS null_rows, count(c.{column}) FILTER (p.{key} IS NULL) AS orphan_rows,
       count(DISTINCT c.{column}) FILTER (p.{key} IS NULL) AS orphan_keys
FROM {child} c LEFT JOIN {parent} p ON p.{key} = c.{column}"""
    for child, column, parent, key in (
        ("plant_material_view", "material_id", "material_master", "material_id"),
        ("bom_header", "parent_material", "material_master", "material_id"),
        ("bom_item", "component_material", "material_master", "material_id"),
        ("purchase_order_line", "material_id", "material_master", "material_id"),
        ("inventory_balance", "material_id", "material_master", "material_id"),
        ("bom_item", "bom_number", "bom_header", "bom_number"),
        ("purchase_order_header", "supplier_id", "supplier_master", "supplier_id"),
        ("purchase_order_line", "po_number", "purchase_order_header", "po_number"),
    )
)

DUPLICATE_KEYS = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, {key_1}::VARCHAR AS key_1, {key_2}::VARCHAR AS key_2, {key_3}::VARCHAR AS key_3,
       count(*) AS row_count, count(DISTINCT whole) AS distinct_rows, count(DISTINCT whole) > 1 AS is_conflict
FROM {table} whole GROUP BY 2, 3, 4 HAVING count(*) > 1"""
    for table, key_1, key_2, key_3 in (
        ("plant_material_view", "material_id", "plant", "NULL"),
        ("bom_item", "bom_number", "item_number", "NULL"),
        ("purchase_order_line", "po_number", "line_number", "NULL"),
        ("inventory_balance", "material_id", "plant", "storage_location"),
    )
)

STOCK_RECONCILIATION = f"""
SELECT plant, count(*) AS stock_rows, count(*) - count(qty_gap + value_gap) AS unchecked_rows,
       count(*) FILTER (abs(qty_gap) > 0.01) AS qty_mismatches,
       count(*) FILTER (abs(value_gap) > 0.01) AS value_mismatches,
       {sum_or_zero("if(abs(value_gap) > 0.01, abs(value_gap), 0)")} AS misstated_value
FROM (
    SELECT plant, qty_on_hand - (qty_available + qty_blocked + qty_qc_hold) AS qty_gap,
           total_value_usd - round(qty_on_hand::DECIMAL(24,2) * unit_value_usd, 2) AS value_gap
    FROM inventory_balance)
GROUP BY 1"""


def _with_reference_outcome(table: str, *foreign_keys: tuple[str, str, str]) -> str:
    """Build a subquery that adds an ``outcome`` column based on the table's foreign keys.

    Each foreign key is a (column, parent table, parent key) tuple. Parent tables must already have an ``outcome``.
    """
    all_parents_exist = " AND ".join(
        f"t.{column} IN (SELECT {key} FROM {parent})"
        for column, parent, key in foreign_keys
    )
    any_parent_quarantined = " OR ".join(
        f"t.{column} IN (SELECT {key} FROM {parent} WHERE outcome != 'RELEASED')"
        for column, parent, key in foreign_keys
    )
    outcome = f"CASE WHEN ({all_parents_exist}) IS NOT TRUE THEN 'DANGLING' WHEN {any_parent_quarantined} THEN 'DEPENDENT' ELSE 'RELEASED' END"
    return f"(SELECT *, {outcome} AS outcome FROM {table} t)"


_MATERIAL_REFERENCE = ("material_id", "materials", "material_id")
_BOM_COMPLETENESS_OUTCOME = """if(outcome = 'RELEASED' AND bom_number IN (
        SELECT bom_number FROM items WHERE outcome != 'RELEASED'), 'INCOMPLETE_BOM', outcome)"""

RELEASE_OUTCOMES = f"""
WITH materials AS (SELECT *, if(uom IN {VALID_UNITS}, 'RELEASED', 'INVALID_UNIT') AS outcome FROM material_master),
suppliers AS (SELECT *, 'RELEASED' AS outcome FROM supplier_master),
headers AS {_with_reference_outcome("bom_header", ("parent_material", "materials", "material_id"))},
items AS {_with_reference_outcome(
    "bom_item", ("component_material", "materials", "material_id"), ("bom_number", "headers", "bom_number"))},
orders AS {_with_reference_outcome("purchase_order_header", ("supplier_id", "suppliers", "supplier_id"))},
lines AS {_with_reference_outcome("purchase_order_line", _MATERIAL_REFERENCE, ("po_number", "orders", "po_number"))}
SELECT table_name, outcome, count(*) AS row_count FROM (
    SELECT 'material_master' AS table_name, outcome FROM materials
    UNION ALL SELECT 'supplier_master', outcome FROM suppliers
    UNION ALL SELECT 'bom_header', {_BOM_COMPLETENESS_OUTCOME} FROM headers
    UNION ALL SELECT 'bom_item', {_BOM_COMPLETENESS_OUTCOME} FROM items
    UNION ALL SELECT 'purchase_order_header', outcome FROM orders
    UNION ALL SELECT 'purchase_order_line', outcome FROM lines
    UNION ALL SELECT 'plant_material_view', outcome FROM {_with_reference_outcome("plant_material_view", _MATERIAL_REFERENCE)}
    UNION ALL SELECT 'inventory_balance', outcome FROM {_with_reference_outcome("inventory_balance", _MATERIAL_REFERENCE)}
) GROUP BY ALL"""
