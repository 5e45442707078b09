"""DuckDB reference queries that give the tests each stream's expected output after all input is processed."""

from partledger.plans.ingestion.sql import LANDED_STOCK
from partledger.plans.quality.sql import RULES, material_row_findings
from partledger.plans.sql import (
    LINE_VALUE,
    ON_TIME_LINES,
    OTD_PCT,
    PLACED_LINES,
    UNAVAILABLE_STATUSES,
    VALID_UNITS,
    aging_bucket,
    rank_suppliers_by_dedup_key,
    parse_number,
    sum_or_zero,
)

MATERIAL_CURRENT_STATE = f"""
SELECT material_id AS mat_id, change_id, changed_at, description, uom, lifecycle_status AS status,
       {parse_number("standard_cost_usd")} AS std_cost, coalesce(uom IN {VALID_UNITS}, false) AS uom_is_valid
FROM material_change
QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type != 'D'"""

MATERIAL_RULE_ALERTS = f"""
SELECT DISTINCT change_id, rule_id, severity, material_id, changed_at
FROM {material_row_findings("material_change")} JOIN {RULES} USING (rule_id) WHERE change_type != 'D'"""

DAILY_CHANGE_AUDIT = """
SELECT changed_at::DATE AS change_date, count(*) AS changes, count(*) FILTER (change_type = 'I') AS inserts,
       count(*) FILTER (change_type = 'U') AS updates, count(*) FILTER (change_type = 'D') AS deletes,
       count(DISTINCT material_id) AS materials,
       count(*) FILTER (extracted_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM material_change) GROUP BY 1"""

OBSOLESCENCE_ALERTS = f"""
WITH turns AS (
    SELECT change_id, material_id, changed_at,
           lag(lifecycle_status) OVER (PARTITION BY material_id ORDER BY changed_at, change_id) AS previous_status,
           lifecycle_status AS new_status
    FROM (SELECT DISTINCT * FROM material_change WHERE change_type != 'D')
    QUALIFY new_status IN {UNAVAILABLE_STATUSES} AND coalesce(previous_status, '') NOT IN {UNAVAILABLE_STATUSES}
), uses AS (
    SELECT component_material, h.* FROM bom_header h JOIN bom_item USING (bom_number) WHERE bom_status = 'ACTIVE'
)
SELECT turns.*, count(DISTINCT bom_number) AS affected_boms, count(DISTINCT parent_material) AS affected_parents
FROM turns LEFT JOIN uses ON component_material = material_id AND changed_at::DATE BETWEEN valid_from AND valid_to
GROUP BY ALL"""

SUPPLIER_DUPLICATE_GROUPS = f"""
SELECT dedup_key, golden_sup_id, count(*) AS record_count, count(*) FILTER (active = 'Y') AS active_records
FROM {rank_suppliers_by_dedup_key()} GROUP BY 1, 2 HAVING count(*) > 1"""

ASSEMBLED_ORDERS = f"""
SELECT po_number,
       CASE WHEN h.po_number IS NULL THEN 'NO_HEADER' WHEN l.po_number IS NULL THEN 'NO_LINES' ELSE 'MATCHED' END
           AS match_state,
       supplier_id, status, count(l.po_number) AS line_count, {sum_or_zero(LINE_VALUE)} AS order_value
FROM purchase_order_header h FULL JOIN purchase_order_line l USING (po_number) GROUP BY 1, 2, 3, 4"""

OTD_BY_PLANT = f"""
SELECT supplier_id, plant, count(*) AS total_po_lines, {ON_TIME_LINES} AS on_time_lines,
       count(*) - count(actual_delivery_date) AS not_delivered, {OTD_PCT} AS otd_pct
FROM {PLACED_LINES} SEMI JOIN supplier_master USING (supplier_id) GROUP BY 1, 2"""

CURRENT_STOCK_POSITIONS = f"""
SELECT material_id, plant, storage_location, snapshot_date, coalesce(qty_on_hand, 0) AS qty_on_hand,
       coalesce(total_value_usd, 0) AS total_value_usd,
       (snapshot_date - last_movement_date)::INT AS days_since_movement,
       {aging_bucket("snapshot_date - last_movement_date")} AS aging_bucket
FROM {LANDED_STOCK} WHERE material_id IS NOT NULL AND plant IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY material_id, plant, storage_location
    ORDER BY snapshot_date DESC, landed_at DESC, file_name DESC, line_no DESC) = 1"""
