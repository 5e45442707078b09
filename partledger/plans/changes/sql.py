"""DuckDB SQL reference queries that fully recompute the incremental jobs' results for comparison in tests."""

from partledger.plans.ingestion.sql import LANDED_SUPPLIERS
from partledger.plans.quality.sql import RULES, material_row_findings
from partledger.plans.sql import (
    AS_OF,
    LINE_VALUE,
    PLACED_LINES,
    UNAVAILABLE_STATUSES,
    day,
    rank_suppliers_by_dedup_key,
    parse_number,
)

UPSERTED_MATERIALS = """
WITH deciding AS (
    FROM material_change WHERE changed_at >= TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM material_master ANTI JOIN deciding USING (material_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, extracted_at), change_id FROM deciding WHERE change_type != 'D'"""

_TRACKED_COLUMNS = f"description, lifecycle_status AS status, uom, {parse_number('standard_cost_usd')} AS std_cost"

MATERIAL_DIFFERENCES = f"""
SELECT material_id,
       CASE WHEN a.material_id IS NULL THEN 'INSERTED' WHEN b.material_id IS NULL THEN 'DELETED' ELSE 'UPDATED' END
           AS change_kind,
       if(change_kind = 'UPDATED', concat_ws(',',
           if(a.description IS DISTINCT FROM b.description, 'description', NULL),
           if(a.status IS DISTINCT FROM b.status, 'status', NULL),
           if(a.std_cost IS DISTINCT FROM b.std_cost, 'std_cost', NULL),
           if(a.uom IS DISTINCT FROM b.uom, 'uom', NULL)), NULL) AS changed_fields,
       a.std_cost AS old_cost, b.std_cost AS new_cost
FROM (SELECT material_id, {_TRACKED_COLUMNS} FROM material_master) a
FULL JOIN (SELECT material_id, {_TRACKED_COLUMNS} FROM ({UPSERTED_MATERIALS})) b USING (material_id)
WHERE changed_fields IS DISTINCT FROM ''"""

MATERIAL_HISTORY = f"""
WITH effective AS (
    SELECT material_id, changed_at, change_type, {_TRACKED_COLUMNS} FROM material_change
    QUALIFY row_number() OVER (PARTITION BY material_id, changed_at ORDER BY change_id DESC) = 1
), boundaries AS (
    FROM effective WINDOW in_order AS (PARTITION BY material_id ORDER BY changed_at)
    QUALIFY change_type = 'D' OR lag(change_type, 1, 'D') OVER in_order = 'D'
         OR description IS DISTINCT FROM lag(description) OVER in_order
         OR status IS DISTINCT FROM lag(status) OVER in_order
         OR uom IS DISTINCT FROM lag(uom) OVER in_order OR std_cost IS DISTINCT FROM lag(std_cost) OVER in_order
)
SELECT material_id, (count(*) FILTER (change_type != 'D') OVER in_order)::INT AS version_no, description, status, uom,
       std_cost, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM boundaries WINDOW in_order AS (PARTITION BY material_id ORDER BY changed_at) QUALIFY change_type != 'D'"""

ORDERS_WHILE_UNAVAILABLE = f"""
WITH states AS (
    SELECT material_id, changed_at, change_id, if(change_type = 'D', 'DELETED', lifecycle_status) AS status_at_order
    FROM material_change QUALIFY row_number() OVER (PARTITION BY material_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT po_number, line_number, l.material_id, supplier_id, po_date, status_at_order, change_id,
       {LINE_VALUE}::DECIMAL(38,2) AS line_value
FROM {PLACED_LINES} l ASOF JOIN states s ON l.material_id = s.material_id AND po_date::TIMESTAMP > changed_at
WHERE status_at_order = 'DELETED' OR status_at_order IN {UNAVAILABLE_STATUSES}"""

SUPPLIER_CROSS_REFERENCE = f"""
WITH landed AS (
    SELECT * REPLACE ({day("created_date")} AS created_date) FROM {LANDED_SUPPLIERS} WHERE supplier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
), merged AS (
    SELECT supplier_id, supplier_name, country, created_date, 'KEPT' AS origin
    FROM supplier_master ANTI JOIN landed USING (supplier_id)
    UNION ALL
    SELECT supplier_id, supplier_name, country, created_date,
           if(supplier_id IN (SELECT supplier_id FROM supplier_master), 'UPDATED', 'INSERTED')
    FROM landed
)
SELECT supplier_id AS sup_id, origin, dedup_key, golden_sup_id FROM {rank_suppliers_by_dedup_key("merged")}"""

EXCEPTION_REGISTER = f"""
WITH seen AS (
    SELECT rule_id, material_id, detail, {AS_OF} AS run FROM {material_row_findings("material_master")}
    UNION ALL
    SELECT rule_id, material_id, detail, DATE '2025-03-31' FROM {material_row_findings(f"({UPSERTED_MATERIALS})")}
)
SELECT rule_id, material_id AS entity_id, severity, arg_max(detail, run) AS detail,
       CASE WHEN count(*) = 2 THEN 'OPEN' WHEN max(run) = {AS_OF} THEN 'RESOLVED' ELSE 'NEW' END AS state,
       min(run) AS first_seen, max(run) AS last_seen, if(state = 'RESOLVED', DATE '2025-03-31', NULL) AS resolved_on
FROM seen JOIN {RULES} USING (rule_id) GROUP BY 1, 2, 3"""
