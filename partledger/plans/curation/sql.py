"""DuckDB reference queries that the tests use to verify the curation results."""

from partledger.plans.sql import (
    COMPLETENESS,
    POPULATED_FIELDS,
    RUN_TS,
    TYPE_LABEL,
    VALID_UNITS,
    is_blank,
    rank_suppliers_by_dedup_key,
    parse_number,
    sum_or_zero,
    upper,
    has_non_whitespace,
)

_FINGERPRINT_INPUT = " || ".join(
    f"coalesce(length({field})::VARCHAR || ':' || {field}, '-')"
    for field in (
        "material_id",
        "description",
        "lifecycle_status",
        f"{parse_number('standard_cost_usd')}::VARCHAR",
        "uom",
    )
)

_STANDARDIZED_COLUMNS = f"""
    material_id AS mat_id, material_type AS mat_type, description, uom, lifecycle_status AS status,
    {parse_number("lead_time_days")} AS lead_time_days, {parse_number("lot_size")} AS lot_size,
    {parse_number("safety_stock")} AS safety_stock, {parse_number("reorder_point")} AS reorder_point,
    {parse_number("standard_cost_usd")} AS std_cost, procurement_type AS proc_type, mrp_controller AS planner,
    coalesce(hazmat_flag = 'Y', false) AS is_hazmat, country_of_origin AS origin_country,
    coalesce(batch_tracking = 'X', false) AS batch_flag, created_date, last_changed_date,
    {TYPE_LABEL} AS mat_type_label,
    CASE procurement_type WHEN 'E' THEN 'External' WHEN 'F' THEN 'In-House' WHEN 'X' THEN 'Both' ELSE 'Unknown' END
        AS proc_type_label,
    coalesce(uom IN {VALID_UNITS}, false) AS uom_is_valid, 'ERP_MAIN' AS src_system, {RUN_TS} AS load_ts,
    sha256({_FINGERPRINT_INPUT}) AS record_hash"""

STANDARDIZED_MATERIALS = f"SELECT {_STANDARDIZED_COLUMNS} FROM material_master"

CURATED_MATERIALS = f"""
WITH coverage AS (
    SELECT material_id, count(DISTINCT plant) AS sites, string_agg(DISTINCT plant, ',' ORDER BY plant) AS plants,
           count(*) FILTER (plant_status = 'BLOCKED') > 0 AS has_blocked_plant
    FROM plant_material_view GROUP BY 1
), stock AS (
    SELECT material_id, {sum_or_zero("qty_on_hand")} AS units, {sum_or_zero("total_value_usd")} AS worth,
           count(DISTINCT plant) AS plant_inventory_count, max(last_movement_date) AS last_movement_date
    FROM inventory_balance GROUP BY 1
)
SELECT {_STANDARDIZED_COLUMNS}, coalesce(sites, 0) AS plant_count, plants, has_blocked_plant, plant_count > 0 AS has_plant_view,
       {COMPLETENESS} AS completeness_score, coalesce(units, 0) AS total_qty_on_hand,
       coalesce(worth, 0) AS total_inventory_value, plant_inventory_count, last_movement_date
FROM material_master LEFT JOIN coverage USING (material_id) LEFT JOIN stock USING (material_id)"""

CURATION_EXCEPTIONS = f"""
SELECT 'PIPE-MAT-001' AS rule_id, material_id AS entity_id, 'CRITICAL' AS severity,
       concat('Invalid UOM ''', uom, ''' - rejected from analytics layer') AS detail
FROM material_master WHERE coalesce(uom, '') NOT IN {VALID_UNITS}
UNION ALL
SELECT 'PIPE-MAT-002', material_id, 'HIGH', printf('Completeness score %.1f%% below 70%% threshold', {COMPLETENESS})
FROM material_master WHERE lifecycle_status = 'ACTIVE' AND {POPULATED_FIELDS} <= 4"""

CURATION_AUDIT = f"""
SELECT (SELECT count(*) FROM material_master) AS raw_material_count,
       (SELECT count(*) FROM material_master) AS curated_material_count,
       count(*) FILTER (dedup_rank = 1) AS curated_supplier_count,
       count(*) FILTER (dedup_rank > 1) AS supplier_duplicates_flagged,
       (SELECT count(*) FROM ({CURATION_EXCEPTIONS})) AS exception_count,
       (SELECT count(*) FROM inventory_balance) AS inventory_mart_rows, {RUN_TS} AS run_ts
FROM {rank_suppliers_by_dedup_key()}"""

COMPLETENESS_BY_PLANNER = f"""
SELECT if({has_non_whitespace("mrp_controller")}, mrp_controller, NULL) AS planner, material_type, count(*) AS materials,
       avg({POPULATED_FIELDS}) * 100 / 6 AS completeness_pct,
       count(*) FILTER ({POPULATED_FIELDS} <= 4) AS below_threshold,
       count(*) FILTER (NOT {has_non_whitespace("description")}) AS no_description,
       count(*) FILTER (NOT {has_non_whitespace("uom")}) AS no_uom,
       count(*) - count({parse_number("lead_time_days")}) AS no_lead_time,
       count(*) - count({parse_number("lot_size")}) AS no_lot_size,
       count(*) - count({parse_number("standard_cost_usd")}) AS no_cost
FROM material_master WHERE lifecycle_status = 'ACTIVE' GROUP BY 1, 2"""

_ERP_PLM_CTES = f"""
WITH plm AS (
    SELECT {upper("trim(article_no, ' ')")} AS mat_id, title AS description, {upper("trim(spec.unit, ' ')")} AS uom,
           CASE maturity WHEN 'Draft' THEN 'PROTOTYPE' WHEN 'Released' THEN 'ACTIVE' WHEN 'Held' THEN 'BLOCKED'
                         WHEN 'Retired' THEN 'OBSOLETE' WHEN 'Withdrawn' THEN 'DISCONTINUED' END AS status,
           spec.hazardous, revision
    FROM plm_design WHERE mat_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY mat_id ORDER BY revision DESC NULLS LAST, modified_at DESC, record_id DESC) = 1
), erp AS (
    SELECT material_id AS mat_id, description, uom, lifecycle_status AS status, hazmat_flag FROM material_master
)"""

_SHARED_FIELDS = ("description", "uom", "status")

_PLM_FALLBACK_COLUMNS = ", ".join(
    f"CASE WHEN NOT {is_blank(f'erp.{name}')} THEN erp.{name} "
    f"WHEN NOT {is_blank(f'plm.{name}')} THEN plm.{name} END AS {name}"
    for name in _SHARED_FIELDS
)

CONFORMED_MATERIALS = f"""{_ERP_PLM_CTES}
SELECT mat_id, {_PLM_FALLBACK_COLUMNS}, (hazmat_flag = 'Y') IS TRUE OR hazardous IS TRUE AS is_hazmat,
       revision AS plm_revision,
       CASE WHEN plm.mat_id IS NULL THEN 'ERP_MAIN' WHEN erp.mat_id IS NULL THEN 'PLM' ELSE 'BOTH' END AS src_system
FROM erp FULL JOIN plm USING (mat_id)"""


def _normalize_for_comparison(expr: str) -> str:
    return f"translate(trim(coalesce({expr}, ''), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


ERP_PLM_DISAGREEMENTS = f"""{_ERP_PLM_CTES}
SELECT mat_id, 'mat_id' AS field, NULL::VARCHAR AS erp_value, mat_id AS plm_value FROM plm ANTI JOIN erp USING (mat_id)
""" + "\n".join(
    f"""UNION ALL SELECT mat_id, '{name}', erp.{name}, plm.{name} FROM erp JOIN plm USING (mat_id)
WHERE {_normalize_for_comparison(f"erp.{name}")} != {_normalize_for_comparison(f"plm.{name}")}"""
    for name in _SHARED_FIELDS
)

NEAR_DUPLICATE_MATERIALS = r"""
WITH words AS (
    SELECT DISTINCT material_id, lower(unnest(regexp_extract_all(description, '[\pL\p{Nd}]+'))) AS word
    FROM material_master
), sized AS (SELECT *, count(*) OVER (PARTITION BY material_id) AS words FROM words)
SELECT a.material_id AS material_a, b.material_id AS material_b, count(*) / (a.words + b.words - count(*)) AS similarity
FROM sized a JOIN sized b ON a.word = b.word AND a.material_id < b.material_id
GROUP BY 1, 2, a.words, b.words HAVING 5 * count(*) >= 4 * (a.words + b.words - count(*))"""

_REFERENCE_COUNTS = ",\n       ".join(
    f"sum((SELECT count(*) FROM {table} t WHERE t.{column} = merged.material_id))::BIGINT AS {metric}"
    for metric, table, column in (
        ("plant_views", "plant_material_view", "material_id"),
        ("bom_headers", "bom_header", "parent_material"),
        ("bom_items", "bom_item", "component_material"),
        ("order_lines", "purchase_order_line", "material_id"),
        ("stock_rows", "inventory_balance", "material_id"),
    )
)

MERGED_MATERIALS = rf"""
WITH worded AS (
    SELECT *, list_sort(list_distinct([lower(w) FOR w IN regexp_extract_all(description, '[\pL\p{{Nd}}]+')])) AS words
    FROM material_master
), merged AS (
    SELECT material_id, first_value(material_id) OVER (
        PARTITION BY words, material_type, uom, if(len(words) > 0 AND material_type || uom IS NOT NULL, '', material_id)
        ORDER BY created_date NULLS LAST, material_id) AS survivor_id
    FROM worded
)
SELECT survivor_id AS material_id, count(*) AS record_count,
       {_REFERENCE_COUNTS}
FROM merged GROUP BY survivor_id"""
