"""DuckDB reference queries used to test the purchasing reports."""

from partledger.plans.sql import (
    AS_OF,
    LINE_VALUE,
    ON_TIME_LINES,
    OPEN_LINES,
    OTD_PCT,
    PLACED_LINES,
    rank_suppliers_by_dedup_key,
    parse_number,
    percent,
    sum_or_zero,
)

OTD_RANKING = f"""
SELECT *, rank() OVER (ORDER BY otd_pct NULLS FIRST) AS otd_rank_worst_first
FROM (
    SELECT supplier_id, supplier_name, risk_category, count(*) AS total_po_lines, {ON_TIME_LINES} AS on_time_lines,
           count(*) - count(actual_delivery_date) AS not_delivered, {OTD_PCT} AS otd_pct,
           {percent(ON_TIME_LINES, "count(*)")} AS otd_pct_all_lines
    FROM {PLACED_LINES} JOIN supplier_master USING (supplier_id) GROUP BY 1, 2, 3)
WHERE total_po_lines >= 3"""

OTD_WORST_TEN = f"""
SELECT (row_number() OVER (ORDER BY otd_rank_worst_first, supplier_id))::INT AS position,
       supplier_id, supplier_name, risk_category, total_po_lines, not_delivered, otd_pct
FROM ({OTD_RANKING}) ORDER BY 1 LIMIT 10"""

OTD_MONTHLY_TREND = f"""
SELECT *, lag(otd_pct) OVER (PARTITION BY supplier_id ORDER BY month) AS previous_otd_pct,
       {percent("sum(on_time_lines) OVER recent", "sum(delivered_lines) OVER recent")} AS rolling_otd_pct
FROM (
    SELECT supplier_id, date_trunc('month', promised_delivery_date)::DATE AS month, count(*) AS delivered_lines,
           {ON_TIME_LINES} AS on_time_lines, {OTD_PCT} AS otd_pct
    FROM {PLACED_LINES}
    WHERE supplier_id IS NOT NULL AND promised_delivery_date IS NOT NULL AND actual_delivery_date IS NOT NULL
    GROUP BY 1, 2)
WINDOW recent AS (PARTITION BY supplier_id ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)"""

GOLDEN_SUPPLIER_PERFORMANCE = f"""
SELECT golden_sup_id, count(DISTINCT supplier_id) AS record_count, count(DISTINCT po_number) AS order_count,
       count(po_number) AS line_count, {sum_or_zero(LINE_VALUE)} AS spend_usd, {OTD_PCT} AS otd_pct
FROM {rank_suppliers_by_dedup_key()} LEFT JOIN {PLACED_LINES} USING (supplier_id) GROUP BY 1"""

LEAD_TIME_ACCURACY = f"""
WITH plans AS (
    SELECT material_id, plant, max(plant_specific_lead_time) AS local_days FROM plant_material_view GROUP BY ALL
)
SELECT material_id, plant, count(*) AS deliveries, median(taken)::DOUBLE AS median_days, planned_days,
       if(planned_days IS NULL, NULL, count(*) FILTER (taken > planned_days)) AS over_plan_lines
FROM (
    SELECT material_id, plant, actual_delivery_date - po_date AS taken,
           coalesce(local_days, {parse_number("lead_time_days")})::DECIMAL(13,2) AS planned_days
    FROM {PLACED_LINES} JOIN material_master USING (material_id) LEFT JOIN plans USING (material_id, plant))
WHERE taken >= 0 AND plant IS NOT NULL GROUP BY material_id, plant, planned_days HAVING count(*) >= 3"""

PRICE_VARIANCE = f"""
SELECT *, (spend_usd - quantity * std_cost)::DECIMAL(38,2) AS variance_usd
FROM (
    SELECT material_id, date_trunc('quarter', po_date)::DATE AS quarter, sum(quantity_ordered)::BIGINT AS quantity,
           {sum_or_zero(LINE_VALUE)} AS spend_usd, min(unit_price_usd) AS min_price, max(unit_price_usd) AS max_price,
           {parse_number("standard_cost_usd")} AS std_cost
    FROM {PLACED_LINES} JOIN material_master USING (material_id)
    WHERE po_date IS NOT NULL AND quantity_ordered > 0 AND unit_price_usd > 0 GROUP BY ALL)"""

PRICE_OUTLIERS = f"""
WITH priced AS (FROM {PLACED_LINES} WHERE quantity_ordered > 0 AND unit_price_usd > 0),
usual AS (
    SELECT material_id, list_sort(list(unit_price_usd))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY 1 HAVING count(*) >= 5
)
SELECT po_number, line_number, material_id, supplier_id, unit_price_usd, median_price,
       (unit_price_usd::DECIMAL(38,2) - median_price) * quantity_ordered AS excess_usd
FROM priced JOIN usual USING (material_id)
WHERE greatest(unit_price_usd, median_price) >= 10 * least(unit_price_usd, median_price)"""

ORDER_BACKLOG = f"""
SELECT supplier_id, plant, count(*) AS open_lines, {sum_or_zero("worth")} AS open_value,
       count(*) FILTER (late > 0) AS overdue_lines, {sum_or_zero("if(late > 0, worth, 0)")} AS overdue_value,
       (max(late) FILTER (late > 0))::INT AS max_days_overdue
FROM (SELECT *, open_qty * unit_price_usd AS worth, {AS_OF} - promised_delivery_date AS late FROM {OPEN_LINES})
WHERE open_qty > 0 GROUP BY 1, 2"""

SOURCING_CONCENTRATION = f"""
WITH spend AS (
    SELECT material_id, supplier_id, risk_category, single_source_flag, {sum_or_zero(LINE_VALUE)} AS paid
    FROM {PLACED_LINES} JOIN supplier_master USING (supplier_id)
    WHERE material_id IS NOT NULL AND quantity_ordered > 0 AND unit_price_usd > 0 GROUP BY ALL
), shares AS (SELECT *, paid::DOUBLE / (sum(paid) OVER (PARTITION BY material_id))::DOUBLE AS fraction FROM spend)
SELECT material_id, count(*) OVER material AS supplier_count, sum(paid) OVER material AS spend_usd,
       supplier_id AS top_supplier_id, fraction AS top_share, sum(fraction * fraction) OVER material AS concentration,
       risk_category AS top_risk_category,
       supplier_count = 1 AND single_source_flag IS DISTINCT FROM 'Y' AS unflagged_sole_source
FROM shares WINDOW material AS (PARTITION BY material_id)
QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY paid DESC, supplier_id) = 1"""
