"""DuckDB reference queries that the tests use to verify the inventory reports."""

from partledger.plans.sql import (
    AS_OF,
    COMPLETENESS,
    OPEN_LINES,
    PLACED_LINES,
    STOCK_BY_MATERIAL,
    TYPE_LABEL,
    aging_bucket,
    parse_number,
    sum_or_zero,
)

_IDLE_DAYS = f"({AS_OF} - last_movement_date)"
_SNAPSHOTS = "(FROM inventory_history UNION ALL FROM inventory_balance)"

AGING_MART = f"""
SELECT stock.* REPLACE (coalesce(qty_on_hand, 0) AS qty_on_hand, coalesce(total_value_usd, 0) AS total_value_usd),
       {_IDLE_DAYS}::INT AS days_since_movement, {aging_bucket(_IDLE_DAYS)} AS aging_bucket, material.*,
       ({_IDLE_DAYS} > 365) IS TRUE AS excess_risk_flag,
       ({_IDLE_DAYS} > 180 AND total_value_usd > 5000) IS TRUE AS high_value_no_move
FROM inventory_balance stock
LEFT JOIN (
    SELECT material_id AS mat_id, description, lifecycle_status AS status, {TYPE_LABEL} AS mat_type_label,
           {COMPLETENESS} AS completeness_score
    FROM material_master
) material ON mat_id = material_id"""

AGING_SUMMARY = f"""
SELECT {aging_bucket(_IDLE_DAYS)} AS aging_bucket, count(material_id) AS record_count, {sum_or_zero("total_value_usd")} AS total_value
FROM inventory_balance GROUP BY 1"""

RISK_SUBTOTALS = f"""
SELECT CASE WHEN plant IS NULL THEN if(mat_type_label IS NULL, 'TOTAL', 'TYPE')
            ELSE if(mat_type_label IS NULL, 'PLANT', 'DETAIL') END AS grain,
       plant, mat_type_label, count(*) AS stock_rows, {sum_or_zero("worth")} AS total_value,
       {sum_or_zero("if(idle > 365, worth, 0)")} AS excess_value,
       {sum_or_zero("if(idle > 180 AND worth > 5000, worth, 0)")} AS high_value_idle_value
FROM (
    SELECT coalesce(plant, 'Unknown') AS plant, {TYPE_LABEL} AS mat_type_label, total_value_usd AS worth,
           {_IDLE_DAYS} AS idle
    FROM inventory_balance LEFT JOIN material_master USING (material_id))
GROUP BY CUBE (plant, mat_type_label)"""

AGING_TREND = f"""
WITH summary AS (
    SELECT snapshot_date, plant, {aging_bucket("snapshot_date - last_movement_date")} AS aging_bucket,
           count(material_id) AS record_count, {sum_or_zero("total_value_usd")} AS total_value
    FROM {_SNAPSHOTS} GROUP BY ALL
), numbered AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS turn FROM summary)
SELECT a.* EXCLUDE (turn), if(a.turn > 1, a.total_value - coalesce(b.total_value, 0), NULL) AS value_change
FROM numbered a
LEFT JOIN numbered b
  ON b.turn + 1 = a.turn AND b.plant IS NOT DISTINCT FROM a.plant AND b.aging_bucket = a.aging_bucket"""

BUCKET_MIGRATION = f"""
WITH held AS (
    SELECT snapshot_date, material_id, plant, {sum_or_zero("total_value_usd")} AS worth,
           {aging_bucket("snapshot_date - max(last_movement_date)")} AS age
    FROM {_SNAPSHOTS} WHERE material_id IS NOT NULL AND plant IS NOT NULL GROUP BY 1, 2, 3
), steps AS (
    SELECT snapshot_date AS from_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS to_date
    FROM (SELECT DISTINCT snapshot_date FROM held) QUALIFY to_date IS NOT NULL
)
SELECT from_date, to_date, coalesce(a.age, 'NEW') AS from_bucket, coalesce(b.age, 'GONE') AS to_bucket,
       count(*) AS positions, {sum_or_zero("a.worth")} AS from_value, {sum_or_zero("b.worth")} AS to_value
FROM (FROM steps JOIN held ON snapshot_date = from_date) a
FULL JOIN (FROM steps JOIN held ON snapshot_date = to_date) b USING (from_date, to_date, material_id, plant)
GROUP BY ALL"""

ABC_CLASSES = f"""
SELECT material_id, worth AS stock_value, row_number() OVER ranked AS value_rank,
       (sum(worth) OVER ranked)::DOUBLE / (sum(worth) OVER ())::DOUBLE AS cumulative_share,
       CASE WHEN (sum(worth) OVER ranked - worth) * 100 < sum(worth) OVER () * 80 THEN 'A'
            WHEN (sum(worth) OVER ranked - worth) * 100 < sum(worth) OVER () * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM {STOCK_BY_MATERIAL} WHERE material_id IS NOT NULL AND worth > 0
WINDOW ranked AS (ORDER BY worth DESC, material_id)"""

XYZ_CLASSES = f"""
WITH monthly AS (
    SELECT material_id, number, sum(if(month(po_date) = number, quantity_ordered, 0)) AS quantity
    FROM (SELECT *, unnest(range(1, 13)) AS number FROM {PLACED_LINES})
    WHERE year(po_date) = 2024 AND quantity_ordered > 0 AND material_id IS NOT NULL GROUP BY ALL
)
SELECT material_id, count(*) FILTER (quantity > 0) AS months_ordered, sum(quantity)::BIGINT AS ordered_qty,
       round(stddev_pop(quantity) / avg(quantity), 4) AS variation,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM monthly GROUP BY 1"""

REORDER_SHORTAGES = f"""
WITH supply AS (
    SELECT material_id, {parse_number("reorder_point")} AS reorder_point, coalesce(available, 0) AS available_qty,
           coalesce(ordered, 0)::BIGINT AS on_order_qty, ({parse_number("lot_size")} * 100)::HUGEINT AS lot_cents,
           {parse_number("lead_time_days")} AS lead_time_days
    FROM material_master LEFT JOIN {STOCK_BY_MATERIAL} USING (material_id)
    LEFT JOIN (SELECT material_id, sum(open_qty) AS ordered FROM {OPEN_LINES} GROUP BY 1) USING (material_id)
    WHERE lifecycle_status = 'ACTIVE'
)
SELECT material_id, reorder_point, available_qty, on_order_qty,
       (reorder_point - available_qty - on_order_qty)::DECIMAL(38,2) AS shortage_qty,
       if(lot_cents > 0,
          (((shortage_qty * 100)::HUGEINT + lot_cents - 1) // lot_cents * lot_cents)::DECIMAL(34,0) * 0.01,
          shortage_qty)::DECIMAL(38,2) AS proposed_qty,
       lead_time_days
FROM supply WHERE reorder_point > 0 AND shortage_qty > 0"""

TURNOVER_MART = f"""
WITH opening AS (
    SELECT material_id, plant, sum(qty_on_hand) AS opened
    FROM inventory_history WHERE snapshot_date = DATE '2023-12-31' GROUP BY ALL
), received AS (
    SELECT material_id, plant, sum(quantity_received) AS came
    FROM {PLACED_LINES} WHERE year(actual_delivery_date) = 2024 GROUP BY ALL
), closing AS (SELECT material_id, plant, sum(qty_on_hand) AS closed FROM inventory_balance GROUP BY ALL)
SELECT material_id, plant, coalesce(opened, 0)::DECIMAL(38,2) AS opening_qty, coalesce(came, 0)::BIGINT AS received_qty,
       coalesce(closed, 0)::DECIMAL(38,2) AS closing_qty, opening_qty + received_qty - closing_qty AS used_qty,
       CASE WHEN used_qty > 0 AND opening_qty + closing_qty > 0
            THEN 2 * used_qty::DOUBLE / (opening_qty + closing_qty) END AS turns,
       if(used_qty > 0, 366 * closing_qty::DOUBLE / used_qty, NULL) AS days_of_supply,
       greatest(closing_qty - greatest(used_qty, 0), 0) AS excess_qty
FROM opening FULL JOIN received USING (material_id, plant) FULL JOIN closing USING (material_id, plant)
WHERE plant IS NOT NULL AND material_id IN (SELECT material_id FROM material_master WHERE procurement_type = 'E')"""
