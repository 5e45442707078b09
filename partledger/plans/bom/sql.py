"""DuckDB SQL reference queries used to verify the BOM reports in tests."""

from partledger.plans.sql import (
    AS_OF,
    CURRENT_EDGES,
    OPEN_LINES,
    PLACED_LINES,
    STOCK_BY_MATERIAL,
    UNAVAILABLE_STATUSES,
    parse_number,
    sum_or_zero,
)


def _build_costed_paths_cte(as_of_dates: str = f"[{AS_OF}]") -> str:
    return f"""
WITH RECURSIVE edges AS (
    SELECT as_of, h.parent_material, i.*
    FROM (SELECT unnest({as_of_dates}) AS as_of)
    JOIN bom_header h ON h.bom_status = 'ACTIVE' AND h.valid_from <= as_of AND as_of <= h.valid_to
    JOIN bom_item i USING (bom_number)
), paths AS (
    SELECT parent_material AS root_material, 1 AS bom_level, coalesce(quantity, 0)::DECIMAL(38,6) AS path_qty, *
    FROM edges
    UNION ALL
    SELECT p.root_material, p.bom_level + 1, round(p.path_qty * coalesce(e.quantity, 0), 6), e.*
    FROM paths p JOIN edges e ON e.as_of = p.as_of AND e.parent_material = p.component_material
    WHERE p.bom_level < 5
), costed AS (
    SELECT p.* EXCLUDE (uom), m.description, m.material_type, m.lifecycle_status, m.uom,
           round(path_qty * coalesce({parse_number("standard_cost_usd")}, 0), 2)::DECIMAL(38,2) AS cost
    FROM paths p LEFT JOIN material_master m ON m.material_id = p.component_material
)"""


def _build_transitive_closure_cte(edges: str) -> str:
    return f"""reach AS (
    SELECT parent_material AS above, component_material AS below FROM {edges}
    UNION
    SELECT above, component_material FROM reach JOIN {edges} ON parent_material = below
), acyclic AS (
    SELECT * FROM {edges} ANTI JOIN reach ON above = component_material AND below = parent_material
), looped AS (
    SELECT DISTINCT above AS material_id FROM reach WHERE below IN (SELECT above FROM reach WHERE above = below)
)"""


_LINKS_CTE = f"""links AS (
    SELECT DISTINCT parent_material, component_material FROM {CURRENT_EDGES} WHERE component_material IS NOT NULL
)"""

_PRODUCTION_CTE = f"""production AS (
    SELECT h.parent_material, h.base, i.*
    FROM (
        SELECT *, if(base_quantity > 0, base_quantity, 1) AS base FROM bom_header
        WHERE bom_status = 'ACTIVE' AND bom_usage = '1' AND valid_from <= {AS_OF} AND {AS_OF} <= valid_to
        QUALIFY row_number() OVER (PARTITION BY parent_material ORDER BY valid_from DESC, bom_number DESC) = 1
    ) h JOIN bom_item i USING (bom_number)
    WHERE component_material IS NOT NULL
), counted AS (
    SELECT *, quantity::DOUBLE / base::DOUBLE AS per_unit FROM production WHERE quantity > 0
)"""

_FINISHED_GOODS_SUBQUERY = (
    "(SELECT material_id FROM material_master WHERE material_type = 'FERT')"
)

EXPLODED_PATHS = f"""{_build_costed_paths_cte()}
SELECT root_material, bom_level, parent_material, component_material, quantity AS qty_per_parent,
       path_qty AS extended_qty, bom_number, is_phantom, valid_from, valid_to
FROM paths"""

COSTED_EXPLOSION = f"""{_build_costed_paths_cte()}
SELECT root_material, bom_level, parent_material, component_material, description AS component_description,
       material_type, lifecycle_status, round(path_qty, 4)::DECIMAL(38,4) AS extended_qty, uom,
       cost AS extended_cost_usd, is_phantom
FROM costed"""

COST_ROLLUP = f"""{_build_costed_paths_cte()}
SELECT root_material, count(DISTINCT component_material) AS total_components, max(bom_level) AS max_depth,
       {sum_or_zero("cost")} AS total_bom_cost_usd,
       count(*) FILTER (lifecycle_status = 'OBSOLETE') AS obsolete_components,
       count(*) FILTER (lifecycle_status = 'BLOCKED') AS blocked_components,
       count(*) FILTER (is_phantom = 'Y') AS phantom_components
FROM costed GROUP BY ALL"""

TOP_COST_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY total_bom_cost_usd DESC, root_material))::INT AS position,
       * EXCLUDE (phantom_components)
FROM ({COST_ROLLUP}) ORDER BY 1 LIMIT 10"""

COST_DRIVERS = f"""{_build_costed_paths_cte()},
parts AS (SELECT root_material, component_material, {sum_or_zero("cost")} AS cost_usd FROM costed GROUP BY ALL)
SELECT root_material, (row_number() OVER (product ORDER BY cost_usd DESC, component_material))::INT AS position,
       component_material, cost_usd,
       if(sum(cost_usd) OVER product > 0, cost_usd::DOUBLE / (sum(cost_usd) OVER product)::DOUBLE, NULL) AS cost_share
FROM parts WINDOW product AS (PARTITION BY root_material) QUALIFY position <= 5 AND cost_usd > 0"""

AFFECTED_PRODUCTS = f"""{_build_costed_paths_cte()}
SELECT DISTINCT component_material, lifecycle_status, root_material
FROM costed WHERE lifecycle_status IN {UNAVAILABLE_STATUSES}"""

OBSOLETE_IMPACT = f"""
SELECT component_material, description AS component_description, a.lifecycle_status,
       count(*) AS affected_finished_goods, string_agg(root_material, ',' ORDER BY root_material) AS finished_goods_list
FROM ({AFFECTED_PRODUCTS}) a JOIN material_master ON material_id = component_material GROUP BY ALL"""

TOP_IMPACT_COMPONENTS = f"""
SELECT (row_number() OVER (ORDER BY affected_finished_goods DESC, component_material))::INT AS position,
       component_material, lifecycle_status, affected_finished_goods
FROM ({OBSOLETE_IMPACT}) ORDER BY 1 LIMIT 5"""

EXPLOSION_COUNTS = f"""{_build_costed_paths_cte()}
SELECT count(*) AS exploded_rows, count(DISTINCT root_material) AS root_count,
       count(DISTINCT component_material) FILTER (lifecycle_status IN {UNAVAILABLE_STATUSES}) AS problem_components
FROM costed"""

COST_BY_QUARTER = f"""{_build_costed_paths_cte("['2024-03-31', '2024-06-30', '2024-09-30', '2024-12-31']::DATE[]")},
quarters AS (
    SELECT as_of, root_material, count(DISTINCT component_material) AS total_components,
           {sum_or_zero("cost")} AS total_bom_cost_usd
    FROM costed GROUP BY ALL
)
SELECT q.*, q.total_bom_cost_usd - earlier.total_bom_cost_usd AS cost_change
FROM quarters q
LEFT JOIN quarters earlier
  ON earlier.root_material = q.root_material AND quarter(earlier.as_of) + 1 = quarter(q.as_of)"""

RISKY_SUPPLIER_EXPOSURE = f"""{_build_costed_paths_cte()},
supplies AS (
    SELECT DISTINCT supplier_id, material_id FROM {PLACED_LINES} JOIN supplier_master USING (supplier_id)
    WHERE active = 'Y' AND single_source_flag = 'Y' AND risk_category = 'HIGH'
), exposed AS (
    SELECT root_material, count(DISTINCT component_material) AS exposed_components,
           count(DISTINCT supplier_id) AS risky_suppliers
    FROM costed JOIN supplies ON material_id = component_material GROUP BY ALL
)
SELECT root_material, exposed_components, risky_suppliers,
       {sum_or_zero("if(component_material IN (SELECT material_id FROM supplies), cost, 0)")} AS exposed_cost_usd,
       {sum_or_zero("cost")} AS total_bom_cost_usd
FROM exposed JOIN costed USING (root_material) GROUP BY 1, 2, 3"""

INDENTED_EXPLOSION = f"""
WITH RECURSIVE edges AS (SELECT * FROM {CURRENT_EDGES} WHERE component_material IS NOT NULL),
paths AS (
    SELECT [parent_material, component_material] AS trail, coalesce(quantity, 0)::DECIMAL(38,6) AS path_qty,
           parent_material = component_material AS is_cycle, *
    FROM edges WHERE parent_material IN {_FINISHED_GOODS_SUBQUERY}
    UNION ALL
    SELECT list_append(trail, e.component_material), round(path_qty * coalesce(e.quantity, 0), 6),
           list_contains(trail, e.component_material), e.*
    FROM paths p JOIN edges e ON e.parent_material = p.component_material WHERE NOT is_cycle
)
SELECT trail[1] AS root_material, array_to_string(trail, '/') AS material_path, (len(trail) - 1)::INT AS bom_level,
       parent_material, component_material, bom_number, item_number, quantity AS qty_per_parent,
       path_qty AS extended_qty, is_phantom, valid_from, valid_to, is_cycle
FROM paths"""

WHERE_USED_CLOSURE = f"""
WITH RECURSIVE {_LINKS_CTE},
walks(above, below, steps) USING KEY (above, below) AS (
    SELECT parent_material, component_material, 1 FROM links
    UNION ALL
    SELECT DISTINCT w.above, component_material, w.steps + 1
    FROM walks w JOIN links ON parent_material = w.below
    ANTI JOIN recurring.walks known ON known.above = w.above AND known.below = component_material
), ancestors AS (
    SELECT *, above != below AS other, above != below AND above IN {_FINISHED_GOODS_SUBQUERY} AS finished FROM walks
)
SELECT below AS component_material, count(*) FILTER (other AND steps = 1) AS direct_parents,
       count(*) FILTER (other) AS assemblies, count(*) FILTER (finished) AS finished_goods,
       min(steps) FILTER (finished) AS nearest_finished_level
FROM ancestors GROUP BY 1"""

CYCLES = f"""
WITH RECURSIVE {_LINKS_CTE}, {_build_transitive_closure_cte("links")}
SELECT there.above AS material_id, min(there.below) AS cycle_group, count(*) AS group_size,
       there.above IN (SELECT parent_material FROM links WHERE parent_material = component_material) AS lists_itself
FROM reach there JOIN reach back ON back.above = there.below AND back.below = there.above GROUP BY 1"""

LOW_LEVEL_CODES = f"""
WITH RECURSIVE {_LINKS_CTE}, {_build_transitive_closure_cte("links")},
nodes AS (SELECT DISTINCT unnest([parent_material, component_material]) AS material_id FROM links),
down AS (
    SELECT material_id, 0 AS steps FROM nodes
    UNION SELECT component_material, steps + 1 FROM down JOIN acyclic ON parent_material = material_id
), up AS (
    SELECT material_id, 0 AS steps FROM nodes
    UNION SELECT parent_material, steps + 1 FROM up JOIN acyclic ON component_material = material_id
)
SELECT material_id, max(down.steps) AS low_level_code, max(up.steps) AS height,
       material_id IN (SELECT above FROM reach WHERE above = below) AS on_cycle
FROM down JOIN up USING (material_id) GROUP BY 1"""

BOTTOM_UP_COST = f"""
WITH RECURSIVE {_PRODUCTION_CTE}, {_build_transitive_closure_cte("counted")},
assemblies AS (SELECT DISTINCT parent_material AS material_id FROM counted),
costs AS (SELECT material_id, {parse_number("standard_cost_usd")} AS stated_cost FROM material_master),
paths AS (
    SELECT material_id AS root, material_id AS part, 1::DOUBLE AS units
    FROM assemblies ANTI JOIN looped USING (material_id)
    UNION ALL
    SELECT root, component_material, units * per_unit FROM paths JOIN counted ON parent_material = part
), rolled AS (
    SELECT root, sum(units * coalesce(stated_cost, 0)) AS rolled_cost
    FROM paths LEFT JOIN costs ON material_id = part WHERE part NOT IN (FROM assemblies) GROUP BY 1
)
SELECT material_id, rolled_cost, stated_cost, material_id IN (FROM looped) AS reaches_cycle
FROM assemblies LEFT JOIN costs USING (material_id) LEFT JOIN rolled ON root = material_id"""

CUMULATIVE_LEAD_TIME = f"""
WITH RECURSIVE {_PRODUCTION_CTE}, {_build_transitive_closure_cte("production")},
own AS (
    SELECT material_id, greatest({parse_number("lead_time_days")}, 0)::DECIMAL(13,2) AS own_days
    FROM (SELECT DISTINCT unnest([parent_material, component_material]) AS material_id FROM production)
    LEFT JOIN material_master USING (material_id)
), chains AS (
    SELECT material_id, own_days::DECIMAL(38,2) AS waited FROM own
    UNION
    SELECT parent_material, waited + own_days
    FROM chains c JOIN acyclic ON component_material = c.material_id JOIN own ON own.material_id = parent_material
), longest AS (SELECT material_id, max(waited) AS waited FROM chains ANTI JOIN looped USING (material_id) GROUP BY 1)
SELECT own.material_id, own_days, whole.waited AS cumulative_days,
       if(whole.waited IS NULL, NULL, first(component_material ORDER BY part.waited DESC, component_material))
           AS critical_component
FROM production JOIN own ON own.material_id = parent_material
LEFT JOIN longest whole ON whole.material_id = parent_material
LEFT JOIN longest part ON part.material_id = component_material
GROUP BY 1, 2, 3"""

LEAF_REQUIREMENTS = f"""
WITH RECURSIVE {_PRODUCTION_CTE}, {_build_transitive_closure_cte("counted")},
paths AS (
    SELECT material_id AS root_material, material_id AS part, 1::DOUBLE AS units, 0 AS steps FROM {_FINISHED_GOODS_SUBQUERY}
    UNION ALL
    SELECT root_material, component_material, units * per_unit, steps + 1
    FROM paths JOIN acyclic ON parent_material = part
)
SELECT root_material, part AS leaf_material, sum(units) AS total_qty, count(*) AS path_count, max(steps) AS max_level
FROM paths WHERE steps > 0 AND part NOT IN (SELECT parent_material FROM acyclic) GROUP BY ALL"""

PHANTOM_PICK_LISTS = f"""
WITH RECURSIVE {_PRODUCTION_CTE},
in_force AS (SELECT * FROM counted WHERE valid_from <= {AS_OF} AND {AS_OF} <= valid_to),
items AS (
    SELECT parent_material, component_material, per_unit * (1 + coalesce(scrap_factor, 0)) AS units,
           coalesce(is_phantom = 'Y', false) AND component_material IN (SELECT parent_material FROM in_force) AS opens
    FROM in_force
), paths AS (
    SELECT *, 1 AS steps FROM items
    UNION ALL
    SELECT p.parent_material, i.component_material, p.units * i.units, i.opens, steps + 1
    FROM paths p JOIN items i ON i.parent_material = p.component_material WHERE p.opens AND steps < 5
)
SELECT parent_material, component_material, sum(units) AS pick_qty, bool_or(steps > 1) AS via_phantom
FROM paths WHERE NOT opens OR steps = 5 GROUP BY ALL"""

# Quantities are integers scaled by 1000. Each iteration nets one low-level code and carries other materials forward.
NET_REQUIREMENTS = f"""
WITH RECURSIVE {_PRODUCTION_CTE}, {_build_transitive_closure_cte("counted")},
demand AS (
    SELECT material_id, ({parse_number("safety_stock")} * 1000)::HUGEINT AS gross FROM material_master
    WHERE material_type = 'FERT' AND lifecycle_status = 'ACTIVE' AND {parse_number("safety_stock")} > 0
), down AS (
    SELECT material_id, 0 AS steps FROM demand
    UNION SELECT component_material, steps + 1 FROM down JOIN acyclic ON parent_material = material_id
), nodes AS (
    SELECT material_id, max(steps) AS code, (greatest(max(available), 0) * 1000)::HUGEINT AS stock
    FROM down LEFT JOIN {STOCK_BY_MATERIAL} USING (material_id) GROUP BY 1
), pending AS (
    SELECT 0 AS turn, material_id, gross FROM demand
    UNION ALL
    SELECT turn + 1, coalesce(component_material, material_id),
           sum(if(code > turn, gross,
                  (2 * greatest(gross - stock, 0) * (quantity * 1000)::HUGEINT + (base * 1000)::HUGEINT)
                      // (base * 2000)::HUGEINT))
    FROM pending JOIN nodes USING (material_id)
    LEFT JOIN acyclic ON parent_material = if(code = turn, material_id, NULL)
    WHERE code > turn OR component_material IS NOT NULL GROUP BY 1, 2
)
SELECT material_id, (gross::DECIMAL(34,0) * 0.001)::DECIMAL(38,3) AS gross_qty,
       (stock::DECIMAL(34,0) * 0.001)::DECIMAL(38,2) AS available_qty,
       (greatest(gross - stock, 0)::DECIMAL(34,0) * 0.001)::DECIMAL(38,3) AS net_qty
FROM pending JOIN nodes USING (material_id) WHERE code = turn AND gross > 0"""

BUILDABLE_QUANTITY = f"""
WITH needs AS (
    SELECT bom_number, parent_material, plant, component_material AS material_id, sum(quantity) AS need
    FROM {CURRENT_EDGES} WHERE component_material IS NOT NULL AND quantity > 0 GROUP BY ALL
), covered AS (
    SELECT needs.*, greatest(held, 0) AS stock, (greatest(held, 0) * 1000)::HUGEINT // (need * 1000)::HUGEINT AS times
    FROM needs
    LEFT JOIN (SELECT material_id, plant, sum(qty_available) AS held FROM inventory_balance GROUP BY ALL)
    USING (material_id, plant)
)
SELECT bom_number, parent_material, plant, min(times)::BIGINT AS batches,
       first(material_id ORDER BY times, material_id) AS limiting_component,
       count(*) FILTER (stock < need) AS short_components
FROM covered GROUP BY ALL"""

PLANT_GAPS = f"""
WITH set_up AS (
    SELECT material_id AS component_material, plant, count(*) FILTER (plant_status = 'BLOCKED') AS blocks
    FROM plant_material_view GROUP BY ALL
)
SELECT plant, component_material, if(blocks IS NULL, 'NOT_SET_UP', 'BLOCKED') AS gap,
       count(DISTINCT bom_number) AS current_boms, min(bom_number) AS first_bom
FROM {CURRENT_EDGES} LEFT JOIN set_up USING (component_material, plant)
WHERE plant IS NOT NULL AND component_material IS NOT NULL AND blocks IS DISTINCT FROM 0 GROUP BY ALL"""

STRUCTURE_CHANGES = f"""
WITH structures AS (
    SELECT on_day, parent_material, component_material, {sum_or_zero("quantity", "DECIMAL(38,3)")} AS qty
    FROM (SELECT unnest([DATE '2023-12-31', {AS_OF}]) AS on_day)
    JOIN bom_header h ON bom_status = 'ACTIVE' AND h.valid_from <= on_day AND on_day <= h.valid_to
    JOIN bom_item USING (bom_number) WHERE component_material IS NOT NULL GROUP BY ALL
)
SELECT parent_material, component_material,
       CASE WHEN a.qty IS NULL THEN 'ADDED' WHEN b.qty IS NULL THEN 'REMOVED' ELSE 'QUANTITY' END AS change_kind,
       a.qty AS old_qty, b.qty AS new_qty
FROM (FROM structures WHERE on_day < {AS_OF}) a
FULL JOIN (FROM structures WHERE on_day = {AS_OF}) b USING (parent_material, component_material)
WHERE a.qty IS DISTINCT FROM b.qty"""

VALIDITY_OVERLAPS = f"""
WITH versions AS (FROM bom_header WHERE bom_status = 'ACTIVE' AND valid_from <= valid_to)
SELECT a.bom_number AS bom_a, b.bom_number AS bom_b, a.parent_material, a.plant, a.bom_usage,
       greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to,
       {AS_OF} BETWEEN overlap_from AND overlap_to AS is_current
FROM versions a JOIN versions b ON a.parent_material = b.parent_material AND a.bom_number < b.bom_number
 AND a.plant IS NOT DISTINCT FROM b.plant AND a.bom_usage IS NOT DISTINCT FROM b.bom_usage
 AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to"""

VALIDITY_GAPS = f"""
SELECT parent_material, plant, bom_usage, covered_to + 1 AS gap_from, valid_from - 1 AS gap_to,
       (gap_to - gap_from + 1)::INT AS gap_days, {AS_OF} BETWEEN gap_from AND gap_to AS is_current
FROM (
    SELECT *, max(valid_to) OVER (
        PARTITION BY parent_material, plant, bom_usage ORDER BY valid_from, bom_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM bom_header WHERE bom_status = 'ACTIVE' AND valid_from <= valid_to)
WHERE valid_from - covered_to > 1"""

SIMILAR_BOMS = f"""
WITH {_LINKS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY parent_material) AS parts FROM links)
SELECT a.parent_material AS parent_a, b.parent_material AS parent_b, count(*) AS shared_components,
       count(*) / (a.parts + b.parts - count(*)) AS similarity
FROM sized a JOIN sized b ON a.component_material = b.component_material AND a.parent_material < b.parent_material
GROUP BY 1, 2, a.parts, b.parts HAVING 10 * count(*) >= 7 * (a.parts + b.parts - count(*))"""

_BOM_COUNTS = f"""(
    SELECT component_material AS material_id, count(DISTINCT bom_number) AS boms FROM {CURRENT_EDGES} GROUP BY 1)"""

OBSOLETE_EXPOSURE = f"""
SELECT material_id, lifecycle_status, coalesce(worth, 0) AS stock_value, coalesce(ordered, 0) AS open_order_value,
       coalesce(boms, 0) AS current_boms, stock_value > 0 AND current_boms = 0 AS write_off_candidate
FROM material_master LEFT JOIN {STOCK_BY_MATERIAL} USING (material_id) LEFT JOIN {_BOM_COUNTS} USING (material_id)
LEFT JOIN (SELECT material_id, {sum_or_zero("open_qty * unit_price_usd")} AS ordered FROM {OPEN_LINES} GROUP BY 1)
USING (material_id)
WHERE lifecycle_status IN {UNAVAILABLE_STATUSES}"""

OBSOLETE_ALTERNATES = f"""
WITH designs AS (
    SELECT upper(trim(article_no, ' ')) AS article, alternates FROM plm_design
    QUALIFY row_number() OVER (
        PARTITION BY article ORDER BY revision DESC NULLS LAST, modified_at DESC, record_id DESC) = 1
), usable AS (
    SELECT DISTINCT article, material_id AS alternate, coalesce(available, 0) AS stock
    FROM (SELECT article, unnest(alternates) AS material_id FROM designs)
    JOIN material_master USING (material_id) LEFT JOIN {STOCK_BY_MATERIAL} USING (material_id)
    WHERE lifecycle_status = 'ACTIVE'
)
SELECT material_id AS component_material, boms AS current_boms, count(alternate) AS usable_alternates,
       first(alternate ORDER BY stock DESC, alternate) AS best_alternate, max(stock) AS alternate_stock
FROM material_master JOIN {_BOM_COUNTS} USING (material_id) LEFT JOIN usable ON article = material_id
WHERE lifecycle_status IN {UNAVAILABLE_STATUSES} GROUP BY ALL"""

UNUSED_MATERIALS = f"""
WITH unexpired AS (
    FROM bom_header h JOIN bom_item USING (bom_number)
    WHERE bom_status = 'ACTIVE' AND h.valid_from <= h.valid_to AND {AS_OF} <= h.valid_to
)
SELECT material_id, material_type, lifecycle_status, mrp_controller, created_date
FROM material_master
ANTI JOIN unexpired made ON made.parent_material = material_id
ANTI JOIN unexpired used ON used.component_material = material_id
ANTI JOIN (FROM {PLACED_LINES} WHERE {AS_OF} - po_date <= 365 OR status = 'OPEN') USING (material_id)
ANTI JOIN (FROM inventory_balance WHERE qty_on_hand != 0 OR {AS_OF} - last_movement_date <= 365) USING (material_id)
WHERE ({AS_OF} - created_date <= 365) IS NOT TRUE"""
