"""Pieces of DuckDB SQL that the cross-check statements of several areas share.

The statements read the source tables as views of their names and assume the default run parameters. They are written
the plainest way, without regard to scale, and repeat code lists on purpose, so that they check the library's.
"""

AS_OF = "DATE '2024-12-31'"
RUN_TS = "TIMESTAMP '2024-12-31 00:00:00'"
UNAVAILABLE_STATUSES = "('OBSOLETE', 'BLOCKED', 'DISCONTINUED')"
VALID_UNITS = (
    "('EA', 'KG', 'L', 'M', 'PC', 'SET', 'BOX', 'G', 'ML', 'FT', 'LB', 'TON', 'ROL')"
)

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_WORD_CHARS = r"\pL\pM\p{Nd}\p{Pc}"


def parse_number(text: str, data_type: str = "DECIMAL(13,2)") -> str:
    """The value of number text, or null."""
    trimmed = f"trim({text}, ' ')"
    is_numeric = rf"regexp_full_match({trimmed}, '[+-]?[0-9]+(\.[0-9]+)?')"
    return f"(CASE WHEN {is_numeric} THEN TRY_CAST({trimmed} AS {data_type}) END)"


def day(text: str) -> str:
    """The day that the text names exactly, or null."""
    is_day = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    return f"(CASE WHEN {is_day} THEN TRY_CAST({text} AS DATE) END)"


def is_blank(text: str) -> str:
    """Whether the text is null, empty or only spaces."""
    return f"(coalesce(trim({text}, ' '), '') = '')"


def has_non_whitespace(text: str) -> str:
    """Whether the text holds anything but white space."""
    return f"coalesce(regexp_matches({text}, '[^{_WHITESPACE_CHARS}]'), false)"


def sum_or_zero(value: str, data_type: str = "DECIMAL(38,2)") -> str:
    """The sum, or 0 without values."""
    return f"coalesce(sum({value}), 0)::{data_type}"


def percent(part: str, whole: str) -> str:
    """A percentage to one decimal, halves up."""
    return f"(floor((1000 * ({part}))::DOUBLE / nullif({whole}, 0) + 0.5) / 10)"


def aging_bucket(days: str) -> str:
    """The label of a stock age."""
    return f"""(CASE WHEN {days} <= 30 THEN '0-30 days' WHEN {days} <= 90 THEN '31-90 days'
        WHEN {days} <= 180 THEN '91-180 days' WHEN {days} <= 365 THEN '181-365 days'
        ELSE '365+ days (excess/obsolete risk)' END)"""


def upper(text: str) -> str:
    """Upper case in which the sharp s becomes SS."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def rank_suppliers_by_dedup_key(
    source: str = "supplier_master", group: str = "dedup_key"
) -> str:
    """The supplier records with their normalized name, key, rank in their group and golden record."""
    spaced = f"trim(regexp_replace({upper('supplier_name')}, '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
    return f"""(
    SELECT *, (row_number() OVER by_age)::INT AS dedup_rank, first_value(supplier_id) OVER by_age AS golden_sup_id
    FROM (
        SELECT *, name_normalized || '|' || coalesce(country, '') AS dedup_key
        FROM (
            SELECT *, array_to_string(list_transform(
                regexp_extract_all({spaced}, '[{_WORD_CHARS}]+|[^{_WORD_CHARS}]+'),
                lambda word: CASE word WHEN 'CORPORATION' THEN 'CORP' WHEN 'SUPPLIES' THEN 'SUPPLY' ELSE word END
            ), '') AS name_normalized
            FROM {source}))
    WINDOW by_age AS (
        PARTITION BY {group}, CASE WHEN dedup_key IS NULL THEN supplier_id END
        ORDER BY created_date NULLS LAST, supplier_id))"""


TYPE_LABEL = """(CASE material_type WHEN 'ROH' THEN 'Raw Material' WHEN 'HALB' THEN 'Semi-Finished'
    WHEN 'FERT' THEN 'Finished Good' WHEN 'VERP' THEN 'Packaging' WHEN 'HIBE' THEN 'MRO' ELSE 'Unknown' END)"""

POPULATED_FIELDS = f"""({has_non_whitespace("description")}::INT + {has_non_whitespace("uom")}::INT + {has_non_whitespace("mrp_controller")}::INT
    + ({parse_number("lead_time_days")} IS NOT NULL)::INT + ({parse_number("lot_size")} IS NOT NULL)::INT
    + ({parse_number("standard_cost_usd")} IS NOT NULL)::INT)"""

COMPLETENESS = percent(POPULATED_FIELDS, "6")

CURRENT_EDGES = f"""(
    SELECT h.parent_material, h.plant, i.* FROM bom_header h JOIN bom_item i USING (bom_number)
    WHERE h.bom_status = 'ACTIVE' AND h.valid_from <= {AS_OF} AND {AS_OF} <= h.valid_to)"""

PLACED_LINES = """(
    SELECT * FROM purchase_order_line JOIN purchase_order_header USING (po_number)
    WHERE status IS DISTINCT FROM 'CANCELLED')"""

OPEN_LINES = """(
    SELECT *, greatest(coalesce(quantity_ordered, 0)::BIGINT - coalesce(quantity_received, 0), 0) AS open_qty
    FROM purchase_order_line JOIN purchase_order_header USING (po_number) WHERE status = 'OPEN')"""

STOCK_BY_MATERIAL = f"""(
    SELECT material_id, {sum_or_zero("qty_available")} AS available, {sum_or_zero("total_value_usd")} AS worth
    FROM inventory_balance GROUP BY ALL)"""

LINE_VALUE = "(quantity_ordered * unit_price_usd::DECIMAL(26,2))"
ON_TIME_LINES = "count(*) FILTER (actual_delivery_date <= promised_delivery_date)"
OTD_PCT = percent(ON_TIME_LINES, "count(actual_delivery_date)")
