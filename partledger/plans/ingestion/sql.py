"""DuckDB reference queries that the tests use to verify the ingestion results."""

from partledger.plans.sql import day, parse_number
from partledger.sources.schemas import INVENTORY_BALANCE, SUPPLIER_MASTER

_CSV_FIELD_PATTERN = """(?:[^",]*|"(?:[^"]|"")*")"""

_LINES_CTE = f"""
WITH lines AS (
    SELECT *, CASE WHEN line_text != '' AND regexp_full_match(',' || line_text, '(?:,{_CSV_FIELD_PATTERN})+') THEN list_transform(
        regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    ) END AS fields
    FROM (SELECT *, count(*) AS deliveries FROM landing_line GROUP BY ALL)
), headed AS (
    SELECT l.*, h.fields AS names, coalesce(l.line_no != 1 AND len(l.fields) = len(h.fields), false) AS accepted
    FROM lines l LEFT JOIN (FROM lines WHERE line_no = 1) h USING (source_table, file_name)
)"""


def _cells(table: str, schema: dict[str, str]) -> str:
    select_list = ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in schema
    )
    return f"""({_LINES_CTE}
    SELECT landed_at, file_name, line_no, {select_list} FROM headed WHERE accepted AND source_table = '{table}')"""


_TYPED_STOCK_COLUMNS = {
    name: day(f"trim({name}, ' ')") if dtype == "date" else parse_number(name, dtype)
    for name, dtype in INVENTORY_BALANCE.items()
    if dtype != "string"
}

LANDED_SUPPLIERS = _cells("supplier_master", SUPPLIER_MASTER)

LANDED_STOCK = f"""(
SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _TYPED_STOCK_COLUMNS.items())}),
       {" + ".join(f"({name} IS NOT NULL AND {expr} IS NULL)::INT" for name, expr in _TYPED_STOCK_COLUMNS.items())} AS bad_cells
FROM {_cells("inventory_balance", INVENTORY_BALANCE)})"""

INGESTED_SUPPLIERS = f"SELECT * EXCLUDE (landed_at) FROM {LANDED_SUPPLIERS}"
INGESTED_STOCK = f"SELECT * EXCLUDE (landed_at) FROM {LANDED_STOCK}"

LOAD_AUDIT = f"""{_LINES_CTE},
files AS (
    SELECT source_table, file_name, count(*) FILTER (accepted) AS accepted_lines,
           count(*) FILTER (line_no != 1 AND line_text != '' AND NOT accepted) AS rejected_lines,
           count(*) FILTER (line_no != 1 AND coalesce(line_text, '') = '') AS empty_lines,
           sum(deliveries - 1)::BIGINT AS repeated_lines, list_distinct(coalesce(any_value(names), [])) AS found,
           if(source_table = 'supplier_master', {list(SUPPLIER_MASTER)}, {list(INVENTORY_BALANCE)}) AS expected
    FROM headed WHERE source_table IN ('supplier_master', 'inventory_balance') GROUP BY 1, 2
)
SELECT * EXCLUDE (found, expected),
       array_to_string(list_sort(list_filter(expected, lambda n: NOT list_contains(found, n))), ',') AS missing_columns,
       array_to_string(list_sort(list_filter(found, lambda n: NOT list_contains(expected, n))), ',') AS extra_columns
FROM files"""

INFERRED_TYPES = rf"""{_LINES_CTE},
cells AS (
    SELECT source_table, file_name, column_name,
           if(accepted, nullif(trim(fields[list_position(names, column_name)], ' '), ''), NULL) AS cell
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headed) WHERE column_name != ''
)
SELECT source_table, file_name, column_name, count(cell) AS filled_cells,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            WHEN count({day("cell")}) = count(cell) THEN 'date' ELSE 'string' END AS inferred_type
FROM cells GROUP BY 1, 2, 3"""
