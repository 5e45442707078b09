"""Build small source tables from rows that specify only the columns relevant to a test."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from partledger.sources.schemas import TABLES, to_ddl

Row = Mapping[str, object]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    TABLES["plm_design"]["spec"]: pa.struct(
        {"unit": pa.string(), "hazardous": pa.bool_(), "weight_kg": pa.float64()}
    ),
}


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table, filling omitted columns with nulls. Dates and decimals may be passed as strings."""
    rows = list(rows)
    assert all(set(row) <= set(schema) for row in rows), "a row names an unknown column"
    arrays = {
        name: pa.array(
            [_coerce_value(row.get(name), data_type) for row in rows],
            _to_arrow_type(data_type),
        )
        for name, data_type in schema.items()
    }
    return pa.table(arrays)


def create_dataframe(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the schema's column order."""
    table = make_arrow_table(
        schema, (dict(zip(schema, row, strict=True)) for row in rows)
    )
    return spark.createDataFrame(table, to_ddl(schema))


def write_tables(folder: Path, **rows: Iterable[Row]) -> str:
    """Write every source table to ``folder`` as Parquet and return the folder path. Tables default to empty."""
    assert set(rows) <= set(TABLES), "unknown table"
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def records(column_names: str, *rows: tuple, **constants: object) -> list[Row]:
    """Build row dicts from tuples and space-separated ``column_names``, adding ``constants`` to each row."""
    return [
        constants | dict(zip(column_names.split(), row, strict=True)) for row in rows
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with decimals, dates and timestamps as strings."""

    def normalize_value(value: object) -> object:
        return str(value) if isinstance(value, (Decimal, date)) else value

    rows = [
        tuple(map(normalize_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def build_bom_tables(*edges: tuple, **item_columns: object) -> dict[str, list[Row]]:
    """Build BOM tables from (parent, component, quantity) edges, with one open-ended production BOM per parent."""
    validity = {"valid_from": "2020-01-01", "valid_to": "9999-12-31"}
    headers = [
        (f"BOM-{parent}", parent) for parent in dict.fromkeys(edge[0] for edge in edges)
    ]
    items = [
        (f"BOM-{parent}", item_number, *rest)
        for item_number, (parent, *rest) in enumerate(edges, 1)
    ]
    return {
        "bom_header": records(
            "bom_number parent_material",
            *headers,
            bom_status="ACTIVE",
            bom_usage="1",
            **validity,
        ),
        "bom_item": records(
            "bom_number item_number component_material quantity",
            *items,
            **validity | item_columns,
        ),
    }


def _to_arrow_type(data_type: str) -> pa.DataType:
    if data_type.startswith("decimal"):
        return pa.decimal128(
            *map(int, data_type.removeprefix("decimal(").removesuffix(")").split(","))
        )
    return _ARROW_TYPES[data_type]


def _coerce_value(value: object, data_type: str) -> object:
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("date", "timestamp_ntz"):
        return (
            date.fromisoformat(value)
            if data_type == "date"
            else datetime.fromisoformat(value)
        )
    return value
