"""Standardize raw master data (column names, numbers, flags, labels, lineage) without dropping or shuffling rows."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.codes import is_allowed, map_codes, parse_flag
from partledger.functions.dates import local_timestamp
from partledger.functions.numbers import parse_number
from partledger.functions.text import record_hash
from partledger.vocabulary import (
    ERP_SYSTEM,
    MATERIAL_TYPE_LABELS,
    PROCUREMENT_TYPE_LABELS,
    VALID_UNITS,
)

# Map ERP column names to the conformed names used by downstream tables.
MATERIAL_COLUMN_MAPPING = {
    "material_id": "mat_id",
    "material_type": "mat_type",
    "lifecycle_status": "status",
    "standard_cost_usd": "std_cost",
    "procurement_type": "proc_type",
    "mrp_controller": "planner",
    "hazmat_flag": "is_hazmat",
    "country_of_origin": "origin_country",
    "batch_tracking": "batch_flag",
}
SUPPLIER_COLUMN_MAPPING = {
    "supplier_id": "sup_id",
    "supplier_name": "sup_name",
    "supplier_site": "site",
    "risk_category": "risk_cat",
    "single_source_flag": "is_single_source",
}

MATERIAL_NUMERIC_COLUMNS = (
    "lead_time_days",
    "lot_size",
    "safety_stock",
    "reorder_point",
    "std_cost",
)

# A change to any of these conformed fields triggers a downstream reload of the material.
TRACKED_FIELDS = ("description", "status", "std_cost", "uom")


def coerce_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given string columns as decimals; non-numeric values become null."""
    return df.withColumns({name: parse_number(name) for name in columns})


def add_lineage(
    df: DataFrame, load_ts: datetime, source_system: str = ERP_SYSTEM
) -> DataFrame:
    """Add source system and load timestamp columns."""
    return df.withColumns(
        {"src_system": F.lit(source_system), "load_ts": local_timestamp(load_ts)}
    )


def conform_materials(materials: DataFrame) -> DataFrame:
    """Rename, cast and label the material master columns. Other columns, such as change feed metadata, pass through."""
    return coerce_numbers(
        materials.withColumnsRenamed(MATERIAL_COLUMN_MAPPING), MATERIAL_NUMERIC_COLUMNS
    ).withColumns(
        {
            "is_hazmat": parse_flag("is_hazmat"),
            "batch_flag": parse_flag("batch_flag", "X"),
            "mat_type_label": map_codes("mat_type", MATERIAL_TYPE_LABELS),
            "proc_type_label": map_codes("proc_type", PROCUREMENT_TYPE_LABELS),
            "uom_is_valid": is_allowed("uom", VALID_UNITS),
        }
    )


def standardize_materials(materials: DataFrame, load_ts: datetime) -> DataFrame:
    """Conform materials, then add lineage columns and a ``record_hash`` of the id and ``TRACKED_FIELDS``."""
    with_lineage = add_lineage(conform_materials(materials), load_ts)
    return with_lineage.withColumn(
        "record_hash", record_hash("mat_id", *TRACKED_FIELDS)
    )


def standardize_suppliers(suppliers: DataFrame, load_ts: datetime) -> DataFrame:
    """Rename supplier columns, parse boolean flags and add lineage, keeping the raw ``certified`` and ``active``."""
    flags = {
        "is_single_source": parse_flag("is_single_source"),
        "is_certified": parse_flag("certified"),
        "is_active": parse_flag("active"),
    }
    return add_lineage(
        suppliers.withColumnsRenamed(SUPPLIER_COLUMN_MAPPING).withColumns(flags),
        load_ts,
    )
