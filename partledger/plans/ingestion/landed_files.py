"""Ingest and profile the CSV files that land between the nightly extracts."""

from pyspark.sql import DataFrame, SparkSession

from partledger.operators import landing
from partledger.plans.ingestion.landing_zone import LandingZone
from partledger.plans.publishing import resolve_output_dir
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import Extracts
from partledger.sources.schemas import INVENTORY_BALANCE, SUPPLIER_MASTER
from partledger.sources.writers import write_json

LANDED_SUPPLIERS = "raw/landed_suppliers"
LANDED_STOCK = "raw/landed_stock"
LOAD_AUDIT = "landing/load_audit"

_LINE_COLUMNS = {"file_name": "string", "line_no": "int"}


def ingest_supplier_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new supplier lines into a raw table as unmodified strings, and quarantine malformed lines."""
    output_dir = resolve_output_dir(spark, output_dir)
    schema = {**_LINE_COLUMNS, **dict.fromkeys(SUPPLIER_MASTER, "string")}
    supplier_table = KeyedTable(
        spark, f"{output_dir}/{LANDED_SUPPLIERS}", schema, landing.LINE_KEY
    )
    LandingZone(spark, output_dir, "supplier_master").load(
        Extracts(spark, data_dir)["landing_line"], accept=supplier_table.insert_new
    )
    return supplier_table.read()


def ingest_stock_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new stock lines into a typed table, with unparseable values as nulls, and quarantine malformed lines."""
    output_dir = resolve_output_dir(spark, output_dir)
    schema = {**_LINE_COLUMNS, **INVENTORY_BALANCE, "bad_cells": "int"}
    stock_table = KeyedTable(
        spark, f"{output_dir}/{LANDED_STOCK}", schema, landing.LINE_KEY
    )
    LandingZone(spark, output_dir, "inventory_balance").load(
        Extracts(spark, data_dir)["landing_line"],
        accept=stock_table.insert_new,
        refine=lambda df: landing.apply_types(df, INVENTORY_BALANCE),
    )
    return stock_table.read()


def extract_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit of each landed file with its accepted, rejected and redelivered line counts and schema drift."""
    schemas = {
        "supplier_master": SUPPLIER_MASTER,
        "inventory_balance": INVENTORY_BALANCE,
    }
    audit = landing.build_load_audit(Extracts(spark, data_dir)["landing_line"], schemas)
    return write_json(audit, f"{resolve_output_dir(spark, output_dir)}/{LOAD_AUDIT}")


def extract_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types from all its values, to reveal numeric columns with invalid data."""
    return landing.infer_types(Extracts(spark, data_dir)["landing_line"])
