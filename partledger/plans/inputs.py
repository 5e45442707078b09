"""Joined views of the source tables, shared as inputs by reports in several domains."""

from datetime import date

from pyspark.sql import DataFrame

from partledger.operators import purchasing
from partledger.operators.bom import costing, structure
from partledger.operators.materials.curation import with_completeness
from partledger.operators.standardize import conform_materials
from partledger.sources.readers import Extracts


def current_edges(tables: Extracts, as_of: date) -> DataFrame:
    """Return the items of all BOMs that are active and valid on ``as_of``."""
    return structure.get_current_edges(tables["bom_header"], tables["bom_item"], as_of)


def production_edges(tables: Extracts, as_of: date) -> DataFrame:
    """Return the items of each parent's production BOM on ``as_of``."""
    return structure.get_production_edges(
        tables["bom_header"], tables["bom_item"], as_of
    )


def get_costed_paths(tables: Extracts, as_of: date, max_depth: int) -> DataFrame:
    """Return the costed explosion of all current BOMs."""
    return costing.build_costed_paths(
        current_edges(tables, as_of), tables["material_master"], max_depth
    )


def get_orders(tables: Extracts) -> tuple[DataFrame, DataFrame]:
    """Return the order headers and lines separately, for operators that reduce one side before the join."""
    return tables["purchase_order_header"], tables["purchase_order_line"]


def placed_lines(tables: Extracts) -> DataFrame:
    """Return the lines of non-cancelled orders, joined to their headers."""
    return purchasing.get_placed_lines(*get_orders(tables))


def open_lines(tables: Extracts) -> DataFrame:
    """Return the lines of open orders with an outstanding quantity, joined to their headers."""
    return purchasing.get_open_lines(*get_orders(tables))


def get_scored_materials(tables: Extracts) -> DataFrame:
    """Return the conformed materials with their completeness score."""
    return with_completeness(conform_materials(tables["material_master"]))
