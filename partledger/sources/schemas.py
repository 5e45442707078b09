"""Declared schemas of the source tables, with columns in file order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The five numeric columns stay strings: they hold free-text user input, and quality rules report the raw values.
MATERIAL_MASTER = {
    "material_id": "string",
    "material_type": "string",
    "description": "string",
    "uom": "string",
    "lifecycle_status": "string",
    "lead_time_days": "string",
    "lot_size": "string",
    "safety_stock": "string",
    "reorder_point": "string",
    "standard_cost_usd": "string",
    "procurement_type": "string",
    "mrp_controller": "string",
    "hazmat_flag": "string",
    "country_of_origin": "string",
    "batch_tracking": "string",
    "created_date": "date",
    "last_changed_date": "date",
}

PLANT_MATERIAL_VIEW = {
    "material_id": "string",
    "plant": "string",
    "storage_location": "string",
    "special_procurement": "string",
    "plant_specific_lead_time": "int",
    "plant_status": "string",
}

BOM_HEADER = {
    "bom_number": "string",
    "parent_material": "string",
    "bom_usage": "string",
    "valid_from": "date",
    "valid_to": "date",
    "bom_status": "string",
    "plant": "string",
    "base_quantity": "decimal(13,3)",
    "base_uom": "string",
}

BOM_ITEM = {
    "bom_number": "string",
    "item_number": "int",
    "component_material": "string",
    "quantity": "decimal(13,3)",
    "uom": "string",
    "scrap_factor": "decimal(5,3)",
    "is_phantom": "string",
    "valid_from": "date",
    "valid_to": "date",
}

SUPPLIER_MASTER = {
    "supplier_id": "string",
    "supplier_name": "string",
    "supplier_site": "string",
    "country": "string",
    "tax_id": "string",
    "payment_terms": "string",
    "currency": "string",
    "risk_category": "string",
    "certified": "string",
    "single_source_flag": "string",
    "active": "string",
    "created_date": "date",
}

PURCHASE_ORDER_HEADER = {
    "po_number": "bigint",
    "supplier_id": "string",
    "po_date": "date",
    "plant": "string",
    "currency": "string",
    "status": "string",
}

PURCHASE_ORDER_LINE = {
    "po_number": "bigint",
    "line_number": "int",
    "material_id": "string",
    "quantity_ordered": "int",
    "quantity_received": "int",
    "unit_price_usd": "decimal(13,2)",
    "promised_delivery_date": "date",
    "actual_delivery_date": "date",
    "uom": "string",
}

INVENTORY_BALANCE = {
    "material_id": "string",
    "plant": "string",
    "storage_location": "string",
    "qty_on_hand": "decimal(13,2)",
    "qty_available": "decimal(13,2)",
    "qty_blocked": "decimal(13,2)",
    "qty_qc_hold": "decimal(13,2)",
    "unit_value_usd": "decimal(13,2)",
    "total_value_usd": "decimal(18,2)",
    "last_movement_date": "date",
    "snapshot_date": "date",
}

MATERIAL_CHANGE = {
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    "extracted_at": "timestamp_ntz",
    **MATERIAL_MASTER,
}

PLM_DESIGN = {
    "record_id": "bigint",
    "article_no": "string",
    "revision": "int",
    "title": "string",
    "maturity": "string",
    "spec": "struct<unit:string,hazardous:boolean,weight_kg:double>",
    "alternates": "array<string>",
    "modified_at": "timestamp_ntz",
}

LANDING_LINE = {
    "file_name": "string",
    "line_no": "int",
    "source_table": "string",
    "landed_at": "timestamp_ntz",
    "line_text": "string",
}

# The tables that the ERP exports every night.
ERP_EXTRACTS: Mapping[str, Columns] = {
    "material_master": MATERIAL_MASTER,
    "plant_material_view": PLANT_MATERIAL_VIEW,
    "bom_header": BOM_HEADER,
    "bom_item": BOM_ITEM,
    "supplier_master": SUPPLIER_MASTER,
    "purchase_order_header": PURCHASE_ORDER_HEADER,
    "purchase_order_line": PURCHASE_ORDER_LINE,
    "inventory_balance": INVENTORY_BALANCE,
}

TABLES: Mapping[str, Columns] = {
    **ERP_EXTRACTS,
    "inventory_history": INVENTORY_BALANCE,
    "material_change": MATERIAL_CHANGE,
    "plm_design": PLM_DESIGN,
    "landing_line": LANDING_LINE,
}


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
