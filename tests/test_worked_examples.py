"""Test reports on small inputs against hand-calculated results. All materials and companies are fictional."""

import pytest

from partledger.catalog import PLANS
from partledger.operators.quality.profiling import compute_control_totals
from partledger.sources.schemas import SUPPLIER_MASTER
from tests.support.tables import build_bom_tables, create_dataframe, records, values

OLDEST_AGE_BUCKET = "365+ days (excess/obsolete risk)"
MODIFIED_AT_FIELD = {"modified_at": "2024-01-01 00:00:00"}


@pytest.fixture
def report(spark, given):
    """Run a named report on tables passed as keyword arguments and return the sorted values of some or all columns."""
    return lambda name, *columns, **tables: values(
        PLANS[name](spark, given(**tables)), *columns
    )


def build_supplier_file_rows(file_name, *lines):
    """Build landing_line rows for a supplier file. Some input lines are intentionally malformed."""
    metadata = {
        "file_name": file_name,
        "source_table": "supplier_master",
        "landed_at": "2025-01-01 00:00:00",
    }
    return records("line_no line_text", *enumerate(lines, 1), **metadata)


def test_aging_flags_at_boundary_values(report):
    stock = [
        ("A", "2024-07-04", 9000),
        ("B", "2024-07-03", 5000),
        ("C", "2024-07-03", "5000.01"),
        ("D", "2024-01-01", None),
        ("E", "2023-12-31", 9000),
        ("F", None, 9000),
        ("G", "2025-01-02", 9000),
    ]
    assert report(
        "inventory_aging_mart",
        *[
            "material_id",
            "mat_id",
            "days_since_movement",
            "aging_bucket",
            "excess_risk_flag",
            "high_value_no_move",
        ],
        material_master=[{"material_id": "A", "uom": "invalid"}],
        inventory_balance=records(
            "material_id last_movement_date total_value_usd", *stock
        ),
    ) == [
        ("A", "A", 180, "91-180 days", False, False),
        ("B", None, 181, "181-365 days", False, False),
        ("C", None, 181, "181-365 days", False, True),
        ("D", None, 365, "181-365 days", False, False),
        ("E", None, 366, OLDEST_AGE_BUCKET, True, True),
        ("F", None, None, OLDEST_AGE_BUCKET, False, False),
        ("G", None, -2, "0-30 days", False, False),
    ]


def test_bucket_migration(report):
    columns = "material_id last_movement_date total_value_usd"
    previous_snapshot = [
        ("A", "2024-01-01", 10),
        ("A", "2024-09-20", 5),
        ("B", None, 7),
        (None, None, 99),
    ]
    current_snapshot = [("A", "2024-09-20", 12), ("C", "2024-12-30", None)]
    assert report(
        "inventory_bucket_migration",
        inventory_history=records(
            columns, *previous_snapshot, plant="P", snapshot_date="2024-09-30"
        ),
        inventory_balance=records(
            columns, *current_snapshot, plant="P", snapshot_date="2024-12-31"
        ),
    ) == [
        ("2024-09-30", "2024-12-31", "0-30 days", "91-180 days", 1, "15.00", "12.00"),
        ("2024-09-30", "2024-12-31", OLDEST_AGE_BUCKET, "GONE", 1, "7.00", "0.00"),
        ("2024-09-30", "2024-12-31", "NEW", "0-30 days", 1, "0.00", "0.00"),
    ]


def build_two_bom_versions(*items):
    """Build BOM tables for product P with one version valid through June 2024 and another from October 2024."""
    versions = [
        ("OLD", "2023-01-01", "2024-06-30"),
        ("NEW", "2024-10-01", "9999-12-31"),
    ]
    return {
        "bom_header": records(
            "bom_number valid_from valid_to",
            *versions,
            parent_material="P",
            bom_status="ACTIVE",
        ),
        "bom_item": records("bom_number component_material quantity", *items),
    }


def test_quarterly_cost_change_is_null_after_gap(report):
    assert report(
        "bom_cost_by_quarter",
        material_master=records(
            "material_id standard_cost_usd", ("A", "0.05"), ("B", "TBD")
        ),
        **build_two_bom_versions(
            ("OLD", "A", "0.1"),
            ("OLD", "A", "0.1"),
            ("NEW", "A", 3),
            ("NEW", "B", 1),
            ("NEW", None, 1),
        ),
    ) == [
        ("2024-03-31", "P", 1, "0.02", None),
        ("2024-06-30", "P", 1, "0.02", "0.00"),
        ("2024-12-31", "P", 2, "0.15", None),
    ]


def test_structure_changes(report):
    old_items = [
        ("OLD", "SAME", 1),
        ("OLD", "SAME", 1),
        ("OLD", "MORE", 1),
        ("OLD", "GONE", None),
    ]
    new_items = [("NEW", "SAME", 2), ("NEW", "MORE", 4), ("NEW", "IN", 0)]
    assert report(
        "bom_structure_changes", **build_two_bom_versions(*old_items, *new_items)
    ) == [
        ("P", "GONE", "REMOVED", "0.000", None),
        ("P", "IN", "ADDED", None, "0.000"),
        ("P", "MORE", "QUANTITY", "1.000", "4.000"),
    ]


CYCLIC_BOM_TABLES = build_bom_tables(
    ("F", "A", 1),
    ("F", "X", 1),
    ("A", "G", 1),
    ("G", "A", 1),
    ("G", "X", 1),
    ("G", "X", 2),
    ("S", "S", 1),
)


def test_where_used_does_not_count_material_as_its_own_ancestor(report):
    finished_goods = records(
        "material_id", ("F",), ("G",), ("S",), material_type="FERT"
    )
    assert report(
        "bom_where_used_closure", material_master=finished_goods, **CYCLIC_BOM_TABLES
    ) == [
        ("A", 2, 2, 2, 1),
        ("G", 1, 2, 1, 2),
        ("S", 0, 0, 0, None),
        ("X", 2, 3, 2, 1),
    ]


def test_low_level_codes_exclude_cyclic_edges(report):
    assert report("bom_low_level_codes", **CYCLIC_BOM_TABLES) == [
        ("A", 1, 0, True),
        ("F", 0, 1, False),
        ("G", 0, 1, True),
        ("S", 0, 0, True),
        ("X", 1, 0, False),
    ]


def test_buildable_quantity(report):
    tables = build_bom_tables(
        ("P", "A", "0.1"),
        ("P", "B", 1),
        ("P", "B", 1),
        ("P", "C", 0),
        ("Q", "A", 1),
        ("Q", "C", 1),
    )
    stock = [
        ("A", "HERE", "0.3"),
        ("B", "HERE", 7),
        ("C", "HERE", -4),
        ("C", "THERE", 50),
    ]
    assert report(
        "bom_buildable_quantity",
        bom_header=[header | {"plant": "HERE"} for header in tables["bom_header"]],
        bom_item=tables["bom_item"],
        inventory_balance=records("material_id plant qty_available", *stock),
    ) == [("BOM-P", "P", "HERE", 3, "A", 0), ("BOM-Q", "Q", "HERE", 0, "A", 2)]


def test_exposure_counts_path_once_with_multiple_risky_suppliers(report):
    suppliers = records("supplier_id active", ("S1", "Y"), ("S2", "Y"), ("S3", "N"))
    orders = [
        (1, "S1", None),
        (2, "S2", "OPEN"),
        (3, "S3", "OPEN"),
        (4, "S1", "CANCELLED"),
    ]
    assert report(
        "risky_supplier_product_exposure",
        material_master=records(
            "material_id standard_cost_usd", ("SUB", "10"), ("A", "1.5"), ("B", "100")
        ),
        supplier_master=[
            row | {"single_source_flag": "Y", "risk_category": "HIGH"}
            for row in suppliers
        ],
        purchase_order_header=records("po_number supplier_id status", *orders),
        purchase_order_line=records(
            "po_number material_id", (1, "A"), (1, "A"), (2, "A"), (3, "B"), (4, "B")
        ),
        **build_bom_tables(
            ("P", "SUB", 2), ("P", "B", 1), ("SUB", "A", 3), ("Q", "B", 1)
        ),
    ) == [("P", 1, 2, "9.00", "129.00"), ("SUB", 1, 2, "4.50", "4.50")]


def test_obsolete_exposure(report):
    lines = [(1, "A", 10, 4), (1, "A", 1, 5), (1, "A", 1, None), (2, "A", 99, 0)]
    columns = "po_number material_id quantity_ordered quantity_received"
    assert report(
        "obsolete_material_exposure",
        material_master=records(
            "material_id lifecycle_status",
            ("A", "OBSOLETE"),
            ("B", "BLOCKED"),
            ("C", "ACTIVE"),
        ),
        inventory_balance=records(
            "material_id total_value_usd", ("A", 5), ("A", 5), ("B", 8), ("B", None)
        ),
        purchase_order_header=records("po_number status", (1, "OPEN"), (2, "CLOSED")),
        purchase_order_line=records(columns, *lines, unit_price_usd=2),
        **build_bom_tables(("P", "B", 1), ("P", "B", 1)),
    ) == [
        ("A", "OBSOLETE", "10.00", "14.00", 0, True),
        ("B", "BLOCKED", "8.00", "0.00", 1, False),
    ]


def test_alternates_use_latest_design_revision(report):
    statuses = [
        ("OLD", "OBSOLETE"),
        ("LONE", "BLOCKED"),
        *[(material_id, "ACTIVE") for material_id in "ABCD"],
    ]
    designs = [
        (1, " old ", 2, ["C", "B", "B", "A", "LONE", "unknown"]),
        (2, "OLD", 1, ["D"]),
    ]
    assert report(
        "obsolete_component_alternates",
        material_master=records("material_id lifecycle_status", *statuses),
        plm_design=records(
            "record_id article_no revision alternates", *designs, **MODIFIED_AT_FIELD
        ),
        inventory_balance=records(
            "material_id qty_available", ("B", 2), ("B", 2), ("C", 4), ("D", 90)
        ),
        **build_bom_tables(("P", "OLD", 1), ("Q", "OLD", 1), ("Q", "LONE", 1)),
    ) == [("LONE", 1, 0, None, None), ("OLD", 2, 3, "B", "4.00")]


TABLES_WITH_VIOLATIONS = {
    "material_master": records(
        "material_id description uom mrp_controller",
        ("A", None, "bad", " M1 "),
        ("B", None, "EA", "M1"),
        ("C", None, "EA", "M1"),
        ("D", "nut", "bad", " "),
        ("E", "bolt", "EA", "M1"),
    ),
    "plant_material_view": records(
        "material_id plant", ("A", "P1"), ("A", "P1"), ("A", "P2"), ("B", "P1")
    ),
    "inventory_balance": records(
        "material_id plant total_value_usd", ("C", "P1", 30), ("ghost", "P2", 1)
    ),
    "supplier_master": [{"supplier_id": "S", "active": "Y", "tax_id": "T-1"}],
}


def test_material_violation_counts_once_per_plant(report):
    assert report("dq_scorecard_by_plant", **TABLES_WITH_VIOLATIONS) == [
        (None, "Material", 1, 1, 0, 2),
        (None, "Supplier", 0, 1, 0, 1),
        ("P1", "Material", 1, 2, 0, 3),
        ("P2", "Inventory", 1, 0, 0, 1),
        ("P2", "Material", 1, 1, 0, 2),
    ]


def test_worklist_ranks_by_severity_then_stock_value(report):
    assert report("dq_steward_worklist", **TABLES_WITH_VIOLATIONS) == [
        ("M1", 1, "A", 1, 1, 0, "MAT-001,MAT-002", "0.00"),
        ("M1", 2, "C", 0, 1, 0, "MAT-001", "30.00"),
        ("M1", 3, "B", 0, 1, 0, "MAT-001", "0.00"),
        ("UNASSIGNED", 1, "D", 1, 0, 0, "MAT-002", "0.00"),
    ]


def test_referential_integrity(report):
    stock = records("material_id", ("A",), ("A ",), ("A ",), ("",), (None,))
    rows = report(
        "dq_referential_integrity",
        material_master=[{"material_id": "A"}],
        inventory_balance=stock,
    )
    assert ("inventory_balance", "material_id", "material_master", 5, 1, 3, 2) in rows
    assert [row[3:] for row in rows if row[0] != "inventory_balance"] == [
        (0, 0, 0, 0)
    ] * 7


def test_repeated_keys_distinguish_exact_duplicates_from_conflicts(report):
    assert report(
        "dq_repeated_keys",
        purchase_order_line=records(
            "line_number uom", (1, "EA"), (1, "EA"), (1, None), (2, "EA"), po_number=7
        ),
        inventory_balance=records(
            "material_id storage_location", (None, "L"), (None, "L"), ("", "L")
        ),
    ) == [
        ("inventory_balance", None, None, "L", 2, 1, False),
        ("purchase_order_line", "7", "1", None, 3, 2, True),
    ]


def test_stock_reconciliation_tolerates_one_cent(report):
    stock = [
        ("0.5", "0.49", "0.05", "0.04"),
        ("0.5", "0.48", "0.05", "0.01"),
        (2, None, 3, 16),
    ]
    columns = "qty_on_hand qty_available unit_value_usd total_value_usd"
    rows = records(columns, *stock, qty_blocked=0, qty_qc_hold=0)
    assert report("dq_stock_reconciliation", inventory_balance=rows) == [
        (None, 3, 1, 1, 2, "10.02")
    ]


def test_erp_plm_reconciliation_ignores_case_and_surrounding_spaces(report):
    designs = [
        (1, " a ", 2, "BOLT", "Held", {"unit": " kg"}),
        (2, "A", None, "nut", "Released", {"unit": "EA"}),
        (3, "z", 1, "washer", "Draft", None),
    ]
    assert report(
        "reconcile_erp_with_plm",
        material_master=records(
            "material_id description uom", ("A", " bolt ", "ea"), ("B", "x", "EA")
        ),
        plm_design=records(
            "record_id article_no revision title maturity spec",
            *designs,
            **MODIFIED_AT_FIELD,
        ),
    ) == [
        ("A", "status", None, "BLOCKED"),
        ("A", "uom", "ea", "KG"),
        ("Z", "mat_id", None, "Z"),
    ]


def test_survivorship_fills_fields_only_within_same_name_and_country(report):
    suppliers = [
        ("S1", "Acme Corp", "", "T-1", None, "Y", None),
        ("S2", "acme  corporation", None, " ", "N30", "N", "2020-01-01"),
        ("S3", "Acme|US", None, None, None, "N", "2019-01-01"),
        ("S4", "Acme", "US|", "T-4", None, "N", "2020-01-01"),
    ]
    columns = (
        "supplier_id supplier_name country tax_id payment_terms active created_date"
    )
    assert report(
        "supplier_survivorship", supplier_master=records(columns, *suppliers)
    ) == [
        ("S2", "acme  corporation", 2, "T-1", "N30", None, True, 1),
        ("S3", "Acme|US", 1, None, None, None, False, 0),
        ("S4", "Acme", 1, "T-4", None, None, False, 0),
    ]


def test_otd_trend_rolling_window_uses_calendar_months(report):
    lines = [
        ("2024-01-31", "2024-01-31"),
        ("2024-01-31", "2024-02-01"),
        ("2024-03-01", "2024-02-20"),
        ("2024-04-10", "2024-04-11"),
        ("2024-05-01", None),
    ]
    assert report(
        "supplier_otd_monthly_trend",
        purchase_order_header=[{"po_number": 1, "supplier_id": "S"}],
        purchase_order_line=records(
            "promised_delivery_date actual_delivery_date", *lines, po_number=1
        ),
    ) == [
        ("S", "2024-01-01", 2, 1, 50.0, None, 50.0),
        ("S", "2024-03-01", 1, 1, 100.0, 50.0, 66.7),
        ("S", "2024-04-01", 1, 0, 0.0, 100.0, 50.0),
    ]


def test_plant_lead_time_takes_precedence_over_material_master(report):
    lead_times = {"A": [1, 4, 5, 9, -1], "B": [2, 3, 3], "C": [0, 0, 0], "D": [1, 1]}
    lines = [
        (material, f"2024-01-{10 + days:02d}")
        for material, durations in lead_times.items()
        for days in durations
    ]
    assert report(
        "lead_time_accuracy",
        material_master=records(
            "material_id lead_time_days",
            ("A", "30"),
            ("B", "2.5"),
            ("C", "TBD"),
            ("D", "1"),
        ),
        plant_material_view=records(
            "plant_specific_lead_time", (2,), (5,), material_id="A", plant="P"
        ),
        purchase_order_header=[{"po_number": 1, "po_date": "2024-01-10", "plant": "P"}],
        purchase_order_line=records(
            "material_id actual_delivery_date", *lines, po_number=1
        ),
    ) == [
        ("A", "P", 4, 4.5, "5.00", 1),
        ("B", "P", 3, 3.0, "2.50", 2),
        ("C", "P", 3, 0.0, None, None),
    ]


def test_price_variance(report):
    lines = [
        (1, "A", 2, 3),
        (1, "A", 1, "1.5"),
        (1, "A", 0, 9),
        (1, "A", 5, -1),
        (2, "A", 1, 2),
        (2, "B", 1, 7),
    ]
    assert report(
        "purchase_price_variance",
        material_master=records(
            "material_id standard_cost_usd", ("A", "2"), ("B", "12,5")
        ),
        purchase_order_header=records(
            "po_number po_date", (1, "2024-03-31"), (2, "2024-04-01")
        ),
        purchase_order_line=records(
            "po_number material_id quantity_ordered unit_price_usd", *lines
        ),
    ) == [
        ("A", "2024-01-01", 3, "7.50", "1.50", "3.00", "2.00", "1.50"),
        ("A", "2024-04-01", 1, "2.00", "2.00", "2.00", "2.00", "0.00"),
        ("B", "2024-04-01", 1, "7.00", "7.00", "7.00", None, None),
    ]


def test_orders_use_material_status_as_of_start_of_order_date(report):
    changes = [
        (1, "U", "2024-01-01 09:00:00", "BLOCKED"),
        (2, "U", "2024-01-02 00:00:00", "ACTIVE"),
        (3, "D", "2024-01-03 23:59:59", None),
    ]
    days = range(1, 5)
    assert report(
        "orders_against_material_history",
        *["po_number", "status_at_order", "change_id", "line_value"],
        material_change=records(
            "change_id change_type changed_at lifecycle_status",
            *changes * 2,
            material_id="A",
        ),
        purchase_order_header=records(
            "po_number po_date", *[(day, f"2024-01-0{day}") for day in days]
        ),
        purchase_order_line=records(
            "po_number",
            *zip(days),
            material_id="A",
            quantity_ordered=3,
            unit_price_usd="1.5",
        ),
    ) == [(2, "BLOCKED", 1, "4.50"), (4, "DELETED", 3, "4.50")]


def test_load_audit_reports_line_counts_and_schema_drift(report):
    header = ",".join(
        name for name in [*SUPPLIER_MASTER, "fax"] if name not in ("tax_id", "active")
    )
    lines = build_supplier_file_rows(
        "a.csv",
        header,
        "S1" + "," * 10,
        '"S,2"' + "," * 10,
        "S3,too short",
        '"S4' + "," * 10,
        "",
        None,
    )
    assert report("extract_load_audit", landing_line=lines + lines[1:2]) == [
        ("supplier_master", "a.csv", 2, 2, 2, 1, "active,tax_id", "fax")
    ]


def test_single_nonconforming_value_widens_inferred_type(report):
    lines = build_supplier_file_rows(
        "a.csv",
        "a,b,c,d,e,a",
        "+1,1,2024-02-29,2024-02-29, ,x",
        '" 2 ",2.5,,2023-02-29,,x',
        "junk,short",
    )
    assert report(
        "extract_type_inference",
        "column_name",
        "filled_cells",
        "inferred_type",
        landing_line=lines * 2,
    ) == [
        ("a", 2, "integer"),
        ("b", 2, "decimal"),
        ("c", 1, "date"),
        ("d", 2, "string"),
        ("e", 0, "empty"),
    ]


def test_control_totals_sum_amounts_but_not_identifiers(spark):
    schema = {
        "po_number": "bigint",
        "note": "string",
        "price": "decimal(13,2)",
        "day": "date",
    }
    df = create_dataframe(
        spark, schema, [(7, "größe", "1.25", None), (8, None, "-3", "2024-01-01")]
    )
    assert values(compute_control_totals({"lines": df})) == [
        ("lines", "day", 2, 1, None, None),
        ("lines", "note", 2, 1, 5, None),
        ("lines", "po_number", 2, 0, None, None),
        ("lines", "price", 2, 0, None, "-1.750"),
    ]
