"""Material, supplier and inventory tests on small, hand-checkable datasets. Companies and tax IDs are fictional."""

from partledger.operators.groups import MAX_GROUP_ROWS_SETTING
from partledger.operators.suppliers.delivery import rank_worst_first
from partledger.plans.curation import stages
from partledger.plans.inventory import reports as inventory
from partledger.plans.purchasing import delivery, spend
from partledger.plans.suppliers import records as suppliers
from partledger.plans.suppliers.sql import DUPLICATE_CANDIDATES
from tests.support.comparison import assert_matches_sql
from tests.support.plans import get_physical_plan
from tests.support.tables import records, values


def test_completeness_counts_invalid_units_and_zeros_as_populated(spark, given):
    rows = [("A", "bolt", "0"), ("B", "\t", "0"), ("C", None, "TBD")]
    populated_fields = {
        "uom": "EA",
        "mrp_controller": "K1",
        "lot_size": "1",
        "standard_cost_usd": "0",
    }
    materials = records(
        "material_id description lead_time_days",
        *rows,
        **populated_fields,
        lifecycle_status="ACTIVE",
    )
    tables = given(material_master=materials)
    curated_df = stages.curated_materials(spark, tables)
    assert values(curated_df, "mat_id", "completeness_score") == [
        ("A", 100.0),
        ("B", 83.3),
        ("C", 66.7),
    ]
    assert values(stages.curation_exceptions(spark, tables), "entity_id", "detail") == [
        ("C", "Completeness score 66.7% below 70% threshold")
    ]
    plant_and_stock_metrics = values(
        curated_df,
        "plant_count",
        "plants",
        "total_qty_on_hand",
        "plant_inventory_count",
    )
    assert set(plant_and_stock_metrics) == {(0, None, "0.00", None)}


def test_supplier_dedup_matches_on_name_and_country_and_skips_null_names(spark, given):
    rows = [
        ("S1", "Acme Corp", "US"),
        ("S2", "acme  corporation", "US"),
        ("S3", "Acme Corp", "DE"),
        ("S4", "Acme Corp.", "US"),
        ("S5", None, "US"),
        ("S6", None, "US"),
    ]
    tables = given(supplier_master=records("supplier_id supplier_name country", *rows))
    assert values(
        suppliers.supplier_duplicate_candidates(spark, tables), "sup_id", "dedup_rank"
    ) == [("S2", 2)]
    assert suppliers.golden_suppliers(spark, tables).count() == 5


def test_dedup_rank_is_unchanged_when_groups_are_split(spark, awkward_dir, configure):
    configure(MAX_GROUP_ROWS_SETTING, 1)
    candidates_df = suppliers.supplier_duplicate_candidates(spark, awkward_dir)
    assert_matches_sql(candidates_df, awkward_dir, DUPLICATE_CANDIDATES)


def test_suppliers_are_clustered_transitively_by_name_and_tax_id(spark, given):
    rows = [
        ("S1", "Acme", "t-1", None),
        ("S2", "Borg", "T1", "2021-01-01"),
        ("S3", "borg", "T2", "2020-01-01"),
        ("S4", " ", "-", "2019-01-01"),
        ("S5", " ", "-", "2019-01-01"),
    ]
    tables = given(
        supplier_master=records("supplier_id supplier_name tax_id created_date", *rows)
    )
    clusters = values(suppliers.supplier_entity_clusters(spark, tables))
    assert clusters == [
        ("S1", "S3", 3),
        ("S2", "S3", 3),
        ("S3", "S3", 3),
        ("S4", "S4", 1),
        ("S5", "S5", 1),
    ]


def test_undelivered_lines_are_excluded_or_late_depending_on_otd_measure(spark, given):
    delivery_dates = [("2024-01-09",), ("2024-01-10",), ("2024-01-11",), (None,)]
    line_defaults = {
        "po_number": 1,
        "line_number": 1,
        "promised_delivery_date": "2024-01-10",
    }
    tables = given(
        supplier_master=[{"supplier_id": "S1"}],
        purchase_order_header=[{"po_number": 1, "supplier_id": "S1"}],
        purchase_order_line=records(
            "actual_delivery_date", *delivery_dates, **line_defaults
        ),
    )
    assert values(delivery.supplier_otd_ranking(spark, tables)) == [
        ("S1", None, None, 4, 2, 1, 66.7, 50.0, 1)
    ]
    all_lines_otd_df = delivery.supplier_otd_worst_ten(
        spark, tables, measure="otd_pct_all_lines"
    )
    assert values(all_lines_otd_df, "position", "otd_pct_all_lines") == [(1, 50.0)]


def test_ranking_sorts_nulls_first_and_leaves_gaps_after_ties(spark):
    ranked_df = rank_worst_first(
        spark.sql("SELECT explode(array(NULL, 0D, 50D, 50D, 100D)) AS otd_pct")
    )
    assert values(ranked_df) == [(None, 1), (0.0, 2), (50.0, 3), (50.0, 3), (100.0, 5)]


def test_abc_class_uses_cumulative_share_of_preceding_materials(spark, given):
    rows = [("A", 80), ("B", 10), ("C", 5), ("D", 5), ("E", 0), (None, 500)]
    tables = given(
        inventory_balance=records(
            "material_id total_value_usd", *rows, snapshot_date="2024-12-31"
        )
    )
    classes = values(
        inventory.inventory_abc_classes(spark, tables),
        "material_id",
        "cumulative_share",
        "abc_class",
    )
    assert classes == [
        ("A", 0.8, "A"),
        ("B", 0.9, "B"),
        ("C", 0.95, "B"),
        ("D", 1.0, "C"),
    ]


def test_xyz_class_counts_months_without_orders_as_zero(spark, given):
    order_months = {"STEADY": range(1, 13), "HALF": range(1, 7), "ONCE": [12]}
    orders = [(month, f"2024-{month:02d}-01") for month in range(1, 13)] + [
        (0, "2023-12-31")
    ]
    lines = [
        (month, material)
        for material, months in order_months.items()
        for month in (0, *months)
    ]
    tables = given(
        purchase_order_header=records("po_number po_date", *orders),
        purchase_order_line=records(
            "po_number material_id", *lines, line_number=1, quantity_ordered=7
        ),
    )
    classes = values(inventory.inventory_xyz_classes(spark, tables))
    assert classes == [
        ("HALF", 6, 42, 1.0, "Y"),
        ("ONCE", 1, 7, 3.3166, "Z"),
        ("STEADY", 12, 84, 0.0, "X"),
    ]


def test_price_outliers_use_material_median_and_require_minimum_line_count(
    spark, given
):
    prices = [
        ("A", price) for price in ("0.20", "0.21", "2", "2", "3", "19.99", "20", "200")
    ] + [("B", 1), ("B", 99)]
    lines = records(
        "material_id unit_price_usd",
        *prices,
        po_number=1,
        line_number=1,
        quantity_ordered=10,
    )
    tables = given(purchase_order_header=[{"po_number": 1}], purchase_order_line=lines)
    outliers = values(
        spend.purchase_price_outliers(spark, tables),
        "unit_price_usd",
        "median_price",
        "excess_usd",
    )
    assert outliers == [
        ("0.20", "2.00", "-18.00"),
        ("20.00", "2.00", "180.00"),
        ("200.00", "2.00", "1980.00"),
    ]


def test_proposed_quantity_rounds_up_to_lot_size_multiple(spark, given):
    rows = [("A", "4"), ("B", "5"), ("C", "0"), ("D", "box")]
    materials = records(
        "material_id lot_size", *rows, reorder_point="10", lifecycle_status="ACTIVE"
    )
    tables = given(material_master=materials)
    proposals = values(
        inventory.reorder_shortages(spark, tables), "material_id", "proposed_qty"
    )
    assert proposals == [("A", "12.00"), ("B", "10.00"), ("C", "10.00"), ("D", "10.00")]


def test_reports_prune_unused_columns(spark, sample_dir):
    assert "unit_price_usd" not in get_physical_plan(
        delivery.supplier_otd_worst_ten(spark, sample_dir)
    )
    assert "description" not in get_physical_plan(
        inventory.inventory_risk_subtotals(spark, sample_dir)
    )
