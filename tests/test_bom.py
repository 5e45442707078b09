"""Tests for bill of materials (BOM) plans, using structures small enough to verify by hand."""

from datetime import date
from itertools import pairwise

import pytest

from partledger.plans.bom import costs, planning, structure
from tests.support.tables import build_bom_tables, records, values

DIAMOND_BOM_TABLES = build_bom_tables(
    ("A", "B", 2), ("A", "C", 3), ("B", "D", 4), ("C", "D", 5)
)
DIAMOND_MATERIALS = records(
    "material_id material_type lifecycle_status standard_cost_usd lead_time_days safety_stock",
    ("A", "FERT", "ACTIVE", "30", "1", "10"),
    ("B", "HALB", "ACTIVE", "10", "2", None),
    ("C", "HALB", "ACTIVE", "20", "2", None),
    ("D", "ROH", "OBSOLETE", "1", "7", None),
)


@pytest.fixture
def diamond(given):
    stock = records(
        "material_id qty_available", ("B", 15), ("D", 100), snapshot_date="2024-12-31"
    )
    return given(
        **DIAMOND_BOM_TABLES, material_master=DIAMOND_MATERIALS, inventory_balance=stock
    )


def test_cost_rollup_includes_all_levels_and_paths(spark, diamond):
    assert values(costs.bom_cost_rollup(spark, diamond))[0] == (
        "A",
        3,
        2,
        "103.00",
        2,
        0,
        0,
    )


def test_obsolete_impact_includes_subassemblies(spark, diamond):
    assert values(costs.bom_obsolete_impact(spark, diamond)) == [
        ("D", None, "OBSOLETE", 3, "A,B,C")
    ]


def test_impact_traverses_to_max_depth_without_enumerating_paths(spark, given):
    layers = [[f"L{depth}-{index}" for index in range(30)] for depth in range(8)] + [
        ["D"]
    ]
    edges = [
        (parent, component, 1)
        for upper, lower in pairwise(layers)
        for parent in upper
        for component in lower
    ]
    data_dir = given(**build_bom_tables(*edges), material_master=DIAMOND_MATERIALS)
    assert values(costs.bom_top_impact_components(spark, data_dir, max_depth=7)) == [
        (1, "D", "OBSOLETE", 7 * 30)
    ]


def test_cost_drivers_sum_component_cost_across_paths(spark, diamond):
    drivers_df = costs.bom_cost_drivers(spark, diamond, count=2).filter(
        "root_material = 'A'"
    )
    assert values(drivers_df) == [
        ("A", 1, "C", "60.00", 60 / 103),
        ("A", 2, "D", "23.00", 23 / 103),
    ]


def test_bottom_up_cost_includes_only_purchased_parts(spark, diamond):
    assert values(costs.bom_bottom_up_cost(spark, diamond))[0] == (
        "A",
        23.0,
        "30.00",
        False,
    )


def test_critical_path_breaks_ties_by_lowest_id(spark, diamond):
    assert values(planning.bom_cumulative_lead_time(spark, diamond))[0] == (
        "A",
        "1.00",
        "10.00",
        "B",
    )


def test_net_requirements_deduct_shared_component_stock_once(spark, diamond):
    assert values(
        planning.bom_net_requirements(spark, diamond),
        "material_id",
        "gross_qty",
        "net_qty",
    ) == [
        ("A", "10.000", "10.000"),
        ("B", "20.000", "5.000"),
        ("C", "30.000", "30.000"),
        ("D", "170.000", "70.000"),
    ]


@pytest.mark.parametrize(("max_depth", "levels"), [(1, 1), (5, 5), (50, 7)])
def test_explosion_stops_at_max_depth_or_leaf_level(spark, given, max_depth, levels):
    data_dir = given(
        **build_bom_tables(
            *[(parent, component, 2) for parent, component in pairwise("ABCDEFGH")]
        )
    )
    paths_df = structure.bom_exploded_paths(
        spark, data_dir, max_depth=max_depth
    ).filter("root_material = 'A'")
    expected = [(level, f"{2**level}.000000") for level in range(1, levels + 1)]
    assert values(paths_df, "bom_level", "extended_qty") == expected


def test_cycles_repeat_to_max_depth_or_are_flagged(spark, given):
    data_dir = given(
        **build_bom_tables(("A", "B", 1), ("B", "A", 1)),
        material_master=DIAMOND_MATERIALS,
    )
    assert structure.bom_exploded_paths(spark, data_dir).count() == 10
    indented_df = structure.bom_indented_explosion(spark, data_dir)
    assert values(indented_df, "material_path", "is_cycle") == [
        ("A/B", False),
        ("A/B/A", True),
    ]


def test_quantities_are_rounded_at_each_level(spark, given):
    data_dir = given(
        **build_bom_tables(
            ("A", "B", "0.001"),
            ("B", "C", "0.001"),
            ("C", "D", "-0.5"),
            ("D", "E", 1000),
        )
    )
    paths_df = structure.bom_exploded_paths(spark, data_dir).filter(
        "root_material = 'A' AND bom_level > 2"
    )
    assert values(paths_df, "bom_level", "extended_qty") == [
        (3, "-0.000001"),
        (4, "-0.001000"),
    ]


def test_header_validity_is_inclusive_and_item_dates_are_ignored(spark, given):
    periods = [
        ("ENDS", "2020-01-01", "2022-06-30"),
        ("STARTS", "2022-06-30", "9999-12-31"),
        ("ENDED", "2020-01-01", "2022-06-29"),
        ("FUTURE", "2022-07-01", "9999-12-31"),
        ("UNDATED", None, "9999-12-31"),
    ]
    headers = records(
        "bom_number valid_from valid_to",
        *periods,
        parent_material="A",
        bom_status="ACTIVE",
    )
    items = records(
        "bom_number",
        *[period[:1] for period in periods],
        item_number=1,
        valid_to="2000-01-01",
    )
    paths_df = structure.bom_exploded_paths(
        spark, given(bom_header=headers, bom_item=items), as_of=date(2022, 6, 30)
    )
    assert values(paths_df, "bom_number") == [("ENDS",), ("STARTS",)]


def test_validity_gaps_include_only_days_not_covered_by_any_version(spark, given):
    periods = [
        ("LONG", "2020-01-01", "2023-12-31"),
        ("INSIDE", "2020-06-01", "2020-06-30"),
        ("NEXT", "2024-01-01", "2024-12-30"),
        ("REVERSED", "2024-12-31", "2024-01-01"),
        ("LATE", "2025-01-02", "9999-12-31"),
    ]
    headers = records(
        "bom_number valid_from valid_to",
        *periods,
        parent_material="A",
        bom_status="ACTIVE",
    )
    gaps_df = structure.bom_validity_gaps(spark, given(bom_header=headers))
    assert values(gaps_df) == [("A", None, None, "2024-12-31", "2025-01-01", 2, True)]


def test_plant_gaps_report_components_missing_or_blocked_in_bom_plant(spark, given):
    tables = build_bom_tables(
        ("A", "B", 1), ("A", "C", 1), ("A", "D", 1), ("A", "D", 2)
    )
    tables["bom_header"][0]["plant"] = "P1"
    plant_views = [
        ("B", "P1", None),
        ("C", "P1", "ACTIVE"),
        ("C", "P1", "BLOCKED"),
        ("D", "P2", "ACTIVE"),
    ]
    tables["plant_material_view"] = records(
        "material_id plant plant_status", *plant_views
    )
    gaps_df = planning.bom_plant_gaps(spark, given(**tables))
    assert values(gaps_df) == [
        ("P1", "C", "BLOCKED", 1, "BOM-A"),
        ("P1", "D", "NOT_SET_UP", 1, "BOM-A"),
    ]


def test_unused_materials_have_no_bom_usage_stock_or_recent_activity(spark, given):
    old_materials = [
        (name, "2020-01-01")
        for name in ("PARENT", "PART", "ORDERED", "STOCKED", "LAPSED", "EMPTIED")
    ]
    data_dir = given(
        **build_bom_tables(("PARENT", "PART", 1)),
        material_master=records(
            "material_id created_date", *old_materials, ("NEW", "2024-06-01")
        ),
        purchase_order_header=records(
            "po_number po_date", (1, "2024-01-01"), (2, "2023-12-31")
        ),
        purchase_order_line=records(
            "po_number material_id", (1, "ORDERED"), (2, "LAPSED"), line_number=1
        ),
        inventory_balance=records(
            "material_id qty_on_hand", ("STOCKED", 1), ("EMPTIED", 0)
        ),
    )
    assert values(planning.unused_materials(spark, data_dir), "material_id") == [
        ("EMPTIED",),
        ("LAPSED",),
    ]


def test_leaf_requirements_aggregate_without_enumerating_paths(spark, given):
    layers = [
        ["A"],
        *[[f"L{depth}-{index}" for index in range(10)] for depth in range(9)],
        ["D"],
    ]
    edges = [
        (parent, component, 1)
        for upper, lower in pairwise(layers)
        for parent in upper
        for component in lower
    ]
    df = planning.bom_leaf_requirements(
        spark, given(**build_bom_tables(*edges), material_master=DIAMOND_MATERIALS)
    )
    assert values(df) == [("A", "D", 1e9, 10**9, 10)]


def test_phantoms_expand_to_components_including_scrap(spark, given):
    data_dir = given(
        **build_bom_tables(
            ("A", "B", 2), ("B", "C", 4), is_phantom="Y", scrap_factor="0.5"
        )
    )
    assert values(planning.bom_phantom_pick_lists(spark, data_dir)) == [
        ("A", "C", 18.0, True),
        ("B", "C", 6.0, False),
    ]


def test_rejects_max_depth_below_one(spark, diamond):
    with pytest.raises(ValueError, match="at least 1"):
        costs.bom_cost_rollup(spark, diamond, max_depth=0)
    with pytest.raises(ValueError, match="at least 1"):
        planning.bom_phantom_pick_lists(spark, diamond, max_depth=0)
