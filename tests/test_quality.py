"""Tests for the data quality rules and the rule runner."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from partledger.operators.quality import standard_rules
from partledger.operators.quality.rules import InvalidRuleError, RowRule, SqlRule
from partledger.plans.quality import reports
from partledger.plans.quality.steward_rules import load_rules
from tests.support.plans import get_physical_plan
from tests.support.tables import records, values

RULE_METADATA = {
    "rule_id": "NEW-001",
    "name": "New",
    "severity": "MEDIUM",
    "domain": "Trade",
    "business_impact": "Delays.",
}
CREATED_LATER_RULE = SqlRule(
    **RULE_METADATA,
    sql="""SELECT material_id AS entity_id, 'NEW-001a' AS rule_id, 'Created later' AS rule_name, 'MEDIUM' AS severity,
                  created_date AS detail FROM material_master WHERE created_date > :as_of;""",
)


def test_every_standard_rule_finds_violations_in_edge_case_tables(spark, awkward_dir):
    violation_counts = dict(
        values(reports.dq_rule_counts(spark, awkward_dir), "rule_id", "violations")
    )
    assert len(violation_counts) == 13 and min(violation_counts.values()) > 0


def test_uom_rule_requires_exact_match(spark, given):
    materials = records(
        "material_id uom",
        ("1", "EA"),
        ("2", "ea"),
        ("3", "INVALID"),
        ("4", None),
        description="x",
    )
    violations_df = reports.dq_material_basic_rules(
        spark, given(material_master=materials)
    )
    assert values(violations_df, "entity_id", "detail") == [
        ("2", "UOM value: ea"),
        ("3", "UOM value: INVALID"),
        ("4", "UOM value: "),
    ]


def test_dormant_stock_must_exceed_both_age_and_value_thresholds(spark, given):
    rows = [("2024-01-01", 20000), ("2023-12-31", 10000), ("2023-12-31", "11369773.98")]
    stock = records(
        "last_movement_date total_value_usd",
        *rows,
        material_id="A",
        snapshot_date="2024-12-31",
    )
    violations_df = reports.dq_inventory_rules(
        spark, given(inventory_balance=stock, material_master=[{"material_id": "A"}])
    )
    assert values(violations_df, "detail") == [
        ("Plant: , Value: $11369774.0, Last movement: 2023-12-31",)
    ]


def test_each_purchasing_rule_flags_its_violation_on_placed_orders(spark, given):
    valid_line = {
        "po_number": 1,
        "quantity_ordered": 5,
        "unit_price_usd": 1,
        "promised_delivery_date": "2024-02-01",
    }
    overrides = [
        {"material_id": "OLD", "quantity_received": 4},
        {"unit_price_usd": None},
        {"actual_delivery_date": "2024-01-09"},
        {"promised_delivery_date": None},
        {
            "material_id": "OLD",
            "quantity_received": 5,
            "actual_delivery_date": "2024-01-10",
        },
        {"po_number": 2, "quantity_ordered": 0},
    ]
    tables = given(
        material_master=[{"material_id": "OLD", "lifecycle_status": "OBSOLETE"}],
        purchase_order_header=records(
            "po_number status", (1, "OPEN"), (2, "CANCELLED"), po_date="2024-01-10"
        ),
        purchase_order_line=[
            valid_line | override | {"line_number": i}
            for i, override in enumerate(overrides, 1)
        ],
    )
    assert values(reports.dq_purchasing_rules(spark, tables), "rule_id", "detail") == [
        ("PUR-001", "Line: 1, Material: OLD, Status: OBSOLETE"),
        ("PUR-002", "Line: 2, Qty: 5, Price: "),
        ("PUR-003", "Line: 3, Ordered: 2024-01-10, Delivered: 2024-01-09"),
        ("PUR-004", "Line: 4"),
    ]


def test_violation_trend_evaluates_materials_at_month_end(spark, given):
    changes = [
        (1, "U", "A", "2024-01-05", "bad"),
        (2, "U", "A", "2024-01-31", "EA"),
        (3, "I", "B", "2024-01-09", "bad"),
        (4, "U", "B", "2024-02-09", "worse"),
        (5, "U", "A", "2024-03-01", "bad"),
        (6, "D", "B", "2024-04-30", None),
        (7, "I", "C", "2024-05-02", "EA"),
    ]
    feed = records(
        "change_id change_type material_id changed_at uom",
        *changes,
        *changes,
        description="bolt",
    )
    assert values(reports.dq_violation_trend(spark, given(material_change=feed))) == [
        ("2024-01-01", "MAT-002", 1, 0, 1),
        ("2024-02-01", "MAT-002", 0, 0, 1),
        ("2024-03-01", "MAT-002", 1, 0, 2),
        ("2024-04-01", "MAT-002", 0, 1, 1),
        ("2024-05-01", "MAT-002", 0, 0, 1),
    ]


def test_rule_predicates_are_pushed_down_and_counts_prune_detail_columns(
    spark, configure, sample_dir
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert "EqualTo(lifecycle_status,ACTIVE)" in get_physical_plan(
        reports.dq_material_plant_rule(spark, sample_dir)
    )
    assert "procurement_type" not in get_physical_plan(
        reports.dq_rule_counts(spark, sample_dir)
    )


def test_rules_on_same_subject_use_single_scan_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        reports.dq_exceptions(
            spark, sample_dir, rules=standard_rules.MATERIAL_ROW_RULES
        )
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_custom_row_rule_adds_its_domain_to_scorecard(spark, given):
    rule = RowRule(
        **RULE_METADATA,
        subject=standard_rules.materials,
        violated=lambda: F.isnull("uom"),
        detail="{material_id}",
    )
    scorecard_df = reports.dq_scorecard_by_domain(
        spark, given(material_master=[{"material_id": "A"}]), rules=[rule]
    )
    assert values(scorecard_df) == [("Trade", 0, 0, 1, 1)]


def test_sql_rule_binds_as_of_date_and_is_counted_under_registered_id(spark, given):
    tables = given(
        material_master=records(
            "material_id created_date", ("A", "2020-01-01"), ("B", "2020-01-02")
        )
    )
    run_kwargs = {"as_of": date(2020, 1, 1), "rules": [CREATED_LATER_RULE]}
    assert values(reports.dq_exceptions(spark, tables, **run_kwargs)) == [
        ("NEW-001a", "Created later", "MEDIUM", "Trade", "B", "2020-01-02", "Delays.")
    ]
    assert values(
        reports.dq_rule_counts(spark, tables, **run_kwargs), "rule_id", "violations"
    ) == [("NEW-001", 1)]


def test_invalid_rules_are_rejected(spark, empty_dir, tmp_path):
    with pytest.raises(
        InvalidRuleError, match="does not select rule_name, severity, detail"
    ):
        reports.dq_exceptions(
            spark,
            empty_dir,
            rules=[replace(CREATED_LATER_RULE, sql="SELECT 1 entity_id, 2 rule_id")],
        )
    with pytest.raises(ParseException):
        reports.dq_exceptions(
            spark,
            empty_dir,
            rules=[replace(CREATED_LATER_RULE, sql="DROP VIEW material_master")],
        )
    with pytest.raises(InvalidRuleError, match="registered twice"):
        reports.dq_exceptions(
            spark, empty_dir, rules=[CREATED_LATER_RULE, CREATED_LATER_RULE]
        )
    with pytest.raises(InvalidRuleError, match="severity"):
        replace(CREATED_LATER_RULE, severity="LOW")
    (tmp_path / "rules.toml").write_text('[[rule]]\nrule_id = "X"\n')
    with pytest.raises(InvalidRuleError, match="missing or unknown fields"):
        load_rules(tmp_path / "rules.toml")
