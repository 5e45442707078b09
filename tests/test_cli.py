"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from partledger.catalog import PLANS
from partledger.cli import build_parser, main
from partledger.sources.readers import read_raw_csv
from tests.support.tables import build_bom_tables, values

pytestmark = pytest.mark.usefixtures("spark")

RULE_FILE_TOML = """
[[rule]]
rule_id = "NEW-001"
name = "Any material"
severity = "HIGH"
domain = "Trade"
business_impact = "None."
sql = "SELECT material_id entity_id, 'NEW-001' rule_id, 'x' rule_name, 'HIGH' severity, '' detail FROM material_master"
"""


def test_help_lists_every_plan():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in PLANS)


def test_passes_options_to_plan_and_saves_result(spark, given, output_dir):
    data_dir = given(**build_bom_tables(("A", "B", 1), ("B", "C", 1)))
    options = [
        "--as-of",
        "2021-01-01",
        "--max-depth",
        "1",
        "--save",
        output_dir,
        "--format",
        "csv",
    ]
    main(["bom_cost_rollup", data_dir, *options])
    assert values(read_raw_csv(spark, output_dir), "root_material", "max_depth") == [
        ("A", "1"),
        ("B", "1"),
    ]


def test_loads_rules_from_file_and_prints_result(given, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text(RULE_FILE_TOML)
    main(
        [
            "dq_rule_counts",
            given(material_master=[{"material_id": "A"}]),
            "--rules",
            str(tmp_path / "rules.toml"),
        ]
    )
    assert "NEW-001|Any material" in capsys.readouterr().out


def test_publishing_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["nightly_refresh", "input"])
    assert "--output-dir" in capsys.readouterr().err


def test_date_options_have_no_hardcoded_defaults(capsys):
    start_ts = datetime.now().replace(microsecond=0)
    args = build_parser().parse_args(
        ["nightly_refresh", "input", "--output-dir", "output"]
    )
    assert (
        start_ts <= args.run_ts <= datetime.now() and args.as_of == args.run_ts.date()
    )
    with pytest.raises(SystemExit):
        main(["bom_structure_changes", "input"])
    assert "required: --since" in capsys.readouterr().err


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["inventory_aging_summary", str(tmp_path)])
    assert (
        exc_info.value.code == 1 and "inventory_balance.csv" in capsys.readouterr().err
    )
