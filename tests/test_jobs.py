"""Tests for the nightly jobs' published outputs and refresh failure recovery."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from partledger.defaults import AS_OF, RUN_TS
from partledger.plans import layout
from partledger.plans.bom import sql as bom_sql
from partledger.plans.curation import sql as curation_sql
from partledger.plans.curation.merge_job import CROSS_REFERENCE, material_merge_job
from partledger.plans.ingestion.raw_zone import load_raw_zone
from partledger.plans.inventory import sql as inventory_sql
from partledger.plans.purchasing import sql as purchasing_sql
from partledger.plans.quality import sql as quality_sql
from partledger.plans.quality.gate_job import (
    QUARANTINE_ZONE,
    RELEASED_ZONE,
    quality_gate_job,
)
from partledger.plans.refresh import job as refresh
from partledger.plans.refresh.run_log import RunLog
from partledger.plans.refresh.sql import LOADED_ROW_COUNTS, PUBLISHED_ROW_COUNTS
from partledger.plans.suppliers import sql as suppliers_sql
from partledger.sources.readers import MissingInputError
from partledger.sources.schemas import ERP_EXTRACTS
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import assert_matches_sql, assert_same_rows, query
from tests.support.tables import build_bom_tables, records, values, write_tables

PUBLISHED_CSV = {
    layout.BOM_EXPLOSION: bom_sql.COSTED_EXPLOSION,
    layout.RULE_EXCEPTIONS: quality_sql.EXCEPTIONS,
    f"{layout.CURATED_MATERIALS}.csv": curation_sql.CURATED_MATERIALS,
    f"{layout.GOLDEN_SUPPLIERS}.csv": suppliers_sql.GOLDEN_SUPPLIERS,
    layout.SUPPLIER_DUPLICATES: suppliers_sql.DUPLICATE_CANDIDATES,
    layout.CURATION_EXCEPTIONS: curation_sql.CURATION_EXCEPTIONS,
    layout.AGING_MART: inventory_sql.AGING_MART,
    "reports/bom_cost_rollup": bom_sql.COST_ROLLUP,
    "reports/bom_top_cost_products": bom_sql.TOP_COST_PRODUCTS,
    "reports/bom_problem_components": f"SELECT * EXCLUDE (finished_goods_list) FROM ({bom_sql.OBSOLETE_IMPACT})",
    "reports/bom_affected_products": bom_sql.AFFECTED_PRODUCTS,
    "reports/bom_top_impact_components": bom_sql.TOP_IMPACT_COMPONENTS,
    "reports/bom_explosion_counts": bom_sql.EXPLOSION_COUNTS,
    "reports/dq_rule_counts": quality_sql.RULE_COUNTS,
    "reports/dq_scorecard": quality_sql.SCORECARD_WITH_TOTAL,
    "reports/supplier_otd_ranking": purchasing_sql.OTD_RANKING,
    "reports/supplier_otd_worst_ten": purchasing_sql.OTD_WORST_TEN,
    "reports/inventory_aging_summary": inventory_sql.AGING_SUMMARY,
}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_):
    raise SimulatedCrash


def read_csv_folder(folder):
    """Return the header and rows of a folder's CSV part files, read in filename order."""
    header, rows = None, []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
            rows += part_rows
    return header, rows


def as_cell(value):
    return (
        ""
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    """Write edge-case tables as CSV, and as Parquet for DuckDB. Null out empty strings, which CSV cannot preserve."""
    tables = {
        table: [
            {name: value for name, value in row.items() if value != ""} for row in rows
        ]
        for table, rows in generate_edge_case_tables(seed=2).items()
    }
    csv_dir = tmp_path_factory.mktemp("csv")
    for table, columns in ERP_EXTRACTS.items():
        with (csv_dir / f"{table}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, sorted(columns), lineterminator="\n")
            writer.writeheader()
            writer.writerows(tables[table])
    return str(csv_dir), write_tables(tmp_path_factory.mktemp("parquet"), **tables)


@pytest.fixture(scope="module")
def resumed(spark, extracts, tmp_path_factory):
    """Run a refresh from CSV, crash it partway through the second job, then resume it."""
    csv_dir = extracts[0]
    output_path = tmp_path_factory.mktemp("output")

    def crash_during_write(*_):
        (output_path / layout.RULE_EXCEPTIONS).mkdir(parents=True)
        (output_path / layout.RULE_EXCEPTIONS / "part-99999.csv").write_text(
            "rule_id\nhalf a ro"
        )
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh.quality_job, "publish", crash_during_write)
        refresh.nightly_refresh(spark, csv_dir, str(output_path))
    completed_jobs = values(
        refresh.nightly_refresh(spark, csv_dir, str(output_path), stop_after="bom"),
        "job",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(refresh.bom_job, "publish", stop)
        return (
            output_path,
            completed_jobs,
            refresh.nightly_refresh(spark, csv_dir, str(output_path)).collect(),
        )


def test_resumed_refresh_skips_completed_job_and_runs_remaining_jobs(extracts, resumed):
    _, completed_jobs, row_counts = resumed
    assert completed_jobs == [("bom",)]
    assert_same_rows(row_counts, query(extracts[1], PUBLISHED_ROW_COUNTS))


@pytest.mark.parametrize("folder", PUBLISHED_CSV)
def test_published_csv_matches_reference_sql(extracts, resumed, folder):
    header, rows = read_csv_folder(resumed[0] / folder)
    assert header == [
        column[0] for column in query(extracts[1], f"DESCRIBE {PUBLISHED_CSV[folder]}")
    ]
    assert sorted(rows) == sorted(
        list(map(as_cell, row)) for row in query(extracts[1], PUBLISHED_CSV[folder])
    )


def test_published_bom_explosion_is_sorted(resumed):
    sort_keys = [
        row[:4] for row in read_csv_folder(resumed[0] / layout.BOM_EXPLOSION)[1]
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_audit_record_is_written_as_json(extracts, resumed):
    (line,) = "".join(
        path.read_text() for path in (resumed[0] / layout.CURATION_AUDIT).glob("*.json")
    ).splitlines()
    *counts, _ = query(extracts[1], curation_sql.CURATION_AUDIT)[0]
    assert list(json.loads(line).values()) == [*counts, "2024-12-31 00:00:00"]


def test_published_folders_match_declared_job_outputs(resumed):
    written = {
        str(marker.parent.relative_to(resumed[0]))
        for marker in resumed[0].rglob("_SUCCESS")
    }
    assert written == {
        folder
        for job, folders in layout.JOB_OUTPUTS.items()
        for folder in (*folders, f"run_log/{job}")
    }


def test_each_job_reports_csv_input_row_counts(extracts, resumed):
    rows = [
        row
        for job in layout.JOB_OUTPUTS
        for row in read_csv_folder(resumed[0] / f"reports/{job}_inputs")[1]
    ]
    assert sorted(rows) == sorted(
        list(map(as_cell, row)) for row in query(extracts[1], LOADED_ROW_COUNTS)
    )


def test_is_finished_requires_same_run_and_intact_outputs(spark, output_dir):
    folders = [Path(output_dir, folder) for folder in layout.JOB_OUTPUTS["bom"]]
    for folder in folders:
        folder.mkdir(parents=True)
        (folder / "_SUCCESS").touch()
        (folder / "part-0.csv").write_text("header")
    current_run_log = RunLog(spark, output_dir, "input", AS_OF, RUN_TS)
    next_run_log = RunLog(spark, output_dir, "input", AS_OF, datetime(2025, 1, 1))
    current_run_log.finish("bom", {"bom_explosion": spark.range(0)})
    assert current_run_log.is_finished("bom") and not next_run_log.is_finished("bom")

    (folders[-1] / "_SUCCESS").unlink()
    assert not current_run_log.is_finished("bom")
    (folders[-1] / "_SUCCESS").touch()
    (folders[0] / "part-0.csv").write_text("head")
    assert not current_run_log.is_finished("bom")


def test_job_reruns_when_output_is_corrupted_or_input_changes(spark, given, output_dir):
    def refresh_and_count_rows(data_dir):
        ((reported_count,),) = values(
            refresh.nightly_refresh(spark, data_dir, output_dir, stop_after="bom"),
            "row_count",
        )
        return reported_count, len(
            read_csv_folder(f"{output_dir}/{layout.BOM_EXPLOSION}")[1]
        )

    data_dir = given(**build_bom_tables(("A", "B", 1), ("B", "C", 1)))
    assert refresh_and_count_rows(data_dir) == (3, 3)
    for part_file in Path(output_dir, layout.BOM_EXPLOSION).glob("part-*"):
        part_file.unlink()
    assert refresh_and_count_rows(data_dir) == (3, 3)
    assert refresh_and_count_rows(
        given(**build_bom_tables(("A", "B", 1), ("B", "C", 1), ("C", "D", 1)))
    ) == (6, 6)


def test_refresh_fails_before_writing_if_later_job_is_missing_input_column(
    spark, given, output_dir
):
    path = f"{given()}/supplier_master.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["tax_id"]), path)
    with pytest.raises(MissingInputError, match="tax_id"):
        refresh.nightly_refresh(spark, str(Path(path).parent), output_dir)
    assert not Path(output_dir).exists()


def test_raw_zone_preserves_values_and_replaces_existing_views(
    spark, extracts, output_dir
):
    spark.range(1).createOrReplaceTempView("bom_item")
    load_raw_zone(spark, extracts[0], output_dir)
    for table in ERP_EXTRACTS:
        assert_matches_sql(spark.table(table), extracts[1], f"FROM {table}")


def test_material_merge_remaps_references_to_oldest_record_and_is_idempotent(
    spark, given, output_dir
):
    materials = [
        ("A", "Steel bolt", "EA", None),
        ("B", "BOLT, steel (bolt)", "EA", "2020-01-01"),
        ("C", "steel bolt", "KG", "2019-01-01"),
        ("D", "--", "EA", None),
        ("E", "--", "EA", None),
    ]
    data_dir = given(
        material_master=records(
            "material_id description uom created_date", *materials, material_type="ROH"
        ),
        inventory_balance=records("material_id", ("A",), ("B",), ("unknown",), (None,)),
        **build_bom_tables(("A", "C", 1), ("D", "A", 1)),
    )
    assert values(material_merge_job(spark, data_dir, output_dir)) == [
        ("B", 2, 0, 1, 1, 0, 2),
        ("C", 1, 0, 0, 1, 0, 0),
        ("D", 1, 0, 1, 0, 0, 0),
        ("E", 1, 0, 0, 0, 0, 0),
    ]
    assert values(spark.read.parquet(f"{output_dir}/{CROSS_REFERENCE}"))[:2] == [
        ("A", "B"),
        ("B", "B"),
    ]
    stock_df = spark.read.parquet(f"{output_dir}/inventory_balance.parquet")
    assert values(stock_df, "material_id") == [(None,), ("B",), ("B",), ("unknown",)]
    assert values(material_merge_job(spark, output_dir), "record_count") == [(1,)] * 4
    with pytest.raises(ValueError, match="overwrite the input"):
        material_merge_job(spark, output_dir, f"{output_dir}/")


def test_quality_gate_quarantines_entire_boms_and_releases_consistent_data(
    spark, given, output_dir
):
    data_dir = given(
        material_master=records(
            "material_id uom", ("A", "EA"), ("B", "EA"), ("C", "EA"), ("BAD", "ea")
        ),
        supplier_master=[{"supplier_id": "S"}],
        purchase_order_header=records("po_number supplier_id", (1, "S"), (2, None)),
        purchase_order_line=records(
            "po_number material_id", (1, "A"), (1, "BAD"), (2, "A"), (3, "BAD")
        ),
        **build_bom_tables(
            ("A", "C", 1), ("A", "BAD", 1), ("B", "A", 1), ("BAD", "C", 1)
        ),
    )
    counts_df = quality_gate_job(spark, data_dir, output_dir)
    assert values(
        counts_df.filter("table_name = 'purchase_order_line'"), "outcome", "row_count"
    ) == [
        ("DANGLING", 1),
        ("DEPENDENT", 2),
        ("RELEASED", 1),
    ]
    quarantined_df = spark.read.parquet(
        f"{output_dir}/{QUARANTINE_ZONE}/bom_item.parquet"
    )
    assert values(quarantined_df, "bom_number", "component_material", "outcome") == [
        ("BOM-A", "BAD", "DEPENDENT"),
        ("BOM-A", "C", "INCOMPLETE_BOM"),
        ("BOM-BAD", "C", "DEPENDENT"),
    ]
    rerun_counts_df = quality_gate_job(spark, f"{output_dir}/{RELEASED_ZONE}")
    assert values(rerun_counts_df) == values(counts_df.filter("outcome = 'RELEASED'"))
