"""Tests that incremental jobs produce the same tables regardless of batching, batch order and interruptions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partledger.operators.groups import MAX_GROUP_ROWS_SETTING
from partledger.operators.materials.history import find_status_transitions
from partledger.plans.changes import sql
from partledger.plans.changes.batches import split_into_arrival_batches
from partledger.plans.changes.materials import MaterialHistory, MaterialMaster
from partledger.plans.changes.register import (
    ExceptionRegister,
    exception_register_merge,
)
from partledger.plans.changes.suppliers import SupplierMaster
from partledger.plans.curation.stages import UNIDENTIFIED_DESIGNS, conform_erp_and_plm
from partledger.plans.ingestion.landed_files import ingest_supplier_extracts
from partledger.plans.ingestion.landing_zone import LandingZone
from partledger.plans.inventory.reports import aging_mart_backfill
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import Extracts
from partledger.sources.schemas import MATERIAL_MASTER
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.tables import make_arrow_table, records, values


def build_supplier_file_rows(file_name, *lines, first_line=1):
    file_metadata = {
        "file_name": file_name,
        "source_table": "supplier_master",
        "landed_at": "2025-01-01 00:00:00",
    }
    return records("line_no line_text", *enumerate(lines, first_line), **file_metadata)


def read_last_written_rows(spark, table_path):
    """Return the rows added to a keyed table by its most recent write."""
    return spark.read.parquet(str(max(Path(table_path).iterdir())))


def build_status_change_feed(*statuses):
    """Build status updates for one material on consecutive days, using the day of the month as the change ID."""
    rows = [
        (day, f"2024-01-{day:02d}", status) for day, status in enumerate(statuses, 1)
    ]
    return records(
        "change_id changed_at lifecycle_status", *rows, material_id="A", change_type="U"
    )


def test_batches_contain_every_row_exactly_once(spark, awkward_dir):
    changes_df = Extracts(spark, awkward_dir)["material_change"]
    batches = [
        batch_df.collect()
        for batch_df in split_into_arrival_batches(changes_df, "extracted_at", 3)
    ]
    assert sum(map(bool, batches)) > 1
    assert_same_rows([row for batch in batches for row in batch], changes_df.collect())


def test_material_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, output_dir
):
    tables = Extracts(spark, awkward_dir)
    early_df, late_df = split_into_arrival_batches(
        tables["material_change"].filter("year(changed_at) = 2025"), "changed_at"
    )
    for batch_df in (late_df, early_df, early_df):
        master = MaterialMaster(spark, output_dir)
        master.initialize(tables["material_master"])
        master.merge(batch_df)
    assert_matches_sql(master.read(), awkward_dir, sql.UPSERTED_MATERIALS)


def test_history_with_late_arriving_changes_matches_full_rebuild(
    spark, awkward_dir, output_dir, configure
):
    changes_df = Extracts(spark, awkward_dir)["material_change"]
    history = MaterialHistory(spark, output_dir)
    history.merge(changes_df.filter("change_id BETWEEN 50 AND 110"))
    history.merge(changes_df.filter("change_id > 100"))
    configure(MAX_GROUP_ROWS_SETTING, 12)
    history.merge(changes_df.filter("change_id < 50"))
    assert_matches_sql(history.read(), awkward_dir, sql.MATERIAL_HISTORY)


def test_history_merge_writes_only_new_and_superseded_versions(
    spark, given, output_dir
):
    changes_df = Extracts(
        spark,
        given(material_change=build_status_change_feed(*["ACTIVE", "BLOCKED"] * 10)),
    )["material_change"]
    history = MaterialHistory(spark, output_dir)
    history.merge(changes_df.filter("change_id < 20"))
    history.merge(changes_df.filter("change_id = 20"))
    written_df = read_last_written_rows(spark, f"{output_dir}/master/material_history")
    assert values(written_df, "version_no", "valid_to") == [
        (19, "2024-01-20 00:00:00"),
        (20, None),
    ]


def test_late_arriving_change_reevaluates_transition_only_for_next_change(spark, given):
    feed = build_status_change_feed(
        "BLOCKED", "BLOCKED", "ACTIVE", "OBSOLETE", "OBSOLETE"
    )
    changes_df = Extracts(spark, given(material_change=feed))["material_change"]
    transitions_df = find_status_transitions(
        changes_df.filter("change_id = 3"), earlier=changes_df.filter("change_id != 3")
    )
    assert values(transitions_df, "change_id", "previous_status", "is_turn") == [
        (4, "ACTIVE", True)
    ]


def test_adding_supplier_to_large_group_writes_one_cross_reference_row(
    spark, given, output_dir
):
    suppliers = [
        {"supplier_id": f"S{i:02d}", "supplier_name": "One-Time Vendor"}
        for i in range(50)
    ]
    lines = build_supplier_file_rows(
        "a.csv", "supplier_id,supplier_name", "S99,one-time vendor"
    )
    tables = Extracts(spark, given(supplier_master=suppliers, landing_line=lines))
    master = SupplierMaster(spark, output_dir)
    master.initialize(tables["supplier_master"])
    master.merge(tables["landing_line"])
    written_df = read_last_written_rows(
        spark, f"{output_dir}/master/supplier_golden_ids"
    )
    assert values(written_df, "supplier_id", "golden_sup_id") == [("S99", "S00")]


def test_single_row_merge_skips_unrelated_supplier_files(spark, given, output_dir):
    suppliers = [
        {"supplier_id": f"S{i:03d}", "supplier_name": f"Firm {i}"} for i in range(500)
    ]
    lines = build_supplier_file_rows(
        "a.csv", "supplier_id,supplier_name", "S009,firm 7"
    )
    tables = Extracts(spark, given(supplier_master=suppliers, landing_line=lines))
    master = SupplierMaster(spark, output_dir)
    master.initialize(tables["supplier_master"])
    # Corrupt every file that contains neither affected supplier, so the merge fails if it reads one.
    files = list(Path(output_dir).rglob("*.parquet"))
    unrelated = [
        path
        for path in files
        if not {"S007", "S009"} & set(pq.read_table(path)["supplier_id"].to_pylist())
    ]
    for path in unrelated:
        path.write_bytes(b"unreadable")
    master.merge(tables["landing_line"])
    written_df = read_last_written_rows(
        spark, f"{output_dir}/master/supplier_golden_ids"
    )
    assert values(written_df, "supplier_id", "golden_sup_id") == [
        ("S009", "S007")
    ] and len(unrelated) > 0.9 * len(files)


def test_renaming_golden_record_reassigns_its_group_after_interrupted_merge(
    spark, given, output_dir, monkeypatch
):
    # Company names are fictional.
    suppliers = records(
        "supplier_id supplier_name",
        ("S1", "Acme"),
        ("S2", "ACME"),
        ("S3", "acme"),
        ("S4", "Borg"),
    )
    lines = build_supplier_file_rows(
        "a.csv", "supplier_id,supplier_name", "S1,borg", "S5,Acme", ",Nameless"
    )
    tables = Extracts(spark, given(supplier_master=suppliers, landing_line=lines))
    master = SupplierMaster(spark, output_dir)
    master.initialize(tables["supplier_master"])
    original_upsert = KeyedTable.upsert

    def fail_on_cross_reference_upsert(table, rows):
        if "golden_sup_id" in table.columns:
            raise InterruptedError
        original_upsert(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_cross_reference_upsert)
        master.merge(tables["landing_line"])
    for _ in range(2):
        master.merge(tables["landing_line"])
        assert values(
            master.cross_reference(), "sup_id", "origin", "golden_sup_id"
        ) == [
            ("S1", "UPDATED", "S1"),
            ("S2", "KEPT", "S2"),
            ("S3", "KEPT", "S2"),
            ("S4", "KEPT", "S1"),
            ("S5", "INSERTED", "S2"),
        ]
    assert values(master.landing.quarantined(), "line_text", "reason") == [
        (",Nameless", "no supplier_id")
    ]


def test_lines_are_quarantined_until_header_arrives_and_reload_is_idempotent(
    spark, given, output_dir
):
    # The second and third data lines are intentionally malformed.
    data_lines = build_supplier_file_rows(
        "a.csv", "NA,S1", '"US,S2', "US,S3,extra", "", first_line=2
    )
    read_quarantine = LandingZone(spark, output_dir, "supplier_master").quarantined
    assert ingest_supplier_extracts(
        spark, given(landing_line=data_lines), output_dir
    ).isEmpty()
    assert values(read_quarantine(), "reason") == [("header has not arrived",)] * 3

    for lines in (build_supplier_file_rows("a.csv", "country,supplier_id"), data_lines):
        loaded_df = ingest_supplier_extracts(
            spark, given(landing_line=lines), output_dir
        )
        assert values(loaded_df, "line_no", "supplier_id", "country") == [
            (2, "S1", "NA")
        ]
        assert values(read_quarantine(), "line_no", "line_text", "reason") == [
            (3, '"US,S2', "unbalanced or misplaced quotes"),
            (4, "US,S3,extra", "3 fields where the header has 2"),
        ]


def test_exception_register_tracks_violation_lifecycle(spark, output_dir):
    register = ExceptionRegister(spark, output_dir)
    material_df = spark.createDataFrame(
        make_arrow_table(MATERIAL_MASTER, [{"material_id": "A", "description": "bolt"}])
    )

    def record_run(day, uom):
        register.record_run(
            material_df.withColumn("uom", F.lit(uom)), date(2025, 1, day)
        )
        (row,) = register.read().collect()
        return (
            row.state,
            row.detail,
            row.first_seen.day,
            row.last_seen.day,
            row.resolved_on and row.resolved_on.day,
        )

    assert (
        record_run(1, "x") == record_run(1, "x") == ("NEW", "UOM value: x", 1, 1, None)
    )
    assert record_run(2, "y") == ("OPEN", "UOM value: y", 1, 2, None)
    assert (
        record_run(3, "EA")
        == record_run(4, "EA")
        == record_run(1, "x")
        == ("RESOLVED", "UOM value: y", 1, 2, 3)
    )
    assert record_run(5, "z") == ("OPEN", "UOM value: z", 1, 5, None)


def test_exception_register_ignores_changes_after_run_date(spark, given):
    material = {"material_id": "A", "description": "bolt"}
    uom_fix = material | {
        "uom": "EA",
        "change_id": 1,
        "change_type": "U",
        "changed_at": "2025-03-15 23:59:59",
    }
    tables = given(material_master=[material], material_change=[uom_fix])
    states = [
        exception_register_merge(spark, tables, later_run=date(2025, 3, day))
        .first()
        .state
        for day in (14, 15)
    ]
    assert states == ["OPEN", "RESOLVED"]


def test_backfill_preserves_history_for_current_snapshot_date_and_is_idempotent(
    spark, given, output_dir
):
    columns = "snapshot_date total_value_usd"
    tables = given(
        inventory_history=records(
            columns, ("2024-09-30", 1), ("2024-12-31", 20), material_id="A"
        ),
        inventory_balance=records(columns, ("2024-12-31", 300), material_id="A"),
    )
    for _ in range(2):
        trend = values(
            aging_mart_backfill(spark, tables, output_dir),
            "record_count",
            "total_value",
            "value_change",
        )
        assert trend == [(1, "1.00", None), (2, "320.00", "319.00")]


def test_designs_without_an_id_are_quarantined(spark, given, output_dir):
    designs = records(
        "record_id article_no",
        (1, " a1 "),
        (2, " "),
        (3, None),
        modified_at="2024-01-01 00:00:00",
    )
    conformed_df = conform_erp_and_plm(spark, given(plm_design=designs), output_dir)
    assert values(conformed_df, "mat_id", "src_system") == [("A1", "PLM")]
    assert values(
        spark.read.parquet(f"{output_dir}/{UNIDENTIFIED_DESIGNS}"), "record_id"
    ) == [(2,), (3,)]
