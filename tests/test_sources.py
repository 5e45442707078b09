"""Tests for readers, writers, KeyedTable and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from partledger import scratch
from partledger.parallel import run_concurrently
from partledger.session import apply_defaults
from partledger.sources.buckets import StaticLookupTable
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import (
    Extracts,
    MissingInputError,
    read_raw_csv,
    read_stream,
    read_typed_csv,
)
from partledger.sources.schemas import TABLES
from partledger.sources.writers import (
    replace_partitions,
    write_csv,
    write_json,
    write_parquet,
)
from tests.support.plans import count_scanned_rows
from tests.support.tables import create_dataframe, values

COLUMNS = {
    "text": "string",
    "amount": "decimal(13,2)",
    "day": "date",
    "moment": "timestamp_ntz",
}
EDGE_CASE_STRINGS = [
    None,
    " x ",
    "NA",
    "#note",
    "a,b",
    '"',
    '\\"',
    "\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "größe 工業",
    "null",
]
EDGE_CASE_ROWS = [
    (text, "-0.50", "9999-12-31", "2024-03-31 02:30:00") for text in EDGE_CASE_STRINGS
]


@pytest.mark.parametrize("write", [write_csv, write_parquet, write_json])
def test_sinks_round_trip_and_overwrite(spark, output_dir, write):
    df = create_dataframe(
        spark,
        COLUMNS,
        [*EDGE_CASE_ROWS, ("fraction", None, None, "2024-01-01 00:00:00.000125")],
    )
    assert values(write(df, output_dir)) == values(df)
    assert values(write(df.limit(0), output_dir)) == []


def test_empty_csv_preserves_header(spark, output_dir):
    write_csv(create_dataframe(spark, COLUMNS, []), output_dir)
    assert read_raw_csv(spark, output_dir).columns == list(COLUMNS)


def test_reads_csv_as_strings_or_with_explicit_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_bytes(
        "﻿count,day,code\r\n12.0,2024-01-05 00:00:00,NA\r\nTBD,2024,\r\n".encode()
    )
    assert values(read_raw_csv(spark, str(path))) == [
        ("12.0", "2024-01-05 00:00:00", "NA"),
        ("TBD", "2024", None),
    ]
    typed_df = read_typed_csv(
        spark, str(path), {"code": "string", "count": "int", "day": "date"}
    )
    assert values(typed_df) == [(None, None, None), ("NA", 12, "2024-01-05")]

    path.write_text("count,price\n1,2.5\n,3\n")
    assert read_typed_csv(spark, str(path), multiline=False).dtypes == [
        ("count", "int"),
        ("price", "double"),
    ]


def test_typed_csv_parses_json_and_truncates_timestamps_to_dates(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(
        'day,alternates\n2024-01-05T23:30:00,"[""A"",""B""]"\n2024-01-051,A;B\n'
    )
    typed_df = read_typed_csv(
        spark, str(path), {"day": "date", "alternates": "array<string>"}
    )
    assert values(typed_df) == [(None, None), ("2024-01-05", ["A", "B"])]


@pytest.mark.parametrize(
    ("last_line", "last_row", "is_split"),
    [
        ('5" bolt,"a ""b"", c"', ('5" bolt', 'a "b", c'), True),
        ('bolt,"two\nlines"', ("bolt", "two\nlines"), False),
        ('5" bolt,"two\nlines"', ('5" bolt', "two\nlines"), False),
    ],
)
def test_csv_is_split_unless_it_has_multiline_values(
    spark, configure, tmp_path, last_line, last_row, is_split
):
    configure("spark.sql.files.maxPartitionBytes", "4k")
    path = tmp_path / "extract.csv"
    path.write_text("name,note\n" + "washer,plain\n" * 5000 + last_line + "\n")
    df = read_raw_csv(spark, str(path))
    assert values(df) == [last_row, *[("washer", "plain")] * 5000]
    assert (df.selectExpr("spark_partition_id()").distinct().count() > 10) == is_split


def test_csv_table_is_materialized_as_parquet(spark, tmp_path):
    (tmp_path / "purchase_order_line.csv").write_text(
        ",".join(TABLES["purchase_order_line"]) + "\n7,1,A,,,,,,\n"
    )
    lines_df = Extracts(spark, str(tmp_path))["purchase_order_line"]
    assert values(lines_df, "po_number") == [(7,)] and all(
        uri.endswith(".parquet") for uri in lines_df.inputFiles()
    )


def test_csv_table_rejects_missing_columns_and_streaming_reads(spark, tmp_path):
    (tmp_path / "bom_item.csv").write_text("bom_number,item_number\nB1,10\n")
    with pytest.raises(MissingInputError, match="lacks the columns component_material"):
        Extracts(spark, str(tmp_path))["bom_item"]
    with pytest.raises(MissingInputError, match="streams do not read CSV"):
        read_stream(spark, str(tmp_path), "bom_item")


def test_errors_identify_missing_tables_and_columns(spark, given):
    data_dir = given()
    path = f"{data_dir}/bom_item.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["quantity"]), path)
    with pytest.raises(MissingInputError, match="lacks the columns quantity"):
        Extracts(spark, data_dir).require(["bom_header", "bom_item"])
    with pytest.raises(MissingInputError, match="lacks the columns quantity"):
        Extracts(spark, data_dir)["bom_item"]
    with pytest.raises(MissingInputError, match="bom_item.csv"):
        Extracts(spark, f"{data_dir}/elsewhere")["bom_item"]


def test_schema_column_can_be_partition_column(spark, given, tmp_path):
    df = Extracts(
        spark, given(plant_material_view=[{"material_id": "A", "plant": "P 1"}])
    )["plant_material_view"]
    df.write.parquet(
        f"{tmp_path}/by plant/plant_material_view.parquet", partitionBy="plant"
    )
    partitioned_df = Extracts(spark, f"{tmp_path}/by plant")["plant_material_view"]
    assert values(partitioned_df, "material_id", "plant") == [("A", "P 1")]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, output_dir):
    schema = {"text": "string", "day": "date"}
    replace_partitions(
        create_dataframe(spark, schema, [("a", "2024-01-01"), ("b", "2024-01-02")]),
        output_dir,
        "day",
    )
    original_files = set(Path(output_dir, "day=2024-01-01").iterdir())
    result_df = replace_partitions(
        create_dataframe(spark, schema, [("c", "2024-01-02")]), output_dir, "day"
    )
    assert values(result_df) == [("a", "2024-01-01"), ("c", "2024-01-02")]
    assert set(Path(output_dir, "day=2024-01-01").iterdir()) == original_files


class TestKeyedTable:
    COLUMNS = {"key": "string", "version": "int", "text": "string"}

    @pytest.fixture
    def rows(self, spark):
        return lambda *tuples: create_dataframe(spark, self.COLUMNS, tuples)

    def test_upsert_is_last_write_wins_with_null_safe_keys(
        self, spark, output_dir, rows
    ):
        table = KeyedTable(spark, output_dir, self.COLUMNS, ["key"])
        assert values(table.read()) == []
        table.upsert(rows(("a", 1, "kept"), (None, 2, "old")))
        snapshot_df = table.read()
        table.upsert(rows((None, 1, "new"), ("b", 1, "added")))
        table.insert_new(rows(("a", 9, "ignored")))
        assert values(table.read()) == [
            (None, 1, "new"),
            ("a", 1, "kept"),
            ("b", 1, "added"),
        ]
        assert values(snapshot_df, "text") == [("kept",), ("old",)]

    def test_ignores_late_older_versions_even_after_compaction(
        self, spark, output_dir, rows
    ):
        table = KeyedTable(
            spark,
            output_dir,
            self.COLUMNS,
            ["key"],
            newest_by=["version"],
            compact_after=2,
        )
        for version in (None, 5, 3, 4):
            table.upsert(rows(("a", version, f"version {version}")))
        assert values(table.read(), "text") == [("version 5",)]
        assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 2

    def test_small_batch_lookup_avoids_full_table_scan(self, spark, output_dir, rows):
        table = KeyedTable(spark, output_dir, self.COLUMNS, ["key"], lookup_by="key")
        table.initialize(spark.range(20_000).selectExpr("string(id) AS key"))
        table.upsert(rows(("7", 2, "changed"), ("8", 2, "other")))
        matched_df = table.matching(rows(("7", None, None)))
        assert (
            values(matched_df) == [("7", 2, "changed")]
            and count_scanned_rows(matched_df) < 2000
        )

    def test_ignores_uncommitted_writes(self, spark, output_dir, rows):
        table = KeyedTable(spark, output_dir, self.COLUMNS, ["key"])
        table.initialize(rows(("a", 1, "first")))
        uncommitted_dir = Path(output_dir, "0000000002-snapshot")
        uncommitted_dir.mkdir()
        (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
        table.initialize(rows(("a", 1, "ignored")))
        table.upsert(rows(("b", 1, "second")))
        assert values(table.read(), "text") == [("first",), ("second",)]

    def test_commits_writes_when_success_markers_are_disabled(
        self, spark, configure, output_dir, rows
    ):
        configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        table = KeyedTable(spark, output_dir, self.COLUMNS, ["key"])
        table.upsert(rows(("a", 1, "first")))
        assert values(table.read(), "text") == [("first",)]


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df, count = scratch.materialize_with_count(spark.range(10))
    assert count == 10
    assert all(
        scratch.get_checkpoint_root(spark).removeprefix("file:") in uri
        for uri in materialized_df.inputFiles()
    )


def test_checkpoint_config_is_read_on_each_materialization(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    try:
        for checkpoint_dir in (tmp_path / "first", tmp_path / "second"):
            spark.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
            scratch.materialize(spark.range(1))
            assert list(checkpoint_dir.rglob("*.parquet"))
    finally:
        spark.conf.unset("spark.checkpoint.dir")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch.scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(5))
        )
        files = [Path(urlparse(uri).path) for uri in inner_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)
    assert scratch.materialize(outer_df).count() == 3


def test_each_iteration_deletes_previous_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, _ = checkpointer.store(spark.range(5))
    files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    second_df, count = checkpointer.store(first_df.filter("id > 0"))
    assert (
        files
        and not any(file.exists() for file in files)
        and second_df.count() == count == 4
    )


def test_static_lookup_prunes_buckets_after_first_batch(spark):
    table = StaticLookupTable(
        scratch.materialize(spark.range(20_000).selectExpr("nullif(id, 0) AS id")), "id"
    )
    first_df, second_df = (
        table.matching(create_dataframe(spark, {"id": "bigint"}, [(7,), (None,)]))
        for _ in range(2)
    )
    assert (
        count_scanned_rows(first_df) >= 20_000 and count_scanned_rows(second_df) < 2000
    )
    assert values(first_df) == values(second_df) == [(None,), (7,)]


def test_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    apply_defaults(session)
    assert session.conf.get("spark.sql.session.timeZone") == "Europe/Berlin"
    assert session.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
        "RocksDBStateStoreProvider"
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster_session)


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
