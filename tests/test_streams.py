"""Streaming results match batch results despite out-of-order input, a restart and a replay of the last micro-batch."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from partledger.catalog import PLANS_BY_CATEGORY
from partledger.scratch import get_checkpoint_root
from partledger.sources.schemas import TABLES
from partledger.streaming.runner import TriggerConfig
from tests.support.comparison import assert_matches_sql
from tests.support.statements import STATEMENTS

STREAMED_TABLES = {
    "stream_material_current_state": ["material_change"],
    "stream_material_rule_alerts": ["material_change"],
    "stream_daily_change_audit": ["material_change"],
    "stream_obsolescence_alerts": ["material_change"],
    "stream_supplier_duplicate_watch": ["supplier_master"],
    "stream_order_line_matching": ["purchase_order_header", "purchase_order_line"],
    "stream_supplier_otd": ["purchase_order_line"],
    "stream_stock_extract_aging": ["landing_line"],
}
NUM_SPLITS = 3


def copy_table_to_input(source_dir, data_dir, table_name, split_index=None):
    """Copy a table to the input directory, or only one random split of it if `split_index` is given."""
    arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    if split_index is not None:
        arrow_table = arrow_table.take(
            random.Random(0).sample(range(len(arrow_table)), len(arrow_table))[
                split_index::NUM_SPLITS
            ]
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"part-{split_index}.parquet")


def delete_last_checkpoint_commit(output_dir):
    """Delete the latest commit to simulate a crash just after the last micro-batch wrote its output."""
    (commits_dir,) = Path(output_dir).glob("streams/*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", PLANS_BY_CATEGORY["Streams"])
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, configure, awkward_dir, tmp_path, output_dir, name
):
    configure("spark.sql.shuffle.partitions", 2)
    run_stream = PLANS_BY_CATEGORY["Streams"][name]
    data_dir = tmp_path / "input"
    for table_name in TABLES:
        for split_index in (
            range(NUM_SPLITS - 1) if table_name in STREAMED_TABLES[name] else [None]
        ):
            copy_table_to_input(awkward_dir, data_dir, table_name, split_index)
    run_stream(spark, str(data_dir), output_dir, pace=TriggerConfig(files_per_batch=1))

    delete_last_checkpoint_commit(output_dir)
    for table_name in STREAMED_TABLES[name]:
        copy_table_to_input(awkward_dir, data_dir, table_name, NUM_SPLITS - 1)
    assert_matches_sql(
        run_stream(spark, str(data_dir), output_dir), awkward_dir, STATEMENTS[name]
    )


def test_micro_batches_clean_up_intermediate_tables(spark, awkward_dir, output_dir):
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_root.glob("*/step-*"))
    assert not PLANS_BY_CATEGORY["Streams"]["stream_stock_extract_aging"](
        spark, awkward_dir, output_dir
    ).isEmpty()
    assert set(checkpoint_root.glob("*/step-*")) == existing_paths
