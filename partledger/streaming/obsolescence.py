"""Alerts for materials that become obsolete, blocked or discontinued."""

from pyspark.sql import DataFrame, SparkSession

from partledger.operators.bom.versions import with_bom_usage_counts
from partledger.operators.materials.changes import is_delete
from partledger.operators.materials.history import find_status_transitions
from partledger.parallel import run_concurrently
from partledger.scratch import materialize
from partledger.sources.buckets import StaticLookupTable
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import Extracts
from partledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "material_id": "string",
    "changed_at": "timestamp_ntz",
}
_STATUS_COLUMNS = {**_CHANGE_COLUMNS, "lifecycle_status": "string"}
_ALERT_COLUMNS = {
    **_CHANGE_COLUMNS,
    "previous_status": "string",
    "new_status": "string",
    "affected_boms": "bigint",
    "affected_parents": "bigint",
    "is_turn": "boolean",
}


def stream_obsolescence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a material becomes unavailable, with the number of BOMs and parents that use it on that date.

    A late-arriving change can add or retract an alert, so a change is re-evaluated whenever another is inserted before
    it. The full status history is stored in a table, since a state row would grow unbounded for a hot material.
    """
    job = StreamJob(spark, "obsolescence_alerts", output_dir, pace)
    status_table = KeyedTable(
        spark,
        f"{job.folder}/statuses",
        _STATUS_COLUMNS,
        ["change_id"],
        lookup_by="material_id",
    )
    alert_table = KeyedTable(
        spark, f"{job.folder}/table", _ALERT_COLUMNS, ["change_id"]
    )
    tables = Extracts(spark, data_dir)
    header_lookup = StaticLookupTable(tables["bom_header"], "bom_number")
    item_lookup = StaticLookupTable(
        tables["bom_item"].select("bom_number", "component_material"),
        "component_material",
    )

    def upsert_alerts(batch_df: DataFrame, history_df: DataFrame) -> None:
        transitions_df = materialize(find_status_transitions(batch_df, history_df))
        bom_items_df = materialize(
            item_lookup.matching(
                transitions_df.withColumnRenamed("material_id", "component_material")
            )
        )
        alert_table.upsert(
            with_bom_usage_counts(
                transitions_df,
                "changed_at",
                header_lookup.matching(bom_items_df),
                bom_items_df,
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_df = status_table.matching(batch_df)
        run_concurrently(
            spark,
            lambda: upsert_alerts(batch_df, history_df),
            lambda: status_table.upsert(batch_df.distinct()),
        )

    job.for_each_batch(
        job.source(data_dir, "material_change")
        .filter(~is_delete())
        .select(*_STATUS_COLUMNS),
        process_batch,
    )
    return alert_table.read().filter("is_turn").drop("is_turn")
