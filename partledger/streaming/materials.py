"""Streaming jobs over the material master change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.joins import join_null_safe
from partledger.operators.materials.changes import CHANGE_ORDER, is_delete
from partledger.operators.quality.rules import check_rows
from partledger.operators.quality.standard_rules import MATERIAL_ROW_RULES
from partledger.operators.standardize import conform_materials
from partledger.parallel import run_concurrently
from partledger.scratch import materialize
from partledger.sources.keyed_table import KeyedTable
from partledger.streaming.counts import RunningCounts
from partledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_STATE_COLUMNS = (
    "change_id",
    "changed_at",
    "description",
    "uom",
    "status",
    "std_cost",
    "uom_is_valid",
)
_MARKER_COLUMNS = {
    "change_date": "date",
    "change_mark": "bigint",
    "material_mark": "string",
    "first_batch": "bigint",
}
_MARKER_KEY = ("change_date", "change_mark", "material_mark")


def stream_material_current_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the standardized current state of every material.

    Deletes stay in the state as tombstones, so an older update that arrives late cannot restore a deleted material.
    """
    job = StreamJob(spark, "material_current_state", output_dir, pace)
    state = F.struct(*_STATE_COLUMNS, is_delete().alias("is_deleted"))
    latest_df = (
        conform_materials(job.source(data_dir, "material_change"))
        .groupBy("mat_id")
        .agg(F.max_by(state, F.struct(*CHANGE_ORDER)).alias("state"))
        .select("mat_id", "state.*")
    )
    return (
        job.maintain(latest_df, ["mat_id"])
        .filter(~F.col("is_deleted"))
        .drop("is_deleted")
    )


def stream_material_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming changes against the material row rules, emitting one alert per change and violated rule.

    Redelivered changes are deduplicated after validation, so only violations are kept in the state store.
    """
    job = StreamJob(spark, "material_rule_alerts", output_dir, pace)
    violations_df = check_rows(
        job.source(data_dir, "material_change").filter(~is_delete()), MATERIAL_ROW_RULES
    )
    alerts_df = violations_df.select(
        "change_id", "rule_id", "severity", "material_id", "changed_at"
    )
    return job.append(alerts_df.dropDuplicates(["change_id", "rule_id"]))


def stream_daily_change_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily audit counts for the feed: changes by type, distinct materials, and changes extracted late.

    Streaming aggregations do not support exact distinct counts. Each change therefore emits two markers for its date,
    one for the change ID and one for the material. Each marker is stored once, so counting only new ones is exact.
    Markers are deduplicated in a batch query, where partial aggregation reduces hot material keys before the shuffle;
    stateful streaming deduplication would not.
    """
    job = StreamJob(spark, "daily_change_audit", output_dir, pace)
    marker_table = KeyedTable(
        spark,
        f"{job.folder}/marks",
        _MARKER_COLUMNS,
        _MARKER_KEY,
        lookup_by="change_date",
    )
    daily_counts = RunningCounts(
        spark,
        f"{job.folder}/table",
        {"change_date": "date"},
        list(_build_daily_count_exprs()),
    )
    is_late = F.col("extracted_at") > F.col("changed_at") + F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        markers_df = batch_df.withColumn("is_late", is_late).selectExpr(
            "to_date(changed_at) AS change_date",
            "stack(2, change_id, NULL, change_type, is_late, NULL, material_id, NULL, NULL)"
            " AS (change_mark, material_mark, change_type, is_late)",
        )
        seen_markers_df = (
            marker_table.matching(markers_df)
            .filter(F.col("first_batch") < batch_id)
            .select(*_MARKER_KEY)
        )
        new_markers_df = materialize(
            join_null_safe(
                markers_df.distinct(), seen_markers_df, _MARKER_KEY, "left_anti"
            )
        )
        counts_df = new_markers_df.groupBy("change_date").agg(
            *[expr.alias(name) for name, expr in _build_daily_count_exprs().items()]
        )
        upserts_df = new_markers_df.withColumn(
            "first_batch", F.lit(batch_id).cast("bigint")
        )
        run_concurrently(
            spark,
            lambda: marker_table.upsert(upserts_df),
            lambda: daily_counts.add(counts_df, batch_id),
        )

    changes_df = job.source(data_dir, "material_change")
    job.for_each_batch(
        changes_df.select(
            "change_id", "change_type", "changed_at", "extracted_at", "material_id"
        ),
        process_batch,
    )
    return daily_counts.read()


def _build_daily_count_exprs() -> dict[str, Column]:
    change_types = {"inserts": "I", "updates": "U", "deletes": "D"}
    return {
        "changes": F.count("change_mark"),
        **{
            name: F.count_if(F.col("change_type") == code)
            for name, code in change_types.items()
        },
        "materials": F.count("material_mark"),
        "late_changes": F.count_if("is_late"),
    }
