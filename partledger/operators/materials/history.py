"""Derive material history from the change feed: SCD Type 2 versions, status transitions and point-in-time status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE
from partledger.operators.frames import union_all
from partledger.operators.groups import OrderedGroups, ScanSpec, get_first_per_group
from partledger.operators.joins import join_as_of, join_summary
from partledger.operators.materials.changes import CHANGE_ORDER, is_delete
from partledger.operators.materials.lifecycle import is_unavailable
from partledger.operators.purchasing import line_value
from partledger.operators.standardize import TRACKED_FIELDS, conform_materials
from partledger.scratch import materialize
from partledger.vocabulary import UNAVAILABLE_STATUSES

TRACKED_CHANGE_COLUMNS = {
    "material_id": "string",
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
    "is_delete": "boolean",
    "description": "string",
    "status": "string",
    "uom": "string",
    "std_cost": AMOUNT_TYPE,
}
TIMELINE_COLUMNS = {
    **TRACKED_CHANGE_COLUMNS,
    "version_no": "int",
    "valid_to": "timestamp_ntz",
}
TIMELINE_KEY = ("material_id", "changed_at")


def select_tracked_changes(changes: DataFrame) -> DataFrame:
    """Conform the change records and select ``TRACKED_CHANGE_COLUMNS``."""
    conformed = conform_materials(changes).withColumns(
        {"material_id": F.col("mat_id"), "is_delete": is_delete()}
    )
    return conformed.select(*TRACKED_CHANGE_COLUMNS)


def build_version_timeline(tracked_changes: DataFrame) -> DataFrame:
    """Keep the latest change per material and timestamp, and add ``version_no`` and ``valid_to``.

    Both columns are set only on changes that start a version, which excludes deletes and no-op updates to the tracked
    fields. Those rows stay in the timeline because a late-arriving earlier change can turn a no-op into a version.
    """
    deduplicated = get_first_per_group(
        tracked_changes, TIMELINE_KEY, [F.desc("change_id")]
    )
    groups = OrderedGroups.measure(tracked_changes, ["material_id"], ["changed_at"])
    state = F.struct("is_delete", *TRACKED_FIELDS)
    lagged = groups.scan(deduplicated, ScanSpec(previous={"state_before": state}))

    starts_version = ~F.col("is_delete") & ~state.eqNullSafe(F.col("state_before"))
    end_ts = F.when(starts_version | F.col("is_delete"), F.col("changed_at"))
    versioned = groups.scan(
        lagged,
        ScanSpec(
            totals={"versions": starts_version.cast("int")}, following={"ends": end_ts}
        ),
    )
    return versioned.select(
        *tracked_changes.columns,
        F.when(starts_version, F.col("versions")).cast("int").alias("version_no"),
        F.when(starts_version, F.col("ends")).alias("valid_to"),
    )


def compute_timeline_upserts(batch: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the rows to upsert into the stored version timeline for a batch from ``select_tracked_changes``.

    Unchanged rows are excluded to avoid rewriting the full history of frequently updated materials on every batch.
    """
    version = F.struct("version_no", "valid_to")
    existing = _filter_to_batch_materials(timeline, batch).select(
        *batch.columns, version.alias("stored_version")
    )
    rebuilt = build_version_timeline(union_all([existing, batch]))
    return rebuilt.filter(~version.eqNullSafe(F.col("stored_version"))).drop(
        "stored_version"
    )


def build_scd2_history(timeline: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from a version timeline, with one row per version. ``valid_to`` is exclusive."""
    return timeline.filter(F.isnotnull("version_no")).select(
        "material_id",
        "version_no",
        "description",
        "status",
        "uom",
        "std_cost",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def find_status_transitions(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return changes with an unavailable status that are in the batch or directly follow a late-arriving change in it.

    Each row includes ``previous_status`` and ``is_turn``, which is true unless the material was already unavailable.
    Neither input may contain deletes. Duplicate changes are counted once.
    """
    combined = union_all(
        [
            _filter_to_batch_materials(earlier, batch),
            batch.withColumn("is_new", F.lit(True)),
        ]
    )
    deduplicated = combined.groupBy(*batch.columns).agg(
        F.bool_or("is_new").alias("is_new")
    )
    groups = OrderedGroups.measure(combined, ["material_id"], CHANGE_ORDER)
    lagged = groups.scan(
        deduplicated,
        ScanSpec(previous={"before": F.struct("lifecycle_status", "is_new")}),
    )
    return lagged.filter(
        is_unavailable() & (F.col("is_new") | F.col("before.is_new"))
    ).select(
        "change_id",
        "material_id",
        "changed_at",
        F.col("before.lifecycle_status").alias("previous_status"),
        F.col("lifecycle_status").alias("new_status"),
        F.coalesce(~is_unavailable("before.lifecycle_status"), F.lit(True)).alias(
            "is_turn"
        ),
    )


def find_orders_while_unavailable(
    order_lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return order lines whose material was unavailable or deleted as of the start of the order date."""
    status = F.when(is_delete(), "DELETED").otherwise(F.col("lifecycle_status"))
    unavailable_status = F.when(status.isin("DELETED", *UNAVAILABLE_STATUSES), status)
    statuses = changes.select(
        "material_id",
        F.date_add(F.to_date("changed_at"), 1).alias("po_date"),
        unavailable_status.alias("status_at_order"),
        *CHANGE_ORDER,
    )
    daily_statuses = get_first_per_group(
        statuses, ["material_id", "po_date"], [F.desc(name) for name in CHANGE_ORDER]
    )
    ever_unavailable = (
        statuses.filter(F.isnotnull("status_at_order")).select("material_id").distinct()
    )
    line_columns = ["po_number", "line_number", "material_id", "supplier_id", "po_date"]
    candidate_lines = materialize(
        join_summary(order_lines, ever_unavailable, "material_id", "left_semi").select(
            *line_columns, line_value().cast(TOTAL_TYPE).alias("line_value")
        )
    )
    return (
        join_as_of(
            candidate_lines, daily_statuses.drop("changed_at"), "material_id", "po_date"
        )
        .filter(F.isnotnull("status_at_order"))
        .select(*line_columns, "status_at_order", "change_id", "line_value")
    )


def _filter_to_batch_materials(df: DataFrame, batch: DataFrame) -> DataFrame:
    return join_summary(
        df, batch.select("material_id").distinct(), "material_id", "left_semi"
    )
