"""Analyze BOM versions over time: changes between two days, validity overlaps and gaps, and part usage by day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.operators.bom.structure import (
    get_active_headers,
    get_edges_on_days,
    is_valid_on_day,
)
from partledger.operators.intervals import find_overlapping_pairs, find_interval_gaps
from partledger.operators.joins import hide_partitioning, join_as_of, join_summary

# Headers that share this key are versions of the same BOM.
_VERSION_KEY = ("parent_material", "plant", "bom_usage")


def find_structure_changes(
    headers: DataFrame, items: DataFrame, old_day: date, new_day: date
) -> DataFrame:
    """Find each parent's direct components that were added, removed or changed in quantity between two days."""

    def sum_quantity_on(day_index: int) -> Column:
        return F.sum(F.when(is_valid_on_day(day_index), F.zeroifnull("quantity"))).cast(
            "decimal(38,3)"
        )

    change_kind = (
        F.when(F.isnull("old_qty"), "ADDED")
        .when(F.isnull("new_qty"), "REMOVED")
        .otherwise("QUANTITY")
    )
    return (
        get_edges_on_days(headers, items, [old_day, new_day])
        .filter(F.col("component_material").isNotNull())
        .groupBy("parent_material", "component_material")
        .agg(sum_quantity_on(0).alias("old_qty"), sum_quantity_on(1).alias("new_qty"))
        .filter(~F.col("old_qty").eqNullSafe(F.col("new_qty")))
        .select(
            "parent_material",
            "component_material",
            change_kind.alias("change_kind"),
            "old_qty",
            "new_qty",
        )
    )


def find_validity_overlaps(headers: DataFrame, as_of: date) -> DataFrame:
    """Find pairs of active versions with overlapping validity per parent, plant and usage. Overlaps double-count parts."""
    pairs = find_overlapping_pairs(
        get_active_headers(headers),
        _VERSION_KEY,
        "bom_number",
        "valid_from",
        "valid_to",
    )
    return pairs.select(
        F.col("id_a").alias("bom_a"),
        F.col("id_b").alias("bom_b"),
        *_VERSION_KEY,
        "overlap_from",
        "overlap_to",
        F.lit(as_of)
        .between(F.col("overlap_from"), F.col("overlap_to"))
        .alias("is_current"),
    )


def find_validity_gaps(headers: DataFrame, as_of: date) -> DataFrame:
    """Find gaps between the validity periods of active versions per parent, plant and usage."""
    return find_interval_gaps(
        get_active_headers(headers), _VERSION_KEY, "valid_from", "valid_to"
    ).withColumns(
        {
            "gap_days": F.datediff("gap_to", "gap_from") + 1,
            "is_current": F.lit(as_of).between(F.col("gap_from"), F.col("gap_to")),
        }
    )


def with_bom_usage_counts(
    events: DataFrame, timestamp_column: str, headers: DataFrame, items: DataFrame
) -> DataFrame:
    """Add counts of active BOMs and distinct parents using each event's ``material_id`` on its ``timestamp_column`` date.

    The new columns are ``affected_boms`` and ``affected_parents``. ``events`` is scanned multiple times.
    """
    event_materials = events.select(
        F.col("material_id").alias("component_material")
    ).distinct()
    matching_items = join_summary(
        items, event_materials, "component_material", "left_semi"
    )
    timeline = _build_usage_timeline(
        headers, hide_partitioning(matching_items, ["component_material"])
    )
    dated_events = events.withColumn("day", F.unix_date(F.to_date(timestamp_column)))
    events_with_counts = join_as_of(dated_events, timeline, "material_id", "day").drop(
        "day"
    )
    return events_with_counts.fillna(0, ["affected_boms", "affected_parents"])


def _build_usage_timeline(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Count the active BOMs and distinct parents using each ``material_id``, effective from each ``day`` (epoch days).

    Each BOM contributes +1 on its first valid day and -1 the day after its last. Running sums then give the counts for
    any date, which avoids a range join between dates and every BOM of a widely used part.
    """
    usage_deltas = (
        items.select("bom_number", F.col("component_material").alias("material_id"))
        .distinct()
        .join(get_active_headers(headers), "bom_number")
        .selectExpr(
            "material_id",
            "parent_material",
            "stack(2, unix_date(valid_from), 1, unix_date(valid_to) + 1, -1) AS (day, boms)",
        )
    )
    parent_deltas = usage_deltas.groupBy("material_id", "parent_material", "day").agg(
        F.sum("boms").alias("boms")
    )
    running_count = F.sum("boms").over(
        Window.partitionBy("material_id", "parent_material").orderBy("day")
    )
    parent_deltas = parent_deltas.withColumn(
        "parents",
        (running_count > 0).cast("int") - (running_count > F.col("boms")).cast("int"),
    )
    running_window = Window.partitionBy("material_id").orderBy("day")
    return parent_deltas.groupBy("material_id", "day").agg(
        F.sum(F.sum("boms")).over(running_window).alias("affected_boms"),
        F.sum(F.sum("parents")).over(running_window).alias("affected_parents"),
    )
