"""Apply the change data capture (CDC) feed to the material master.

Changes can arrive late, out of order or duplicated, so they are always ordered by event time (``CHANGE_ORDER``)
rather than by arrival time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.operators.frames import union_all
from partledger.operators.groups import get_first_per_group
from partledger.operators.standardize import TRACKED_FIELDS, conform_materials
from partledger.sources.schemas import MATERIAL_MASTER

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether a change deletes its material."""
    return F.col("change_type").eqNullSafe("D")


def get_changes_after(
    changes: DataFrame, extract_date: date, until: date | None = None
) -> DataFrame:
    """Return the changes made after ``extract_date``, up to and including ``until`` if given."""

    def is_after(cutoff_date: date) -> Column:
        return F.col("changed_at") >= F.date_add(F.lit(cutoff_date), 1).cast(
            "timestamp_ntz"
        )

    return changes.filter(
        is_after(extract_date)
        if until is None
        else is_after(extract_date) & ~is_after(until)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each material."""
    return get_first_per_group(
        changes, ["material_id"], [F.desc(name) for name in CHANGE_ORDER]
    )


def apply_changes(materials: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each material's latest change to the master as an upsert or a delete."""
    latest = get_latest_changes(changes)
    unchanged = materials.join(latest, "material_id", "left_anti")
    return union_all([unchanged, latest.filter(~is_delete()).select(*MATERIAL_MASTER)])


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the materials inserted, deleted, or updated in a tracked field between two snapshots of the master."""

    def select_tracked_fields(snapshot: DataFrame, alias: str) -> DataFrame:
        fields = F.struct(*TRACKED_FIELDS).alias(alias)
        return conform_materials(snapshot).select(
            F.col("mat_id").alias("material_id"), fields
        )

    change_kind = (
        F.when(F.isnull("old"), "INSERTED")
        .when(F.isnull("new"), "DELETED")
        .otherwise("UPDATED")
    )
    changed_fields = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in TRACKED_FIELDS
    ]
    return (
        select_tracked_fields(old_snapshot, "old")
        .join(select_tracked_fields(new_snapshot, "new"), "material_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "material_id",
            change_kind.alias("change_kind"),
            F.when(change_kind == "UPDATED", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            F.col("old.std_cost").alias("old_cost"),
            F.col("new.std_cost").alias("new_cost"),
        )
    )


def diff_from_changes(materials: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``diff_snapshots`` of the master before and after ``apply_changes``, comparing only affected materials."""
    latest = get_latest_changes(changes)
    return diff_snapshots(
        materials.join(latest, "material_id", "left_semi"), latest.filter(~is_delete())
    )
