"""Incrementally update the material master and its history from the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.defaults import AS_OF
from partledger.operators.materials import changes, history
from partledger.plans import inputs
from partledger.plans.changes.batches import BATCHES, split_into_arrival_batches
from partledger.plans.publishing import resolve_output_dir
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import Extracts
from partledger.sources.schemas import MATERIAL_CHANGE, MATERIAL_MASTER


class MaterialMaster:
    """The stored material master.

    Each row retains its change metadata, and deletes are stored as tombstones. A late-arriving older change
    therefore never overwrites a newer one, and batches can be merged in any order.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/master/materials"
        self._table = KeyedTable(
            spark,
            path,
            MATERIAL_CHANGE,
            ["material_id"],
            newest_by=changes.CHANGE_ORDER,
        )

    def initialize(self, materials: DataFrame) -> None:
        """Initialize the table from a full extract, unless it already exists."""
        self._table.initialize(materials)

    def merge(self, batch: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes."""
        self._table.upsert(changes.get_latest_changes(batch))

    def read(self) -> DataFrame:
        """Return non-deleted materials, with ``last_change_id`` set for rows that came from the change feed."""
        non_deleted = self._table.read().filter(~changes.is_delete())
        return non_deleted.select(
            *MATERIAL_MASTER, F.col("change_id").alias("last_change_id")
        )


class MaterialHistory:
    """The stored SCD Type 2 history. A batch renumbers only its materials' versions and writes only changed rows."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/master/material_history"
        self._table = KeyedTable(
            spark,
            path,
            history.TIMELINE_COLUMNS,
            history.TIMELINE_KEY,
            lookup_by="material_id",
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of changes, closing, splitting and renumbering stored versions as needed."""
        self._table.upsert(
            history.compute_timeline_upserts(
                history.select_tracked_changes(batch), self._table.matching(batch)
            )
        )

    def read(self) -> DataFrame:
        """Return one row per material version."""
        return history.build_scd2_history(self._table.read())


def material_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    batches: int = BATCHES,
) -> DataFrame:
    """Initialize the master from the ``as_of`` extract, merge all later changes in batches, and return the result."""
    tables = Extracts(spark, data_dir)
    master = MaterialMaster(spark, resolve_output_dir(spark, output_dir))
    master.initialize(tables["material_master"])
    for batch in split_into_arrival_batches(
        changes.get_changes_after(tables["material_change"], as_of),
        "extracted_at",
        batches,
    ):
        master.merge(batch)
    return master.read()


def material_history_scd2(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Build the history of each material's description, status, unit and cost, with one interval per version."""
    history_table = MaterialHistory(spark, resolve_output_dir(spark, output_dir))
    for batch in split_into_arrival_batches(
        Extracts(spark, data_dir)["material_change"], "extracted_at", batches
    ):
        history_table.merge(batch)
    return history_table.read()


def material_change_detection(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the materials that downstream systems must reload because of the changes made after ``as_of``."""
    tables = Extracts(spark, data_dir)
    later_changes = changes.get_changes_after(tables["material_change"], as_of)
    return changes.diff_from_changes(tables["material_master"], later_changes)


def orders_against_material_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that were placed while their material was obsolete, blocked, discontinued or deleted."""
    tables = Extracts(spark, data_dir)
    return history.find_orders_while_unavailable(
        inputs.placed_lines(tables), tables["material_change"]
    )
