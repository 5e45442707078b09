"""Incrementally update suppliers and their golden record cross-reference from landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.functions.dates import parse_date
from partledger.operators.frames import union_all
from partledger.operators.groups import get_first_per_group
from partledger.operators.joins import join_summary
from partledger.operators.landing import reject_if_missing
from partledger.operators.suppliers.duplicates import with_golden_id, with_match_key
from partledger.parallel import run_concurrently
from partledger.plans.changes.batches import BATCHES, split_into_arrival_batches
from partledger.plans.ingestion.landing_zone import LandingZone
from partledger.plans.publishing import resolve_output_dir
from partledger.scratch import materialize
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import Extracts
from partledger.sources.schemas import LANDING_LINE, SUPPLIER_MASTER

_ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")
_RECORD_COLUMNS = {
    **SUPPLIER_MASTER,
    "dedup_key": "string",
    **{name: LANDING_LINE[name] for name in _ARRIVAL_ORDER},
}
_CROSS_REFERENCE_COLUMNS = {
    "supplier_id": "string",
    "origin": "string",
    "dedup_key": "string",
    "golden_sup_id": "string",
}
_MEMBER_COLUMNS = {"dedup_key": "string", "supplier_id": "string"}


class SupplierMaster:
    """The stored supplier records and the cross-reference from each to its golden record.

    Records are written before the cross-reference, which retains their previous groups until it is updated. Retrying
    an interrupted batch therefore recomputes the same groups. A third table indexes each group's current and former
    members, so a batch can look them up without a full table scan.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        base_dir = f"{output_dir}/master"
        self.landing = LandingZone(spark, base_dir, "supplier_master")
        key_args = {"keys": ["supplier_id"], "lookup_by": "supplier_id"}
        self.records = KeyedTable(
            spark,
            f"{base_dir}/suppliers",
            _RECORD_COLUMNS,
            newest_by=_ARRIVAL_ORDER,
            **key_args,
        )
        self._links = KeyedTable(
            spark,
            f"{base_dir}/supplier_golden_ids",
            _CROSS_REFERENCE_COLUMNS,
            **key_args,
        )
        self._members = KeyedTable(
            spark,
            f"{base_dir}/supplier_groups",
            _MEMBER_COLUMNS,
            list(_MEMBER_COLUMNS),
            lookup_by="dedup_key",
        )

    def initialize(self, suppliers: DataFrame) -> None:
        """Initialize the tables from a full extract, unless they already exist."""
        self.records.initialize(with_match_key(suppliers))
        records = self.records.read()
        run_concurrently(
            self.spark,
            lambda: self._members.initialize(records),
            lambda: self._links.initialize(
                with_golden_id(records).withColumn("origin", F.lit("KEPT"))
            ),
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert a batch of landed lines. The latest line per supplier inserts or replaces the entire record."""
        self.landing.load(
            lines,
            self._merge_records,
            lambda parsed: reject_if_missing(parsed, "supplier_id"),
        )

    def cross_reference(self) -> DataFrame:
        """Return each supplier's ID, origin, match key and golden record ID."""
        return self._links.read().withColumnRenamed("supplier_id", "sup_id")

    def _merge_records(self, batch: DataFrame) -> None:
        latest = get_first_per_group(
            batch, ["supplier_id"], [F.desc(name) for name in _ARRIVAL_ORDER]
        )
        upserts = materialize(
            with_match_key(latest).withColumn(
                "created_date", parse_date("created_date")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.records.upsert(upserts),
            lambda: self._members.upsert(upserts),
        )
        origin = (
            F.when(F.isnull("landed_at"), "KEPT")
            .when(F.col("origin").isin("KEPT", "UPDATED"), "UPDATED")
            .otherwise("INSERTED")
        )
        # Most members of a large group keep their golden record and do not need to be rewritten.
        relinked = with_golden_id(self._affected_records(upserts)).filter(
            "touched OR NOT golden_sup_id <=> former_golden"
        )
        self._links.upsert(relinked.withColumn("origin", origin))

    def _affected_records(self, batch: DataFrame) -> DataFrame:
        """Return the batch's stored records and all members of their previous and current groups."""
        upserted = self._linked_records(batch)
        groups = upserted.select(
            F.explode(F.array_compact(F.array("dedup_key", "former_key"))).alias(
                "dedup_key"
            )
        )
        candidates = self._linked_records(
            self._members.matching(groups).join(upserted, "supplier_id", "left_anti")
        )
        current_members = join_summary(
            candidates, groups.distinct(), "dedup_key", "left_semi"
        )
        return union_all([upserted.withColumn("touched", F.lit(True)), current_members])

    def _linked_records(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up stored records by ``supplier_id`` and left join their existing cross-reference entries."""
        records, links = run_concurrently(
            self.spark,
            lambda: self.records.matching(lookup_keys),
            lambda: self._links.matching(lookup_keys),
        )
        previous_links = links.withColumnsRenamed(
            {"dedup_key": "former_key", "golden_sup_id": "former_golden"}
        )
        records = records.select(
            "supplier_id", "created_date", "dedup_key", "landed_at"
        )
        return materialize(records.join(previous_links, "supplier_id", "left"))


def golden_supplier_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge landed supplier files into the supplier master and return the golden record cross-reference."""
    tables = Extracts(spark, data_dir)
    master = SupplierMaster(spark, resolve_output_dir(spark, output_dir))
    master.initialize(tables["supplier_master"])
    supplier_lines = tables["landing_line"].filter(
        F.col("source_table") == "supplier_master"
    )
    for batch in split_into_arrival_batches(supplier_lines, "landed_at", batches):
        master.merge(batch)
    return master.cross_reference()
