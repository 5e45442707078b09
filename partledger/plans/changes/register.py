"""Track material rule violations across runs in an exception register."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.defaults import AS_OF, FEED_END
from partledger.operators.materials.changes import apply_changes, get_changes_after
from partledger.operators.quality.register import (
    REGISTER_COLUMNS,
    REGISTER_KEY,
    compute_register_upserts,
)
from partledger.operators.quality.rules import find_violations
from partledger.operators.quality.standard_rules import MATERIAL_ROW_RULES
from partledger.plans.publishing import resolve_output_dir
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import Extracts

log = logging.getLogger(__name__)


class ExceptionRegister:
    """The stored state of every row-level material rule violation detected in any run."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = KeyedTable(
            spark, f"{output_dir}/exceptions/register", REGISTER_COLUMNS, REGISTER_KEY
        )

    def record_run(self, materials: DataFrame, run_date: date) -> None:
        """Validate a master snapshot and upsert the results. A run older than the latest one is ignored."""
        register = self.read()
        if not register.filter(
            F.greatest("last_seen", "resolved_on") > run_date
        ).isEmpty():
            log.warning(
                "The register already holds a run after %s; that run is not recorded.",
                run_date,
            )
            return
        violations = find_violations(
            {"material_master": materials}, MATERIAL_ROW_RULES, run_date
        )
        self._table.upsert(compute_register_upserts(register, violations, run_date))

    def read(self) -> DataFrame:
        """Return the register, with one row per rule and material."""
        return self._table.read()


def exception_register_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    later_run: date | None = None,
) -> DataFrame:
    """Validate the master before and after the changes since ``as_of``; return new, open and resolved violations.

    The second run is dated ``later_run`` and includes changes up to that date. If ``later_run`` is omitted, it
    includes all changes and is dated ``FEED_END``.
    """
    tables = Extracts(spark, data_dir)
    materials = tables["material_master"]
    register = ExceptionRegister(spark, resolve_output_dir(spark, output_dir))
    register.record_run(materials, as_of)
    updated_materials = apply_changes(
        materials, get_changes_after(tables["material_change"], as_of, until=later_run)
    )
    register.record_run(updated_materials, later_run or FEED_END)
    return register.read()
