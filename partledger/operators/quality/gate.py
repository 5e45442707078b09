"""Data quality gate that identifies a referentially consistent subset of the ERP extracts for analytics."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.codes import is_allowed
from partledger.operators.joins import join_summary
from partledger.operators.quality.integrity import FOREIGN_KEYS, ForeignKey
from partledger.operators.quality.rules import Tables
from partledger.parallel import run_concurrently
from partledger.scratch import materialize
from partledger.sources.schemas import ERP_EXTRACTS
from partledger.vocabulary import VALID_UNITS

RELEASED = "RELEASED"


def with_outcomes(tables: Tables) -> dict[str, DataFrame]:
    """Add an ``outcome`` column to each extract, set to the first outcome that applies to the row.

    - ``INVALID_UNIT``: the material has no valid unit of measure.
    - ``DANGLING``: a foreign key is null or has no matching parent row.
    - ``DEPENDENT``: a parent row is ``INVALID_UNIT``, ``DANGLING`` or ``DEPENDENT``.
    - ``INCOMPLETE_BOM``: the row belongs to a BOM with a rejected item. The whole BOM is rejected because a partial
      one would be costed and planned as if it were complete.
    - ``RELEASED``: all other rows.
    """
    references = {
        name: [key for key in FOREIGN_KEYS if key.child_table == name]
        for name in ERP_EXTRACTS
    }
    sorter = TopologicalSorter(
        {name: {key.parent_table for key in keys} for name, keys in references.items()}
    )
    sorter.prepare()
    checked: dict[str, DataFrame] = {}
    while ready := sorter.get_ready():
        tasks = [
            partial(_assign_outcome, name, tables[name], references[name], checked)
            for name in ready
        ]
        checked |= zip(ready, run_concurrently(tables[ready[0]].sparkSession, *tasks))
        sorter.done(*ready)

    incomplete_boms = (
        checked["bom_item"]
        .filter(F.col("outcome") != RELEASED)
        .groupBy("bom_number")
        .count()
    )
    bom_outcome = F.when(
        (F.col("outcome") == RELEASED) & F.isnotnull("count"), "INCOMPLETE_BOM"
    )
    for name in ("bom_header", "bom_item"):
        joined = join_summary(checked[name], incomplete_boms, "bom_number", "left")
        checked[name] = joined.withColumn(
            "outcome", F.coalesce(bom_outcome, "outcome")
        ).select(*checked[name].columns)
    return checked


def _assign_outcome(
    name: str, rows: DataFrame, references: list[ForeignKey], judged: Tables
) -> DataFrame:
    """Add ``outcome`` based on the row's unit of measure or the outcomes of its parent rows in ``judged``."""
    if not references:
        is_valid = (
            is_allowed("uom", VALID_UNITS) if name == "material_master" else F.lit(True)
        )
        return rows.withColumn(
            "outcome", F.when(is_valid, RELEASED).otherwise("INVALID_UNIT")
        )
    joined = rows
    for key in references:
        parents = judged[key.parent_table].select(
            key.parent_column, F.col("outcome") == RELEASED
        )
        joined = joined.join(
            parents.toDF(key.child_column, f"{key.child_column}_is_sound"),
            key.child_column,
            "left",
        )
    fk_checks = F.array(*[f"{key.child_column}_is_sound" for key in references])
    outcome = F.when(F.exists(fk_checks, F.isnull), "DANGLING").when(
        F.array_contains(fk_checks, False), "DEPENDENT"
    )
    return materialize(
        joined.select(*rows.columns, outcome.otherwise(RELEASED).alias("outcome"))
    )
