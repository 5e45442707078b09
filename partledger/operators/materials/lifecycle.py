"""Filter raw material records by lifecycle status or material type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.vocabulary import FINISHED_GOOD, UNAVAILABLE_STATUSES


def is_active(status: str = "lifecycle_status") -> Column:
    """Check whether the status column is ``ACTIVE``. Evaluates to null for a null status."""
    return F.col(status) == "ACTIVE"


def is_unavailable(status: str = "lifecycle_status") -> Column:
    """Check whether the status column is obsolete, blocked or discontinued. Evaluates to null for a null status."""
    return F.col(status).isin(*UNAVAILABLE_STATUSES)


def get_finished_goods(materials: DataFrame) -> DataFrame:
    """Return the ``material_id`` of every finished good."""
    return materials.filter(F.col("material_type") == FINISHED_GOOD).select(
        "material_id"
    )
