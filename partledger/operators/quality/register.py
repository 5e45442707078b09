"""Track data quality violations across runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTER_KEY = ["rule_id", "entity_id"]
REGISTER_COLUMNS = {
    "rule_id": "string",
    "entity_id": "string",
    "severity": "string",
    "detail": "string",
    "state": "string",
    "first_seen": "date",
    "last_seen": "date",
    "resolved_on": "date",
}


def compute_register_upserts(
    register: DataFrame, violations: DataFrame, run_date: date
) -> DataFrame:
    """Return the rows to upsert into the register for a run. ``violations`` must have one row per rule and entity.

    A violation is ``NEW`` in the run that first detects it, ``OPEN`` in later runs and ``RESOLVED`` in the first run
    where it is absent. States are derived from dates rather than the previous state, so rerunning the latest run is
    idempotent.
    """
    current_violations = violations.select(
        *REGISTER_KEY, F.struct("severity", "detail").alias("now")
    )
    is_detected = F.col("now").isNotNull()
    first_seen = F.coalesce("first_seen", F.lit(run_date))
    return (
        register.join(current_violations, REGISTER_KEY, "full")
        .filter(is_detected | F.isnull("resolved_on"))
        .select(
            *REGISTER_KEY,
            F.coalesce("now.severity", "severity").alias("severity"),
            F.coalesce("now.detail", "detail").alias("detail"),
            F.when(~is_detected, "RESOLVED")
            .when(first_seen == run_date, "NEW")
            .otherwise("OPEN")
            .alias("state"),
            first_seen.alias("first_seen"),
            F.when(is_detected, run_date)
            .otherwise(F.col("last_seen"))
            .alias("last_seen"),
            F.when(~is_detected, run_date).alias("resolved_on"),
        )
    )
