"""Quality gate job: release a consistent set of extracts for analytics and quarantine the remaining rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.frames import union_all
from partledger.operators.quality.gate import RELEASED, with_outcomes
from partledger.parallel import run_concurrently
from partledger.plans.publishing import resolve_output_dir, require_separate_dir
from partledger.sources.readers import Extracts
from partledger.sources.schemas import ERP_EXTRACTS
from partledger.sources.writers import write_json, write_parquet

RELEASED_ZONE = "released"
QUARANTINE_ZONE = "quarantine"
RELEASE_AUDIT = "release_audit"


def quality_gate_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and their dependents, release the rest, and return row counts per table and outcome.

    The tables written to ``released`` in the output directory can be used as input for other jobs.
    """
    tables = Extracts(spark, data_dir).require(ERP_EXTRACTS)
    output_dir = resolve_output_dir(spark, output_dir)
    released_dir = require_separate_dir(
        spark, f"{output_dir}/{RELEASED_ZONE}", data_dir
    )
    quarantine_dir = require_separate_dir(
        spark, f"{output_dir}/{QUARANTINE_ZONE}", data_dir
    )

    def split_and_write(name: str, df: DataFrame) -> DataFrame:
        is_released = F.col("outcome") == RELEASED
        released = write_parquet(
            df.filter(is_released).drop("outcome"), f"{released_dir}/{name}.parquet"
        )
        quarantined = write_parquet(
            df.filter(~is_released), f"{quarantine_dir}/{name}.parquet"
        )
        written = quarantined.unionByName(
            released.withColumn("outcome", F.lit(RELEASED))
        )
        return written.select(F.lit(name).alias("table_name"), "outcome")

    outcomes = union_all(
        run_concurrently(
            spark,
            *[
                partial(split_and_write, *table)
                for table in with_outcomes(tables).items()
            ],
        )
    )
    counts = outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )
    return write_json(counts, f"{output_dir}/{RELEASE_AUDIT}")
