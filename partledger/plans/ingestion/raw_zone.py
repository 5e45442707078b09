"""The raw zone: an exact, typed copy of the ERP extracts in Parquet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from partledger.operators.quality.profiling import compute_control_totals
from partledger.parallel import run_concurrently
from partledger.plans.publishing import resolve_output_dir
from partledger.sources.readers import Extracts, register_views
from partledger.sources.schemas import ERP_EXTRACTS
from partledger.sources.writers import write_parquet

RAW_ZONE = "raw"


def load_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ERP extracts unchanged into the raw zone, register them as SQL views, and return their control totals.

    The raw zone (``raw`` under the output directory) can be used as the input directory of any other job.
    """
    extracts = run_concurrently(
        spark,
        *[partial(Extracts(spark, data_dir).read_once, name) for name in ERP_EXTRACTS],
    )
    raw_dir = f"{resolve_output_dir(spark, output_dir)}/{RAW_ZONE}"
    writers = [
        partial(write_parquet, df, f"{raw_dir}/{name}.parquet")
        for name, df in zip(ERP_EXTRACTS, extracts)
    ]
    raw_tables = dict(zip(ERP_EXTRACTS, run_concurrently(spark, *writers)))
    register_views(raw_tables)
    return compute_control_totals(raw_tables)
