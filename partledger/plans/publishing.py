"""Shared helpers for writing job outputs."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.functions.dates import local_timestamp
from partledger.operators.frames import union_all
from partledger.plans import layout
from partledger.scratch import new_scratch_path
from partledger.sources import filesystem
from partledger.sources.writers import write_csv, write_parquet


@dataclass(frozen=True)
class JobOutput:
    """A job's main ``result``, plus DataFrames that read back its published ``tables`` and load report."""

    result: DataFrame
    tables: Mapping[str, DataFrame]
    load_report: DataFrame


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory if it is not set."""
    return output_dir or new_scratch_path(spark, "output")


def require_separate_dir(spark: SparkSession, output_dir: str, data_dir: str) -> str:
    """Return ``output_dir``, raising if it is the input directory. For jobs whose outputs reuse input table names."""
    if filesystem.qualify_path(spark, output_dir) == filesystem.qualify_path(
        spark, data_dir
    ):
        raise ValueError(f"Writing to {output_dir} would overwrite the input.")
    return output_dir


def write_load_report(
    job: str,
    tables: Mapping[str, DataFrame],
    table_names: Iterable[str],
    output_dir: str,
    as_of: date,
    run_ts: datetime,
) -> DataFrame:
    """Overwrite ``reports/JOB_inputs`` with the row count of each of the job's input tables."""
    row_counts = union_all(
        tables[name].agg(
            F.lit(job).alias("job"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows_loaded"),
        )
        for name in table_names
    )
    load_report = row_counts.withColumns(
        {"as_of": F.lit(as_of), "run_ts": local_timestamp(run_ts)}
    )
    return write_csv(
        load_report.coalesce(1), f"{output_dir}/{layout.REPORTS}/{job}_inputs"
    )


def build_report_writers(
    output_dir: str, **reports: DataFrame
) -> list[Callable[[], DataFrame]]:
    """Return one callable per report that overwrites ``reports/NAME`` as CSV with a header row."""
    return [
        partial(write_csv, df, f"{output_dir}/{layout.REPORTS}/{name}")
        for name, df in reports.items()
    ]


def write_parquet_and_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``PATH.parquet``, then ``PATH.csv`` from the Parquet output, so ``df`` is computed only once."""
    parquet_df = write_parquet(df, f"{path}.parquet")
    write_csv(parquet_df, f"{path}.csv")
    return parquet_df
