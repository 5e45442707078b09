"""Track which jobs in a refresh have published their outputs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.frames import union_all
from partledger.plans.layout import JOB_OUTPUTS
from partledger.sources import filesystem
from partledger.sources.readers import empty_table
from partledger.sources.schemas import to_ddl
from partledger.sources.writers import write_json

_REPORT_COLUMNS = {"output_name": "string", "job": "string", "row_count": "bigint"}
_COLUMNS = {**_REPORT_COLUMNS, "run": "string", "outputs": "string"}


@dataclass(frozen=True)
class RunLog:
    """Log of published tables and their row counts, stored as one JSON record per job in the output directory.

    A run is identified by its input file signature (``inputs``, from ``compute_file_signature``), as-of date and
    timestamp. Each record is written after the job's last output and includes the output file signature. It is valid
    only while the input and output files are unchanged, so corrupted, truncated or overwritten tables are never
    reported as published.
    """

    spark: SparkSession
    output_dir: str
    inputs: str
    as_of: date
    run_ts: datetime

    def published(self, job: str) -> DataFrame:
        """Return ``output_name``, ``job`` and ``row_count`` for each table the job has published in this run."""
        log_path = self._path(job)
        output_paths = self._outputs(job)
        if not all(
            filesystem.is_complete(self.spark, path)
            for path in (log_path, *output_paths)
        ):
            return empty_table(self.spark, _REPORT_COLUMNS)
        is_current = (F.col("run") == self._run) & (
            F.col("outputs") == compute_file_signature(self.spark, output_paths)
        )
        return (
            self.spark.read.json(log_path, to_ddl(_COLUMNS))
            .filter(is_current)
            .select(*_REPORT_COLUMNS)
        )

    def is_finished(self, job: str) -> bool:
        """Return whether the job has published its outputs in this run."""
        return not self.published(job).isEmpty()

    def finish(self, job: str, tables: Mapping[str, DataFrame]) -> None:
        """Mark the job as finished, recording the row count read back from each of its output tables."""
        counts = union_all(
            df.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        )
        metadata = {
            "job": job,
            "run": self._run,
            "outputs": compute_file_signature(self.spark, self._outputs(job)),
        }
        record = counts.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        write_json(record.select(*_COLUMNS), self._path(job))

    @property
    def _run(self) -> str:
        return f"{self.inputs}, as of {self.as_of}, run at {self.run_ts}"

    def _path(self, job: str) -> str:
        return f"{self.output_dir}/run_log/{job}"

    def _outputs(self, job: str) -> list[str]:
        return [f"{self.output_dir}/{subdir}" for subdir in JOB_OUTPUTS[job]]


def compute_file_signature(spark: SparkSession, paths: list[str]) -> str:
    """Return a fingerprint of the path, size and modification time of every file under ``paths``."""
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{count} files with digest {digest}"
