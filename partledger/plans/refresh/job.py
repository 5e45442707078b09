"""Run the three nightly jobs in order."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import AS_OF, RUN_TS
from partledger.operators.frames import union_all
from partledger.plans.bom import job as bom_job
from partledger.plans.curation import job as curation_job
from partledger.plans.publishing import resolve_output_dir
from partledger.plans.quality import job as quality_job
from partledger.plans.refresh.run_log import RunLog, compute_file_signature
from partledger.scratch import scratch_scope
from partledger.sources.readers import Extracts
from partledger.sources.schemas import ERP_EXTRACTS

log = logging.getLogger(__name__)

_JOBS = {"bom": bom_job, "quality": quality_job, "curation": curation_job}


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the BOM, quality and curation jobs and return the row count of every table published so far.

    A rerun with the same ``as_of``, ``run_ts`` and input files skips completed jobs whose outputs are intact and runs
    the rest. ``stop_after`` names the job (``bom``, ``quality`` or ``curation``) after which to stop.
    """
    if stop_after not in (None, *_JOBS):
        raise ValueError(
            f"stop_after must be one of {', '.join(_JOBS)}, not {stop_after!r}."
        )
    tables = Extracts(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    input_signature = compute_file_signature(
        spark, [tables.locate(table) for table in ERP_EXTRACTS]
    )
    tables.require(ERP_EXTRACTS)

    run_log = RunLog(spark, output_dir, input_signature, as_of, run_ts)
    for name, job in _JOBS.items():
        if run_log.is_finished(name):
            log.info("Keeping the finished %s job", name)
        else:
            log.info(
                "Running the %s job as of %s, with the run timestamp %s",
                name,
                as_of,
                run_ts,
            )
            with scratch_scope(spark):
                run_log.finish(
                    name, job.publish(tables, output_dir, as_of, run_ts).tables
                )
        if name == stop_after:
            break
    return union_all(run_log.published(name) for name in _JOBS)


def nightly_refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
    stop_after: str = "bom",
) -> DataFrame:
    """Simulate recovery: stop the refresh after the given job, resume it, and return the published row counts."""
    output_dir = resolve_output_dir(spark, output_dir)
    nightly_refresh(
        spark, data_dir, output_dir, as_of=as_of, run_ts=run_ts, stop_after=stop_after
    )
    return nightly_refresh(spark, data_dir, output_dir, as_of=as_of, run_ts=run_ts)


def job_input_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Run the BOM, quality and curation jobs and return the number of rows loaded per job and input table."""
    tables, output_dir = Extracts(spark, data_dir).require(
        ERP_EXTRACTS
    ), resolve_output_dir(spark, output_dir)
    with scratch_scope(spark):
        return union_all(
            job.publish(tables, output_dir, as_of, run_ts).load_report
            for job in _JOBS.values()
        )
