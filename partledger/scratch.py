"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are reused, or that end a loop iteration, are written there as Parquet. This protects them from
executor loss, truncates their lineage, and gives the optimizer accurate sizes for choosing a join strategy.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partledger.sources import filesystem

_DIR_LOCK = threading.Lock()
_SCOPE_DIR: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="partledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, cleaned up when the ``scratch_scope``, or else the application, ends."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. DataFrames that read them must not be used afterwards.

    Repeated work, such as streaming micro-batches, would otherwise fill the shared directory.
    """
    temp_dir = filesystem.TempDirectory(spark, get_checkpoint_root(spark))
    try:
        with _use_scope_dir(temp_dir.path):
            yield
    finally:
        temp_dir.remove()


class IterationCheckpointer:
    """Checkpoints loop state per iteration, deleting the previous checkpoint once the new one is fully written."""

    def __init__(self) -> None:
        self._latest: filesystem.TempDirectory | None = None

    def store(
        self, state_df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint with ``materialize_with_count``. Invalidates DataFrames that read the previous checkpoint."""
        temp_dir = filesystem.TempDirectory(
            state_df.sparkSession, _get_scratch_dir(state_df.sparkSession)
        )
        with _use_scope_dir(temp_dir.path):
            result = materialize_with_count(state_df, condition)
        if self._latest:
            self._latest.remove()
        self._latest = temp_dir
        return result


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and return it with the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    materialized_df = materialize(
        df.observe(
            observation, *[expr.alias(name) for name, expr in zip(names, aggregates)]
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in names]


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, count the rows that match ``condition`` (all by default)."""
    materialized_df, (count,) = materialize_with_metrics(
        df, F.count("*") if condition is None else F.count_if(condition)
    )
    return materialized_df, count


@contextmanager
def _use_scope_dir(folder: str) -> Iterator[None]:
    token = _SCOPE_DIR.set(folder)
    try:
        yield
    finally:
        _SCOPE_DIR.reset(token)


def _get_scratch_dir(spark: SparkSession) -> str:
    with _DIR_LOCK:
        return _SCOPE_DIR.get() or _get_session_dir(spark, get_checkpoint_root(spark))


@cache
def _get_session_dir(spark: SparkSession, root: str) -> str:
    return filesystem.create_temp_dir(spark, root)
