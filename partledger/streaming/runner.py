"""Output directory, source, checkpoint and trigger handling shared by all streaming jobs."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from partledger.plans.publishing import resolve_output_dir
from partledger.scratch import scratch_scope
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.readers import read_stream


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval of a streaming query.

    Without an ``interval``, the query processes the available files and terminates. With one, such as ``"1 minute"``,
    it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A named streaming job with its own directory for output and checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ) -> None:
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output_dir)}/streams/{name}"
        self._pace = pace

    def source(self, data_dir: str, table_name: str) -> DataFrame:
        """Read a source table as a stream with its declared schema."""
        return read_stream(self.spark, data_dir, table_name, self._pace.files_per_batch)

    def maintain(self, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert only the changed groups of a streaming aggregation on each micro-batch, and return the table."""
        table = KeyedTable(
            self.spark, f"{self.folder}/table", dict(agg_df.dtypes), keys
        )
        self._run(
            agg_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: table.upsert(batch_df)
            )
        )
        return table.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Append a stream to a table using Spark's exactly-once file sink, and return the table."""
        path = f"{self.folder}/table"
        self._run(df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(df.schema).parquet(path)

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID.

        The callback must be idempotent, because the last batch may be replayed after a restart.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        self._run(df.writeStream.foreachBatch(process_with_cleanup))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            # Poll in Python so that an interrupt can shut down a long-running query cleanly.
            while self._pace.interval and query.isActive:
                time.sleep(1)
            query.awaitTermination()
        finally:
            query.stop()
