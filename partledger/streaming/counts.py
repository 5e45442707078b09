"""Running counts accumulated across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.joins import join_null_safe
from partledger.scratch import materialize
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.schemas import Columns


class RunningCounts:
    """A table of counts by key. Each row stores the last batch ID applied, so replaying a batch is idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Columns,
        count_columns: Sequence[str],
    ) -> None:
        self._keys = list(keys)
        self._counts = count_columns
        columns = {**keys, **dict.fromkeys((*count_columns, "last_batch"), "bigint")}
        self._table = KeyedTable(
            spark, path, columns, self._keys, lookup_by=self._keys[0]
        )

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to the running totals; ``counts_df`` must have unique keys."""
        counts_df = materialize(counts_df)
        stored_df = self._table.matching(counts_df).select(
            *self._keys, F.struct("*").alias("stored")
        )
        self._table.upsert(
            join_null_safe(counts_df, stored_df, self._keys, "left")
            .filter(F.isnull("stored") | (F.col("stored.last_batch") < batch_id))
            .withColumns(
                {
                    name: F.col(name) + F.zeroifnull(f"stored.{name}")
                    for name in self._counts
                }
            )
            .withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return the current counts for each key."""
        return self._table.read().drop("last_batch")
