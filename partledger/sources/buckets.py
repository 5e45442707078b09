"""Tables partitioned into hash buckets on one column, so that lookups for a small batch can prune most partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from partledger.operators.joins import join_null_safe
from partledger.scratch import materialize_with_metrics, new_scratch_path

BUCKET_COLUMN = "_bucket"
NUM_BUCKETS = 32


def build_bucket_writer(
    df: DataFrame, column: str, num_buckets: int = NUM_BUCKETS
) -> DataFrameWriter:
    """Return a writer partitioned by hash bucket. The rebalance hint splits large buckets across tasks."""
    return (
        df.withColumn(BUCKET_COLUMN, _compute_bucket_id(column, num_buckets))
        .hint("rebalance", BUCKET_COLUMN)
        .write.partitionBy(BUCKET_COLUMN)
    )


@dataclass(frozen=True)
class Lookup:
    """A batch's distinct lookup keys and the IDs of the buckets that they hash to."""

    column: str
    values: DataFrame
    touched: list[int]

    @classmethod
    def of(
        cls, batch_df: DataFrame, column: str, num_buckets: int = NUM_BUCKETS
    ) -> "Lookup":
        bucket_ids_expr = F.collect_set(_compute_bucket_id(column, num_buckets))
        keys_df, (bucket_ids,) = materialize_with_metrics(
            batch_df.select(column).distinct(), bucket_ids_expr
        )
        return cls(column, keys_df, list(bucket_ids))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the lookup keys with a null-safe semi join, pruning other buckets if it is bucketed."""
        if BUCKET_COLUMN in df.columns:
            df = df.filter(
                F.isnull(BUCKET_COLUMN) | F.col(BUCKET_COLUMN).isin(self.touched)
            ).drop(BUCKET_COLUMN)
        return join_null_safe(df, self.values, [self.column], "left_semi")


class StaticLookupTable:
    """A lookup table that does not change while a stream runs, and from which each micro-batch needs a few rows.

    The first batch scans the source, since it may be the only one. The second writes a bucketed copy for reuse.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        self._rows, self._column = df, column
        self._path = new_scratch_path(df.sparkSession, "static")
        self._lookups = 0

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose lookup key occurs in the batch."""
        self._lookups += 1
        if self._lookups == 2:
            build_bucket_writer(self._rows, self._column).parquet(self._path)
            schema = self._rows.withColumn(BUCKET_COLUMN, F.lit(0)).schema
            self._rows = self._rows.sparkSession.read.schema(schema).parquet(self._path)
        return Lookup.of(batch_df, self._column).narrow(self._rows)


def _compute_bucket_id(column: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(column), F.lit(num_buckets))
