"""Upserts on plain Parquet."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.groups import get_first_per_group
from partledger.operators.joins import join_null_safe
from partledger.sources import filesystem
from partledger.sources.buckets import (
    BUCKET_COLUMN,
    NUM_BUCKETS,
    Lookup,
    build_bucket_writer,
)
from partledger.sources.readers import empty_table
from partledger.sources.schemas import Columns, to_ddl

_WRITE_NUMBER_COLUMN = "_write_number"
_DIR_NAME_PATTERN = re.compile(r"(\d{10})-(snapshot|changes)")


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key.

    Every write adds a versioned directory that becomes visible only once Spark commits it. Upsert cost thus scales
    with batch size, and writes are atomic and idempotent. For each key, the row with the greatest ``newest_by`` is
    current (nulls sort lowest), with ties broken by the latest write. Key comparison is null-safe.

    If ``lookup_by`` is set, snapshots are hash-partitioned on that column into ``buckets`` buckets. Its value must
    never change for a key, and both settings must stay the same for the life of the table.

    After ``compact_after`` upserts the table is compacted into a new snapshot. Directories older than the latest
    snapshot are not read again and can be left to a retention policy.
    """

    spark: SparkSession
    path: str
    columns: Columns
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    compact_after: int = 16
    lookup_by: str | None = None
    buckets: int = NUM_BUCKETS

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame is not affected by later writes."""
        return self._current_rows(lambda df: df.drop(BUCKET_COLUMN))

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows whose ``lookup_by`` value occurs in the batch, pruning other snapshot buckets."""
        if not self.exists():
            return self.read()
        return self._current_rows(
            Lookup.of(batch_df, self.lookup_by, self.buckets).narrow
        )

    def initialize(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist. Missing columns are filled with nulls."""
        if not self.exists():
            missing_columns = {
                name: F.lit(None).cast(data_type)
                for name, data_type in self.columns.items()
                if name not in df.columns
            }
            self._write(df.withColumns(missing_columns), "snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Merge ``df``, which must have unique keys, into the table. The first upsert creates the table."""
        num_prior_writes = len(self._current_folders())
        self._write(df, "changes" if num_prior_writes else "snapshot")
        if num_prior_writes >= self.compact_after:
            self._write(self.read(), "snapshot")

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table; ``df`` must have unique keys."""
        self.upsert(
            join_null_safe(df, self.read().select(*self.keys), self.keys, "left_anti")
        )

    def _current_rows(self, prune: Callable[[DataFrame], DataFrame]) -> DataFrame:
        paths = self._current_folders()
        if not paths:
            return empty_table(self.spark, self.columns)
        snapshot_df = prune(self._scan(paths[:1]))
        if len(paths) == 1:
            return snapshot_df.drop(_WRITE_NUMBER_COLUMN)
        changes_df = prune(self._scan(paths[1:]))
        changed_keys_df = changes_df.select(*self.keys)
        candidates_df = join_null_safe(
            snapshot_df, changed_keys_df, self.keys, "left_semi"
        ).unionByName(changes_df)
        latest_df = get_first_per_group(
            candidates_df,
            self.keys,
            [F.desc(name) for name in (*self.newest_by, _WRITE_NUMBER_COLUMN)],
        )
        return (
            join_null_safe(snapshot_df, changed_keys_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .drop(_WRITE_NUMBER_COLUMN)
        )

    def _write(self, df: DataFrame, write_type: str) -> None:
        dir_names = self._folder_names()
        version = int(dir_names[-1].partition("-")[0]) + 1 if dir_names else 1
        versioned_df = df.select(
            *self.columns, F.lit(version).cast("bigint").alias(_WRITE_NUMBER_COLUMN)
        )
        is_bucketed = self.lookup_by and write_type == "snapshot"
        writer = (
            build_bucket_writer(versioned_df, self.lookup_by, self.buckets)
            if is_bucketed
            else versioned_df.write
        )
        writer.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{version:010d}-{write_type}"
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            to_ddl(
                {**self.columns, _WRITE_NUMBER_COLUMN: "bigint", BUCKET_COLUMN: "int"}
            )
        ).parquet(*paths)

    def _folder_names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_child_names(self.spark, self.path)
            if _DIR_NAME_PATTERN.fullmatch(name)
        ]

    def _current_folders(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the changes committed after it, in write order."""
        paths: list[str] = []
        for name in reversed(self._folder_names()):
            if filesystem.is_complete(self.spark, f"{self.path}/{name}"):
                paths.insert(0, f"{self.path}/{name}")
                if name.endswith("snapshot"):
                    break
        return paths
