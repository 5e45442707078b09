"""File sinks. Each overwrites its output directory and writes the schema even when there are no rows."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from partledger.sources.filesystem import SUCCESS_MARKER_OPTIONS
from partledger.sources.readers import CSV_DIALECT


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV, including a header, and return a DataFrame that reads it back.

    Leading and trailing spaces, quotes and line breaks in values are preserved; an empty string reads back as null.
    """
    _build_overwrite_writer(_format_timestamps(rows)).csv(path, **CSV_DIALECT)
    return rows.sparkSession.read.csv(path, rows.schema, multiLine=True, **CSV_DIALECT)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet and return a DataFrame that reads it back."""
    _build_overwrite_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines and return a DataFrame that reads it back."""
    _build_overwrite_writer(_format_timestamps(rows)).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.json(path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Write partitioned Parquet, overwriting only the partitions present in ``rows``, and return the whole table.

    There is no shuffle: each task writes one file per ``partition_column`` value in its input.
    """
    _build_overwrite_writer(rows).option("partitionOverwriteMode", "dynamic").parquet(
        path, partitionBy=partition_column
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _build_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)


def _format_timestamps(rows: DataFrame) -> DataFrame:
    """Timestamps as ``2024-12-31 00:00:00``, with a fraction of a second only where there is one."""
    return rows.withColumns(
        {
            name: F.col(name).cast("string")
            for name, data_type in rows.dtypes
            if data_type == "timestamp_ntz"
        }
    )
