"""Compute column-level statistics for a set of tables in one pass per table."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from partledger.functions.numbers import sum_or_zero
from partledger.functions.sketches import distinct_sketch
from partledger.functions.text import blank_to_null
from partledger.operators.frames import create_literal_df, union_all
from partledger.operators.quality.rules import Tables

# Per-partition sketches are first merged into this many buckets, since a large table can have a million input splits.
_MERGE_PARTS = 1000


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's exact count of null or blank values and approximate distinct count of all other values."""

    def build_metrics(field: StructField) -> list[Column]:
        value = blank_to_null(field.name) if _is_text(field) else F.col(field.name)
        return [
            F.count_if(value.isNull()).alias("missing_count"),
            distinct_sketch(value).alias("sketch"),
        ]

    key_columns = ["table_name", "column_name"]
    profile = (
        _aggregate_per_column(
            tables, build_metrics, F.spark_partition_id() % _MERGE_PARTS
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("missing_count").alias("missing_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    # Empty tables produce no groups, so left join from the full column list to include their columns.
    # The profile has only one row per column, so it is safe to broadcast.
    all_columns = [
        {"table_name": table, "column_name": name}
        for table, df in tables.items()
        for name in df.columns
    ]
    return (
        create_literal_df(profile.sparkSession, all_columns)
        .join(F.broadcast(profile), key_columns, "left")
        .fillna(0)
    )


def compute_control_totals(
    tables: Tables, id_columns: Collection[str] = ("po_number",)
) -> DataFrame:
    """Compute per-column control totals to verify load completeness: null count, total string length and numeric sum.

    Numeric columns listed in ``id_columns`` are identifiers rather than amounts and are not summed.
    """

    def build_metrics(field: StructField) -> list[Column]:
        is_amount = (
            isinstance(field.dataType, NumericType) and field.name not in id_columns
        )
        total_chars = (
            sum_or_zero(F.length(field.name), "bigint")
            if _is_text(field)
            else F.lit(None).cast("bigint")
        )
        total_amount = (
            sum_or_zero(field.name, "decimal(38,3)")
            if is_amount
            else F.lit(None).cast("decimal(38,3)")
        )
        return [
            F.count_if(F.isnull(field.name)).alias("null_count"),
            total_chars.alias("total_chars"),
            total_amount.alias("total_amount"),
        ]

    return _aggregate_per_column(tables, build_metrics)


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _aggregate_per_column(
    tables: Tables, metrics_fn: Callable[[StructField], list[Column]], *keys: Column
) -> DataFrame:
    """Return ``row_count`` and the ``metrics_fn`` aggregates for each table and column, grouped by ``keys``."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        row_count = F.count("*").alias("row_count")
        column_metrics = [
            F.struct(
                F.lit(field.name).alias("column_name"), row_count, *metrics_fn(field)
            )
            for field in df.schema
        ]
        aggregated = df.groupBy(*keys).agg(F.array(*column_metrics).alias("columns"))
        return aggregated.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(aggregate_table(name, df) for name, df in tables.items())
