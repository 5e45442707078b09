"""Order-dependent operations within groups that tolerate heavily skewed group sizes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName
from partledger.functions.text import join_sorted
from partledger.operators.frames import get_shuffle_partitions
from partledger.operators.joins import join_null_safe, join_summary
from partledger.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.partledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000


def get_first_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Spark also applies the limit before the shuffle, so hot groups stay small."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", position)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def get_top_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based ``position``. Only those rows are ranked in one task."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count`` and a sorted, comma-separated ``list`` of each group's non-null values.

    Range partitioning splits a large group into consecutive blocks, which are sorted and concatenated in parallel. The
    final aggregation reads only these partial results: at most one per partition, and no more text than it returns.
    """
    partial_lists = (
        df.repartitionByRange(*keys, value_col)
        .withColumn("_block", F.spark_partition_id())
        .groupBy(*keys, "_block")
        .agg(
            F.count(value_col).alias("count"),
            join_sorted(F.collect_list(value_col)).alias("text"),
        )
        .filter("count > 0")
    )
    ordered_texts = F.sort_array(F.collect_list(F.struct("_block", "text")))["text"]
    return partial_lists.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.array_join(ordered_texts, ",").alias("list")
    )


@dataclass(frozen=True)
class ScanSpec:
    """Columns to compute over a group's ordered rows, as mappings from output column name to input expression.

    ``totals`` are running sums of a non-null value, including the current row. ``previous`` and ``following`` take the
    nearest non-null value before and after the current row, respectively.
    """

    totals: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)

    @property
    def inputs(self) -> dict[str, Column]:
        """All input expressions, keyed by temporary column name."""
        return {
            _input_column_name(name): expr
            for name, expr in {**self.totals, **self.previous, **self.following}.items()
        }


@dataclass(frozen=True)
class OrderedGroups:
    """A skew-aware window specification that never sends an oversized group to a single task.

    Regular groups use a plain window. Oversized groups are range-partitioned into consecutive blocks.
    Each block is scanned independently, and one summary row per block carries state between blocks.
    ``order`` must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    oversized: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Find any groups with more rows than ``spark.partledger.maxGroupRows`` and materialize their keys."""
        max_rows = int(
            df.sparkSession.conf.get(
                MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)
            )
        )
        oversized_keys = (
            df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
        )
        return cls(
            keys,
            order,
            None if oversized_keys.isEmpty() else materialize(oversized_keys),
        )

    def scan(self, df: DataFrame, spec: ScanSpec) -> DataFrame:
        """Add the columns defined by ``spec`` to ``df``."""
        df = df.withColumns(spec.inputs)
        if self.oversized is None:
            return _scan_window(df, self.keys, self.order, spec).drop(*spec.inputs)
        regular_rows = join_null_safe(df, self.oversized, self.keys, "left_anti")
        oversized_rows = join_null_safe(df, self.oversized, self.keys, "left_semi")
        return (
            _scan_window(regular_rows, self.keys, self.order, spec)
            .unionByName(_scan_blocks(oversized_rows, self.keys, self.order, spec))
            .drop(*spec.inputs)
        )


def scan_all(df: DataFrame, order: Sequence[ColumnOrName], spec: ScanSpec) -> DataFrame:
    """Add the columns defined by ``spec``, treating all rows as one ordered group scanned in parallel blocks."""
    return _scan_blocks(df.withColumns(spec.inputs), [], order, spec).drop(*spec.inputs)


def compute_lower_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the ``count`` and exact lower ``median`` of the non-null values for each non-null ``key``.

    This avoids Spark's built-in exact median, which collects all distinct values of a group in one task.
    """
    histogram = materialize(
        df.dropna(subset=[key, value_col])
        .groupBy(key, value_col)
        .agg(F.count("*").alias("copies"))
    )
    cumulative = OrderedGroups.measure(histogram, [key], [value_col]).scan(
        histogram, ScanSpec(totals={"so_far": F.col("copies")})
    )
    return (
        join_summary(
            cumulative, histogram.groupBy(key).agg(F.sum("copies").alias("count")), key
        )
        .filter("2 * (so_far - copies) < count AND count <= 2 * so_far")
        .select(key, "count", F.col(value_col).alias("median"))
    )


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _scan_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], spec: ScanSpec
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            name: F.sum(_input_column_name(name)).over(running_window)
            for name in spec.totals
        }
        | {
            name: F.last(_input_column_name(name), ignorenulls=True).over(
                preceding_window
            )
            for name in spec.previous
        }
        | {
            name: F.expr(f"lead({_input_column_name(name)}) IGNORE NULLS").over(window)
            for name in spec.following
        }
    )


def _scan_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], spec: ScanSpec
) -> DataFrame:
    block_keys = [*keys, "_block"]
    blocks = df.repartitionByRange(get_shuffle_partitions(df), *keys, *order)
    blocks = blocks.withColumn("_block", F.spark_partition_id())
    blocks = blocks.withColumn(
        "_position",
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(*order)),
    )
    # Range boundaries vary between evaluations, so materialize the blocks before reading them twice.
    blocks = materialize(_scan_window(blocks, block_keys, order, spec))

    carries = _compute_block_carries(blocks, keys, spec)
    combined = join_null_safe(blocks, carries, block_keys).withColumns(
        {name: F.col(name) + F.col(_carry_column_name(name)) for name in spec.totals}
        | {
            name: F.coalesce(name, _carry_column_name(name))
            for name in (*spec.previous, *spec.following)
        }
    )
    return combined.select(
        *[name for name in blocks.columns if name not in ("_block", "_position")]
    )


def _compute_block_carries(
    blocks: DataFrame, keys: Sequence[str], spec: ScanSpec
) -> DataFrame:
    """Compute each block's carry-in from the rest of its group by running the scan over one summary row per block."""

    def position_if_not_null(name: str) -> Column:
        return F.when(F.col(_input_column_name(name)).isNotNull(), F.col("_position"))

    summaries = blocks.groupBy(*keys, "_block").agg(
        *[
            F.sum(_input_column_name(name)).alias(_input_column_name(name))
            for name in spec.totals
        ],
        *[
            F.max_by(_input_column_name(name), position_if_not_null(name)).alias(
                _input_column_name(name)
            )
            for name in spec.previous
        ],
        *[
            F.min_by(_input_column_name(name), position_if_not_null(name)).alias(
                _input_column_name(name)
            )
            for name in spec.following
        ],
    )
    return _scan_window(summaries, keys, ["_block"], spec).select(
        *keys,
        "_block",
        *[
            (F.col(name) - F.col(_input_column_name(name))).alias(
                _carry_column_name(name)
            )
            for name in spec.totals
        ],
        *[
            F.col(name).alias(_carry_column_name(name))
            for name in (*spec.previous, *spec.following)
        ],
    )
