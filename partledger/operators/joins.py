"""Null-safe, skew-aware and as-of joins that plain ``DataFrame.join`` does not cover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.operators.frames import get_shuffle_partitions, union_all
from partledger.scratch import materialize_with_count

LINKS_PER_SLICE = 32
HOT_KEY_PAIR_THRESHOLD = 250_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a summary grouped by the join keys, so that Spark can still split hot keys.

    The summary gets its own shuffle unless it is small enough for Spark to broadcast.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return df.join(hide_partitioning(summary, keys), keys, how)


def hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by ``keys`` hidden from the query planner.

    Spark runs consecutive operations on the same key in one stage, and adaptive query execution (AQE) then won't split
    a hot key, because that would need an extra shuffle. Wrapping the keys in a no-op expression keeps the stages
    separate. Unlike ``repartition``, it costs nothing if the join ends up as a broadcast join.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def join_salted(
    left: DataFrame, right: DataFrame, key: str, salts: DataFrame
) -> DataFrame:
    """Inner join with salting, distributing the left rows of each ``key`` in ``salts`` across ``salt_count`` tasks.

    AQE detects skew from a join's input size. Use this for keys with many rows on both sides,
    where the input is small but the output is large.
    """
    num_partitions = get_shuffle_partitions(left)
    salt_count = F.least(F.coalesce("salt_count", F.lit(1)), F.lit(num_partitions))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salts, key, "left").select(*df.columns, salt.alias("_salt"))

    salted_left = with_salt(left, F.pmod(F.xxhash64(*left.columns), salt_count))
    replicated_right = with_salt(
        right, F.explode(F.sequence(F.lit(0).cast("bigint"), salt_count - 1))
    )
    # AQE never coalesces an explicit partition count, and the hint keeps the salted side from being broadcast.
    repartitioned_left = salted_left.repartition(num_partitions, key, "_salt").hint(
        "merge"
    )
    return repartitioned_left.join(replicated_right, [key, "_salt"]).drop("_salt")


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    busy_pairs: int = HOT_KEY_PAIR_THRESHOLD,
) -> tuple[DataFrame, int]:
    """Materialize and count the keys whose join size (``pairs``) exceeds ``busy_pairs``, each with a ``salt_count``."""
    key_counts = [
        df.groupBy(key).count().toDF(key, name)
        for df, name in ((left, "left_rows"), (right, "right_rows"))
    ]
    pair_counts = (
        key_counts[0]
        .join(key_counts[1], key)
        .selectExpr(key, "double(left_rows) * right_rows AS pairs")
    )
    hot_keys = pair_counts.filter(F.col("pairs") > busy_pairs)
    return materialize_with_count(
        hot_keys.withColumn("salt_count", F.ceil(F.col("pairs") / max(busy_pairs, 1)))
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    busy_pairs: int = HOT_KEY_PAIR_THRESHOLD,
) -> DataFrame:
    """Inner join on ``key``, detecting and salting any hot keys first. Both sides are read twice."""
    salts, hot_key_count = find_hot_keys(left, right, key, busy_pairs)
    return (
        join_salted(left, right, key, salts) if hot_key_count else left.join(right, key)
    )


def slice_links(
    edges: DataFrame, start: str, end: str, end_attributes: DataFrame | None = None
) -> DataFrame:
    """Prepare edges for traversal from ``start`` to ``end`` with ``follow_links``. Materialize the result before use.

    Each node's outgoing edges are hashed into slices of about ``LINKS_PER_SLICE``. Each edge gets its ``slice`` index
    and the number of ``slices`` of its end node, which is null if that node has no outgoing edges. ``end_attributes``
    holds extra columns to look up, with one row per ``end``.
    """
    slice_counts = edges.groupBy(start).agg(
        F.ceil(F.count("*") / LINKS_PER_SLICE).cast("int").alias("slices")
    )
    slice_index = F.pmod(F.hash(F.monotonically_increasing_id()), "slices")
    sliced_edges = (
        join_summary(edges, slice_counts, start)
        .withColumn("slice", slice_index)
        .drop("slices")
    )
    end_counts = slice_counts.withColumnRenamed(start, end)
    return join_summary(
        sliced_edges,
        (
            end_counts
            if end_attributes is None
            else end_counts.join(end_attributes, end, "full")
        ),
        end,
        "left",
    )


def follow_links(paths: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """Join each path to all outgoing edges of its ``start`` node. Paths must include that node's ``slices`` count.

    Many paths into a node with high fan-out would give one task a small input and a huge output, which Spark does not
    detect as skew. Replicating each path per slice and adding the slice to the join key limits a task's output to
    roughly ``LINKS_PER_SLICE`` times its input, so Spark can again size and split tasks by their input.
    """
    replicated_paths = paths.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    return replicated_paths.drop("slices").join(edges, [start, "slice"])


def join_as_of(df: DataFrame, history: DataFrame, key: str, date_col: str) -> DataFrame:
    """Add the values in effect for each row's key as of its date; they are null before the key's first entry.

    ``history`` has at most one row per ``key`` and ``date_col``, effective from that date. The lookup runs on distinct
    dates, so a key's window partition is bounded by its number of dates, not rows. ``df`` is read twice.
    """
    values = F.struct(
        *[name for name in history.columns if name not in (key, date_col)]
    )
    entries = history.select(
        key, date_col, F.lit(False).alias("_asked"), values.alias("_values")
    )
    lookup_keys = (
        df.select(key, date_col).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_values = (
        union_all([entries, lookup_keys])
        .withColumn("_values", F.last("_values", ignorenulls=True).over(running_window))
        .filter("_asked")
        .select(key, date_col, "_values.*")
    )
    return df.join(effective_values, [key, date_col], "left")
