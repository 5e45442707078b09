"""Find overlaps and gaps between date intervals without an all-pairs comparison within each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger.operators.groups import OrderedGroups, ScanSpec
from partledger.operators.joins import join_null_safe
from partledger.scratch import materialize

_RANGES_PER_PAGE = 64


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str
) -> DataFrame:
    """Find each unique pair of closed intervals with null-safe equal ``keys`` that overlap by at least one day.

    Returns the keys, ``id_a`` < ``id_b``, ``overlap_from`` and ``overlap_to``. Ids must be unique, and no interval may
    end before it starts.

    When ranked by start date, the intervals that begin within a given interval have consecutive ranks. Ranks are
    bucketed into pages and each interval joins only the pages covering those ranks, so the work scales with the output
    size and is distributed across pages.
    """
    events = intervals.select(
        *keys,
        F.col(id_col).alias("id"),
        F.col(start).alias("start"),
        F.col(end).alias("end"),
        F.posexplode(F.array(start, end)).alias("is_end", "day"),
    )
    event_groups = OrderedGroups.measure(events, keys, ["day", "is_end", "id"])
    ranked = materialize(
        event_groups.scan(events, ScanSpec(totals={"started": 1 - F.col("is_end")}))
        .groupBy(*keys, "id", "start", "end")
        .agg(F.min("started").alias("number"), F.max("started").alias("last_partner"))
    )
    earlier = ranked.filter("last_partner > number").selectExpr(
        "*",
        f"explode(sequence((number + 1) div {_RANGES_PER_PAGE}, last_partner div {_RANGES_PER_PAGE})) AS page",
    )
    later = ranked.select(
        *keys,
        F.expr(f"number div {_RANGES_PER_PAGE}").alias("page"),
        F.struct("id", "start", "end", "number").alias("later"),
    )
    return (
        join_null_safe(earlier, later, [*keys, "page"])
        .filter("later.number > number AND later.number <= last_partner")
        .select(
            *keys,
            F.least("id", "later.id").alias("id_a"),
            F.greatest("id", "later.id").alias("id_b"),
            F.col("later.start").alias("overlap_from"),
            F.least("end", "later.end").alias("overlap_to"),
        )
    )


def find_interval_gaps(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the uncovered date ranges, ``gap_from`` to ``gap_to``, between each group's closed intervals.

    Intervals with the same start date are merged first, so each window partition has at most one row per day.
    """
    merged = intervals.groupBy(*keys, start).agg(F.max(end).alias(end))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        merged.withColumn("covered_to", F.max(end).over(preceding_window))
        .filter(F.datediff(start, "covered_to") > 1)
        .select(
            *keys,
            F.date_add("covered_to", 1).alias("gap_from"),
            F.date_sub(start, 1).alias("gap_to"),
        )
    )
