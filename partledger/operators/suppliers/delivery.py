"""On-time delivery (OTD) metrics. ``order_lines`` arguments are the output of ``purchasing.get_placed_lines``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.numbers import percent, sum_or_zero
from partledger.operators.groups import get_top_rows
from partledger.operators.joins import join_null_safe
from partledger.operators.purchasing import line_value, get_placed_lines
from partledger.scratch import materialize

MIN_LINES = 3
DELIVERY_COUNT_COLUMNS = ("total_po_lines", "on_time_lines", "not_delivered")


def is_on_time() -> Column:
    """Return whether a line was delivered on or before its promised date, or null if either date is missing."""
    return F.col("actual_delivery_date") <= F.col("promised_delivery_date")


def count_deliveries(
    headers: DataFrame, lines: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate ``DELIVERY_COUNT_COLUMNS`` for non-cancelled orders, grouped by the given header columns.

    Lines are pre-aggregated per order before the header join, so one row per order is shuffled regardless of its size.
    """
    orders = get_placed_lines(headers, lines.groupBy("po_number").agg(*_count_lines()))
    return orders.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in DELIVERY_COUNT_COLUMNS]
    )


def with_otd(counts: DataFrame) -> DataFrame:
    """Add ``otd_pct``, computed from ``DELIVERY_COUNT_COLUMNS``. It is null if no lines were delivered."""
    return counts.withColumn(
        "otd_pct",
        percent("on_time_lines", F.col("total_po_lines") - F.col("not_delivered")),
    )


def compute_supplier_otd(
    headers: DataFrame,
    lines: DataFrame,
    suppliers: DataFrame,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """Compute OTD metrics for each supplier in ``suppliers`` with at least ``min_lines`` order lines.

    ``otd_pct`` excludes undelivered lines; ``otd_pct_all_lines`` counts them as late.
    """
    counts = count_deliveries(headers, lines, "supplier_id").filter(
        F.col("total_po_lines") >= min_lines
    )
    supplier_counts = suppliers.select(
        "supplier_id", "supplier_name", "risk_category"
    ).join(counts, "supplier_id")
    return with_otd(supplier_counts).withColumn(
        "otd_pct_all_lines", percent("on_time_lines", "total_po_lines")
    )


def rank_worst_first(otd: DataFrame, measure: str = "otd_pct") -> DataFrame:
    """Add ``otd_rank_worst_first`` by ascending percentage ``measure``, nulls first. Ties share a rank and leave gaps.

    A percentage with one decimal has at most 1,002 distinct values, including null. Ranks are computed from the
    value counts and broadcast, which avoids a global sort of the suppliers.
    """
    otd = materialize(otd)
    preceding_window = Window.orderBy(measure).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.zeroifnull(F.sum("count").over(preceding_window)) + 1
    ranks = (
        otd.groupBy(measure).count().select(measure, rank.alias("otd_rank_worst_first"))
    )
    return join_null_safe(otd, F.broadcast(ranks), [measure])


def get_worst_suppliers(
    otd: DataFrame, count: int = 10, measure: str = "otd_pct"
) -> DataFrame:
    """Return the ``count`` suppliers with the lowest ``measure``, nulls first, breaking ties by lowest id."""
    projected = otd.select(
        "supplier_id",
        "supplier_name",
        "risk_category",
        "total_po_lines",
        "not_delivered",
        measure,
    )
    return get_top_rows(projected, [measure, "supplier_id"], count)


def compute_monthly_otd_trend(
    order_lines: DataFrame, rolling_months: int = 3
) -> DataFrame:
    """Compute OTD per supplier and promised month, plus rolling OTD and OTD for the previous month with deliveries."""
    delivered = order_lines.dropna(
        subset=["supplier_id", "promised_delivery_date", "actual_delivery_date"]
    )
    month = F.trunc("promised_delivery_date", "month").alias("month")
    monthly_otd = with_otd(delivered.groupBy("supplier_id", month).agg(*_count_lines()))
    month_window = Window.partitionBy("supplier_id").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    rolling_window = month_window.rangeBetween(1 - rolling_months, 0)
    return monthly_otd.select(
        "supplier_id",
        "month",
        F.col("total_po_lines").alias("delivered_lines"),
        "on_time_lines",
        "otd_pct",
        F.lag("otd_pct").over(month_window).alias("previous_otd_pct"),
        percent(
            F.sum("on_time_lines").over(rolling_window),
            F.sum("total_po_lines").over(rolling_window),
        ).alias("rolling_otd_pct"),
    )


def compute_firm_performance(
    headers: DataFrame, lines: DataFrame, golden_id_mapping: DataFrame
) -> DataFrame:
    """Aggregate orders, spend and OTD per golden record, using the mapping from ``duplicates.with_golden_id``.

    Pre-aggregating per order and then per supplier before each join avoids shuffle skew from hot keys.
    """
    order_totals = lines.groupBy("po_number").agg(
        *_count_lines(), F.sum(line_value()).alias("spend")
    )
    supplier_totals = (
        get_placed_lines(headers, order_totals)
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("orders"),
            *[F.sum(name).alias(name) for name in (*DELIVERY_COUNT_COLUMNS, "spend")]
        )
    )
    return (
        golden_id_mapping.join(supplier_totals, "supplier_id", "left")
        .groupBy("golden_sup_id")
        .agg(
            F.count("*").alias("record_count"),
            sum_or_zero("orders", "bigint").alias("order_count"),
            sum_or_zero("total_po_lines", "bigint").alias("line_count"),
            sum_or_zero("spend").alias("spend_usd"),
            percent(
                F.sum("on_time_lines"), F.sum("total_po_lines") - F.sum("not_delivered")
            ).alias("otd_pct"),
        )
    )


def compute_delay_quantiles(
    headers: DataFrame, lines: DataFrame, suppliers: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 delays in days per plant and risk category, with relative rank error ``1 / accuracy``."""
    headers_with_risk = headers.join(
        suppliers.select("supplier_id", "risk_category"), "supplier_id"
    )
    return (
        get_placed_lines(headers_with_risk, lines)
        .withColumn(
            "delay", F.datediff("actual_delivery_date", "promised_delivery_date")
        )
        .filter(F.isnotnull("delay"))
        .groupBy("plant", "risk_category")
        .agg(
            F.count("*").alias("deliveries"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("days"),
        )
        .selectExpr(
            "plant",
            "risk_category",
            "deliveries",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def _count_lines() -> list[Column]:
    """Return the aggregate expressions that compute ``DELIVERY_COUNT_COLUMNS`` for a group of lines."""
    return [
        F.count("*").alias("total_po_lines"),
        F.count_if(is_on_time()).alias("on_time_lines"),
        F.count_if(F.isnull("actual_delivery_date")).alias("not_delivered"),
    ]
