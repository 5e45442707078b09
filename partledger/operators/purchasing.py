"""Analyze purchase orders: open commitments, prices, lead times and per-plant sourcing sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.dates import days_since
from partledger.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    parse_number,
    sum_or_zero,
)
from partledger.functions.sketches import distinct_sketch
from partledger.operators.groups import compute_lower_medians
from partledger.operators.joins import join_summary


def get_placed_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join order lines to their headers, excluding cancelled orders. Orders with a null status are kept."""
    return lines.join(
        headers.filter(~F.col("status").eqNullSafe("CANCELLED")), "po_number"
    )


def get_open_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of open orders that are not fully received, with ``open_qty`` and ``open_value``.

    Null quantities and prices are treated as 0.
    """
    open_qty = F.zeroifnull("quantity_ordered").cast("bigint") - F.zeroifnull(
        "quantity_received"
    )
    outstanding_lines = lines.filter(open_qty > 0).withColumns(
        {"open_qty": open_qty, "open_value": open_qty * F.zeroifnull("unit_price_usd")}
    )
    return outstanding_lines.join(
        headers.filter(F.col("status") == "OPEN"), "po_number"
    )


def get_priced_lines(order_lines: DataFrame) -> DataFrame:
    """Return order lines with a non-null material ID, a positive quantity and a positive price."""
    return order_lines.filter(
        "material_id IS NOT NULL AND quantity_ordered > 0 AND unit_price_usd > 0"
    )


def line_value() -> Column:
    """Return ordered quantity times unit price, or null if either is null."""
    return F.col("quantity_ordered") * F.col("unit_price_usd")


def compute_order_backlog(open_lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the output of ``get_open_lines`` into open and overdue totals by supplier and plant.

    A line is overdue if its promised delivery date is before ``as_of``.
    """
    is_overdue = F.col("promised_delivery_date") < as_of
    return open_lines.groupBy("supplier_id", "plant").agg(
        F.count("*").alias("open_lines"),
        sum_or_zero("open_value").alias("open_value"),
        F.count_if(is_overdue).alias("overdue_lines"),
        sum_or_zero(F.when(is_overdue, F.col("open_value"))).alias("overdue_value"),
        F.max(F.when(is_overdue, days_since("promised_delivery_date", as_of))).alias(
            "max_days_overdue"
        ),
    )


def compute_price_variance(order_lines: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute quarterly spend and purchase price variance against standard cost for materials in the master."""
    standard_costs = materials.select(
        "material_id", parse_number("standard_cost_usd").alias("std_cost")
    )
    return (
        get_priced_lines(order_lines)
        .filter(F.isnotnull("po_date"))
        .groupBy("material_id", F.trunc("po_date", "quarter").alias("quarter"))
        .agg(
            F.sum("quantity_ordered").alias("quantity"),
            sum_or_zero(line_value()).alias("spend_usd"),
            F.min("unit_price_usd").alias("min_price"),
            F.max("unit_price_usd").alias("max_price"),
        )
        .join(standard_costs, "material_id")
        .withColumn(
            "variance_usd",
            (F.col("spend_usd") - F.col("quantity") * F.col("std_cost")).cast(
                TOTAL_TYPE
            ),
        )
    )


def find_price_outliers(
    order_lines: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return order lines priced above or below the material's median by a factor of at least ``factor``.

    Only materials with at least ``min_lines`` priced lines are checked. The median is the baseline because mistyped
    prices distort the mean and the standard cost may be stale. ``excess_usd`` is the line value minus its value at
    the median price.
    """
    lines = get_priced_lines(order_lines)
    medians = compute_lower_medians(lines, "material_id", "unit_price_usd").filter(
        F.col("count") >= min_lines
    )
    price = F.col("unit_price_usd")
    median = F.col("median")
    return (
        join_summary(lines, medians, "material_id")
        .filter((price >= median * factor) | (price * factor <= median))
        .select(
            "po_number",
            "line_number",
            "material_id",
            "supplier_id",
            "unit_price_usd",
            median.alias("median_price"),
            ((price - median) * F.col("quantity_ordered"))
            .cast(TOTAL_TYPE)
            .alias("excess_usd"),
        )
    )


def lead_time_accuracy(
    order_lines: DataFrame,
    materials: DataFrame,
    plant_views: DataFrame,
    min_deliveries: int = 3,
) -> DataFrame:
    """Compare the exact median days from order to delivery with the planned lead time, by material and plant.

    Lines are pre-aggregated into a histogram, so group size is bounded by the number of distinct lead times rather
    than the number of lines.
    """
    histogram = (
        order_lines.withColumn("days", F.datediff("actual_delivery_date", "po_date"))
        .filter("days >= 0 AND plant IS NOT NULL")
        .groupBy("material_id", "plant", "days")
        .agg(F.count("*").alias("lines"))
    )
    master_days = materials.select(
        "material_id", parse_number("lead_time_days").alias("master_days")
    )
    plant_days = plant_views.groupBy("material_id", "plant").agg(
        F.max("plant_specific_lead_time").alias("plant_days")
    )
    over_plan_lines = (F.col("days") > F.col("planned_days")).cast("int") * F.col(
        "lines"
    )
    return (
        histogram.join(master_days, "material_id")
        .join(plant_days, ["material_id", "plant"], "left")
        .withColumn(
            "planned_days", F.coalesce("plant_days", "master_days").cast(AMOUNT_TYPE)
        )
        .groupBy("material_id", "plant", "planned_days")
        .agg(
            F.sum("lines").alias("deliveries"),
            F.percentile("days", 0.5, F.col("lines")).alias("median_days"),
            F.sum(over_plan_lines).alias("over_plan_lines"),
        )
        .filter(F.col("deliveries") >= min_deliveries)
        .select(
            "material_id",
            "plant",
            "deliveries",
            "median_days",
            "planned_days",
            "over_plan_lines",
        )
    )


def find_most_ordered_materials(
    order_lines: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find materials on at least ``min_share`` of a plant's order lines, using one frequent-items sketch per plant.

    The sketch is sized to keep the count error below ``min_share / 10`` of the plant's lines, and the threshold is
    lowered by the same margin. There are no false negatives, but materials with a share as low as
    ``0.8 * min_share`` may be included.
    """
    max_error = min_share / 10
    k = math.ceil(1 / (min_share - 2 * max_error))
    max_items_tracked = math.ceil(4 / max_error)
    top_k = F.expr(f"approx_top_k(material_id, {k}, {max_items_tracked})")
    return (
        order_lines.dropna(subset=["plant", "material_id"])
        .groupBy("plant")
        .agg(F.count("*").alias("plant_lines"), top_k.alias("top"))
        .select(
            "plant", F.inline("top").alias("material_id", "approx_lines"), "plant_lines"
        )
        .filter(F.col("approx_lines") >= F.col("plant_lines") * (min_share - max_error))
    )


def build_monthly_sourcing_sketches(order_lines: DataFrame) -> DataFrame:
    """Build line counts and mergeable HyperLogLog sketches of materials and suppliers by plant and month."""
    return (
        order_lines.dropna(subset=["plant", "po_date"])
        .groupBy("plant", F.trunc("po_date", "month").alias("month"))
        .agg(
            F.count("*").alias("order_lines"),
            distinct_sketch("material_id").alias("materials"),
            distinct_sketch("supplier_id").alias("suppliers"),
        )
    )


def estimate_sourcing_breadth(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to estimate distinct materials and suppliers per plant-month, per plant and overall."""
    return sketches.rollup("plant", "month").agg(
        F.sum("order_lines").alias("order_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("materials")).alias("approx_materials"),
        F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias("approx_suppliers"),
    )


def assemble_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order in either input, with ``match_state`` showing whether it has a header, lines or both.

    Uses a union and a single aggregation instead of a join. In streaming queries, this keeps one small state row per
    order, needs no bound on the delay between header and lines, and can report orders that are still unmatched.
    """
    tagged_headers = headers.select(
        "po_number", "supplier_id", "status", F.lit(True).alias("is_header")
    )
    tagged_lines = lines.select(
        "po_number", line_value().alias("value"), F.lit(False).alias("is_header")
    )
    line_count = F.count_if(~F.col("is_header"))
    match_state = (
        F.when(~F.bool_or("is_header"), "NO_HEADER")
        .when(line_count == 0, "NO_LINES")
        .otherwise("MATCHED")
    )
    return (
        tagged_headers.unionByName(tagged_lines, allowMissingColumns=True)
        .groupBy("po_number")
        .agg(
            match_state.alias("match_state"),
            F.max("supplier_id").alias("supplier_id"),
            F.max("status").alias("status"),
            line_count.alias("line_count"),
            sum_or_zero("value").alias("order_value"),
        )
    )
