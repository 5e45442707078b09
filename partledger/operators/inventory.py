"""Inventory aging, valuation and shortage analysis."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.dates import aging_bucket, days_since
from partledger.functions.numbers import (
    TOTAL_TYPE,
    clamp_non_negative,
    parse_number,
    sum_or_zero,
)
from partledger.operators.frames import create_literal_df, union_all
from partledger.operators.groups import ScanSpec, scan_all
from partledger.operators.materials.lifecycle import is_active
from partledger.scratch import materialize
from partledger.vocabulary import UNKNOWN_LABEL

EXCESS_DAYS = 365
HIGH_VALUE_IDLE_DAYS = 180
HIGH_VALUE_USD = 5000


def aggregate_stock_by_material(inventory: DataFrame) -> DataFrame:
    """Return each material's ``available_qty`` and ``stock_value`` summed across all plants."""
    return (
        inventory.filter(F.isnotnull("material_id"))
        .groupBy("material_id")
        .agg(
            sum_or_zero("qty_available").alias("available_qty"),
            sum_or_zero("total_value_usd").alias("stock_value"),
        )
    )


def with_age(inventory: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``days_since_movement`` and ``aging_bucket``, and fill null on-hand quantities and values with 0."""
    days = days_since("last_movement_date", as_of)
    return inventory.withColumns(
        {
            "qty_on_hand": F.zeroifnull("qty_on_hand"),
            "total_value_usd": F.zeroifnull("total_value_usd"),
            "days_since_movement": days,
            "aging_bucket": aging_bucket(days),
        }
    )


def with_risk_flags(
    aged_inventory: DataFrame,
    excess_days: int = EXCESS_DAYS,
    idle_days: int = HIGH_VALUE_IDLE_DAYS,
    high_value_usd: int = HIGH_VALUE_USD,
) -> DataFrame:
    """Flag stock idle for more than ``excess_days``, and high-value stock idle for more than ``idle_days``."""
    days = F.col("days_since_movement")
    is_high_value_idle = (days > idle_days) & (
        F.col("total_value_usd") > high_value_usd
    )
    return aged_inventory.withColumns(
        {
            "excess_risk_flag": F.coalesce(days > excess_days, F.lit(False)),
            "high_value_no_move": F.coalesce(is_high_value_idle, F.lit(False)),
        }
    )


def build_aging_mart(
    inventory: DataFrame, scored_materials: DataFrame, as_of: date
) -> DataFrame:
    """Enrich every inventory row with its age, curated material attributes and risk flags."""
    attributes = scored_materials.select(
        "mat_id", "description", "status", "mat_type_label", "completeness_score"
    )
    return with_risk_flags(
        with_age(inventory, as_of).join(
            attributes, F.col("material_id") == F.col("mat_id"), "left"
        )
    )


def summarize_aging(aged_inventory: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows with a material id and sum the value of all rows, by ``group_cols`` and aging bucket."""
    return aged_inventory.groupBy(*group_cols, "aging_bucket").agg(
        F.count("material_id").alias("record_count"),
        sum_or_zero("total_value_usd").alias("total_value"),
    )


def compute_aging_trend(aged_snapshots: DataFrame) -> DataFrame:
    """Apply ``summarize_aging`` per snapshot and plant, and add the change in value since the previous snapshot."""
    summary = materialize(summarize_aging(aged_snapshots, "snapshot_date", "plant"))
    previous_period_window = (
        Window.partitionBy("plant", "aging_bucket")
        .orderBy("period")
        .rangeBetween(-1, -1)
    )
    value_change = F.col("total_value") - F.zeroifnull(
        F.max("total_value").over(previous_period_window)
    )
    return summary.join(_get_snapshot_periods(summary), "snapshot_date").select(
        *summary.columns,
        F.when(F.col("period") > 1, value_change)
        .cast(TOTAL_TYPE)
        .alias("value_change"),
    )


def aggregate_stock_positions(snapshots: DataFrame) -> DataFrame:
    """Return the total ``value`` and latest ``last_movement_date`` per snapshot, material and plant."""
    return (
        snapshots.dropna(subset=["material_id", "plant"])
        .groupBy("snapshot_date", "material_id", "plant")
        .agg(
            sum_or_zero("total_value_usd").alias("value"),
            F.max("last_movement_date").alias("last_movement_date"),
        )
    )


def compute_bucket_migration(snapshots: DataFrame) -> DataFrame:
    """Return the count and value of stock positions for each aging bucket transition between consecutive snapshots."""
    positions = materialize(aggregate_stock_positions(snapshots))
    bucket = aging_bucket(days_since("last_movement_date", F.col("snapshot_date")))
    # Each position ends the transition from the previous snapshot and starts the transition to the next.
    stacked_transitions = F.expr(
        "stack(2, date_before, snapshot_date, false, snapshot_date, date_after, true)"
    )
    endpoints = (
        positions.withColumn("bucket", bucket)
        .join(_get_snapshot_periods(positions), "snapshot_date")
        .select("*", stacked_transitions.alias("from_date", "to_date", "starts"))
        .dropna(subset=["from_date", "to_date"])
    )
    is_start = F.col("starts")
    transitions = endpoints.groupBy("from_date", "to_date", "material_id", "plant").agg(
        F.coalesce(F.max(F.when(is_start, F.col("bucket"))), F.lit("NEW")).alias(
            "from_bucket"
        ),
        F.coalesce(F.max(F.when(~is_start, F.col("bucket"))), F.lit("GONE")).alias(
            "to_bucket"
        ),
        F.sum(F.when(is_start, F.col("value"))).alias("from_value"),
        F.sum(F.when(~is_start, F.col("value"))).alias("to_value"),
    )
    return transitions.groupBy("from_date", "to_date", "from_bucket", "to_bucket").agg(
        F.count("*").alias("positions"),
        sum_or_zero("from_value").alias("from_value"),
        sum_or_zero("to_value").alias("to_value"),
    )


def compute_risk_subtotals(mart: DataFrame) -> DataFrame:
    """Sum the aging mart's value at risk by plant and material type, with subtotals for each and a grand total."""
    value = F.col("total_value_usd")
    details = (
        mart.fillna(UNKNOWN_LABEL, subset=["plant", "mat_type_label"])
        .groupBy("plant", "mat_type_label")
        .agg(
            F.count("*").alias("stock_rows"),
            F.sum(value).alias("total_value"),
            F.sum(F.when(F.col("excess_risk_flag"), value)).alias("excess_value"),
            F.sum(F.when(F.col("high_value_no_move"), value)).alias(
                "high_value_idle_value"
            ),
        )
    )
    # A cube over empty input is empty. This placeholder guarantees a grand total; its other groups are filtered out.
    placeholder = create_literal_df(mart.sparkSession, [{"stock_rows": 0}])
    grain = F.lit(["DETAIL", "PLANT", "TYPE", "TOTAL"])[F.grouping_id()]
    value_cols = ["total_value", "excess_value", "high_value_idle_value"]
    return (
        union_all([details, placeholder])
        .cube("plant", "mat_type_label")
        .agg(
            grain.alias("grain"),
            F.sum("stock_rows").alias("row_count"),
            *[sum_or_zero(name).alias(name) for name in value_cols],
        )
        .filter("row_count > 0 OR grain = 'TOTAL'")
        .select(
            "grain",
            "plant",
            "mat_type_label",
            F.col("row_count").alias("stock_rows"),
            *value_cols,
        )
    )


def classify_abc(
    inventory: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank materials by stock value and assign ABC classes by the cumulative value share of higher-ranked materials."""
    stock_values = materialize(
        aggregate_stock_by_material(inventory)
        .select("material_id", "stock_value")
        .filter("stock_value > 0")
    )
    ranked = scan_all(
        stock_values,
        [F.desc("stock_value"), "material_id"],
        ScanSpec(totals={"value_rank": F.lit(1), "value_so_far": F.col("stock_value")}),
    ).withColumn("all_value", stock_values.agg(F.sum("stock_value")).scalar())
    preceding_value = F.col("value_so_far") - F.col("stock_value")
    total_value = F.col("all_value")
    abc_class = (
        F.when(preceding_value < total_value * a_share, "A")
        .when(preceding_value < total_value * b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        "material_id",
        "stock_value",
        "value_rank",
        (F.col("value_so_far").cast("double") / total_value.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def classify_xyz(
    order_lines: DataFrame,
    as_of: date,
    months: int = 12,
    x_threshold: float = 0.5,
    y_threshold: float = 1.0,
) -> DataFrame:
    """Classify the materials ordered in the last ``months`` calendar months by demand variability.

    ``variation`` is the coefficient of variation of the monthly quantities, rounded to four decimals. Months
    without orders count as 0. The class is X up to ``x_threshold``, Y up to ``y_threshold`` and Z above that.
    """
    start_date = F.add_months(F.lit(as_of.replace(day=1)), 1 - months)
    monthly = (
        order_lines.filter(F.col("po_date").between(start_date, as_of))
        .filter("material_id IS NOT NULL AND quantity_ordered > 0")
        .groupBy("material_id", F.trunc("po_date", "month"))
        .agg(F.sum("quantity_ordered").alias("quantity"))
    )
    relative_variance = (
        months * F.sum(F.pow("quantity", 2)) / F.pow(F.sum("quantity"), 2) - 1
    )
    materials = monthly.groupBy("material_id").agg(
        F.count("*").alias("months_ordered"),
        F.sum("quantity").alias("ordered_qty"),
        F.round(F.sqrt(clamp_non_negative(relative_variance)), 4).alias("variation"),
    )
    variation = F.col("variation")
    xyz_class = (
        F.when(variation <= x_threshold, "X")
        .when(variation <= y_threshold, "Y")
        .otherwise("Z")
    )
    return materials.withColumn("xyz_class", xyz_class)


def reorder_shortages(
    materials: DataFrame, inventory: DataFrame, open_lines: DataFrame
) -> DataFrame:
    """Find active materials with stock plus open orders below the reorder point, and propose an order in whole lots."""
    planning_params = materials.filter(is_active()).select(
        "material_id",
        *[
            parse_number(name).alias(name)
            for name in ("reorder_point", "lot_size", "lead_time_days")
        ],
    )
    on_order = open_lines.groupBy("material_id").agg(
        F.sum("open_qty").alias("on_order_qty")
    )
    shortage = (
        F.col("reorder_point") - F.col("available_qty") - F.col("on_order_qty")
    ).cast(TOTAL_TYPE)
    round_up_qty = F.when(
        F.col("lot_size") > 0, F.pmod(-shortage, F.col("lot_size"))
    ).otherwise(0)
    return (
        planning_params.filter("reorder_point > 0")
        .join(aggregate_stock_by_material(inventory), "material_id", "left")
        .join(on_order, "material_id", "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("available_qty", "on_order_qty")}
        )
        .filter(shortage > 0)
        .select(
            "material_id",
            "reorder_point",
            "available_qty",
            "on_order_qty",
            shortage.alias("shortage_qty"),
            (shortage + round_up_qty).cast(TOTAL_TYPE).alias("proposed_qty"),
            "lead_time_days",
        )
    )


def _get_snapshot_periods(snapshots: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates with a 1-based ``period`` and the previous and next dates.

    There is at most one row per calendar day, so an unpartitioned window and a broadcast are safe at any data volume.
    """
    date_window = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct()
    return F.broadcast(
        dates.withColumns(
            {
                "period": F.row_number().over(date_window),
                "date_before": F.lag("snapshot_date").over(date_window),
                "date_after": F.lead("snapshot_date").over(date_window),
            }
        )
    )


def compute_turnover(
    opening: DataFrame, receipts: DataFrame, closing: DataFrame, period_days: int
) -> DataFrame:
    """Compute a period's consumption (opening stock + receipts - closing stock) and turnover per material and plant.

    ``turns`` is consumption divided by average stock, ``days_of_supply`` is how long the closing stock would last, and
    ``excess_qty`` is the stock beyond one more period's consumption. Both ratios are null unless consumption is
    positive, and ``turns`` also requires positive average stock.
    """
    keys = ("material_id", "plant")
    movements = [
        opening.select(*keys, F.col("qty_on_hand").alias("opening_qty")),
        receipts.select(*keys, F.col("quantity_received").alias("received_qty")),
        closing.select(*keys, F.col("qty_on_hand").alias("closing_qty")),
    ]
    totals = (
        union_all(movements)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            sum_or_zero("opening_qty").alias("opening_qty"),
            sum_or_zero("received_qty", "bigint").alias("received_qty"),
            sum_or_zero("closing_qty").alias("closing_qty"),
        )
    )
    used_qty = F.col("used_qty")
    closing_qty = F.col("closing_qty")
    avg_stock = (F.col("opening_qty") + closing_qty).cast("double") / 2
    return totals.withColumn(
        "used_qty", F.expr("opening_qty + received_qty - closing_qty").cast(TOTAL_TYPE)
    ).withColumns(
        {
            "turns": F.when((used_qty > 0) & (avg_stock > 0), used_qty / avg_stock),
            "days_of_supply": F.when(
                used_qty > 0, period_days * closing_qty.cast("double") / used_qty
            ),
            "excess_qty": clamp_non_negative(
                closing_qty - clamp_non_negative(used_qty)
            ).cast(TOTAL_TYPE),
        }
    )
