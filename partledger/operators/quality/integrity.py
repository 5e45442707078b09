"""Table-level checks: referential integrity, duplicate keys and stock reconciliation."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.numbers import sum_or_zero
from partledger.operators.frames import union_all
from partledger.operators.joins import join_summary
from partledger.operators.quality.rules import Tables


class ForeignKey(NamedTuple):
    """A child table column whose values should all exist in a parent table column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("plant_material_view", "material_id", "material_master", "material_id"),
    ForeignKey("bom_header", "parent_material", "material_master", "material_id"),
    ForeignKey("bom_item", "component_material", "material_master", "material_id"),
    ForeignKey("purchase_order_line", "material_id", "material_master", "material_id"),
    ForeignKey("inventory_balance", "material_id", "material_master", "material_id"),
    ForeignKey("bom_item", "bom_number", "bom_header", "bom_number"),
    ForeignKey(
        "purchase_order_header", "supplier_id", "supplier_master", "supplier_id"
    ),
    ForeignKey(
        "purchase_order_line", "po_number", "purchase_order_header", "po_number"
    ),
)

# Columns that should uniquely identify a row in each detail table.
BUSINESS_KEYS = {
    "plant_material_view": ("material_id", "plant"),
    "bom_item": ("bom_number", "item_number"),
    "purchase_order_line": ("po_number", "line_number"),
    "inventory_balance": ("material_id", "plant", "storage_location"),
}


def count_orphans(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count child rows, null keys, orphan rows and distinct orphan keys for each foreign key."""
    parents = dict.fromkeys(
        (key.parent_table, key.parent_column) for key in foreign_keys
    )
    return union_all(
        _count_orphans_for_parent(
            tables,
            [
                key
                for key in foreign_keys
                if (key.parent_table, key.parent_column) == parent
            ],
        )
        for parent in parents
    )


def find_duplicate_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = BUSINESS_KEYS
) -> DataFrame:
    """Return duplicate key values as strings. ``is_conflict`` is true if the rows sharing a key are not identical."""
    max_key_columns = max(map(len, keys.values()))

    def find_table_duplicates(table: str, key: Sequence[str]) -> DataFrame:
        # Count by key first so that full rows are compared only for the few duplicate keys.
        df = tables[table].withColumn("_key", F.struct(*key))
        duplicate_keys = (
            df.groupBy("_key")
            .agg(F.count("*").alias("row_count"))
            .filter("row_count > 1")
        )
        distinct_rows = join_summary(df, duplicate_keys, "_key").drop("_key").distinct()
        counts = distinct_rows.groupBy(*key, "row_count").agg(
            F.count("*").alias("distinct_rows")
        )
        return counts.select(
            F.lit(table).alias("table_name"),
            *[
                (F.col(name) if name else F.lit(None))
                .cast("string")
                .alias(f"key_{position}")
                for position, name in zip_longest(range(1, max_key_columns + 1), key)
            ],
            "row_count",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("is_conflict"),
        )

    return union_all(find_table_duplicates(table, key) for table, key in keys.items())


def reconcile_stock(
    inventory: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Summarize quantity and value mismatches above ``tolerance`` by plant.

    On-hand quantity should equal the sum of available, blocked and QC-hold quantities. Book value should equal
    on-hand quantity times unit value.
    """
    differences = inventory.selectExpr(
        "plant",
        "abs(qty_on_hand - qty_available - qty_blocked - qty_qc_hold) AS quantity_gap",
        "abs(total_value_usd - round(qty_on_hand * unit_value_usd, 2)) AS value_gap",
    )
    is_value_mismatch = F.col("value_gap") > tolerance
    return differences.groupBy("plant").agg(
        F.count("*").alias("stock_rows"),
        F.count_if(F.isnull("quantity_gap") | F.isnull("value_gap")).alias(
            "unchecked_rows"
        ),
        F.count_if(F.col("quantity_gap") > tolerance).alias("qty_mismatches"),
        F.count_if(is_value_mismatch).alias("value_mismatches"),
        sum_or_zero(F.when(is_value_mismatch, F.col("value_gap"))).alias(
            "misstated_value"
        ),
    )


def _count_orphans_for_parent(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check all foreign keys to one parent in a single aggregation by key value, avoiding skew from hot keys."""
    _, _, parent_table, parent_column = foreign_keys[0]
    sources = [
        (parent_table, parent_column),
        *[(key.child_table, key.child_column) for key in foreign_keys],
    ]
    key_values = union_all(
        tables[table].select(
            F.col(column).alias("value"), F.lit(source_idx).alias("source")
        )
        for source_idx, (table, column) in enumerate(sources)
    )
    counts = key_values.groupBy("value").agg(
        *[
            F.count_if(F.col("source") == source_idx).alias(f"rows_{source_idx}")
            for source_idx in range(len(sources))
        ]
    )
    is_orphan = F.col("value").isNotNull() & (F.col("rows_0") == 0)
    fk_metrics = [
        F.struct(
            F.lit(key.child_table).alias("child_table"),
            F.lit(key.child_column).alias("child_column"),
            F.lit(parent_table).alias("parent_table"),
            sum_or_zero(row_count, "bigint").alias("child_rows"),
            sum_or_zero(F.when(F.isnull("value"), row_count), "bigint").alias(
                "null_rows"
            ),
            sum_or_zero(F.when(is_orphan, row_count), "bigint").alias("orphan_rows"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_keys"),
        )
        for key, row_count in zip(foreign_keys, map(F.col, counts.columns[2:]))
    ]
    return counts.agg(F.array(*fk_metrics).alias("findings")).select(
        F.inline("findings")
    )
