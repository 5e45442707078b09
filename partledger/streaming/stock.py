"""Streaming ingestion of stock snapshots from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.groups import get_first_per_group
from partledger.operators.inventory import with_age
from partledger.operators.landing import apply_types, reject_if_missing
from partledger.plans.ingestion.landing_zone import LandingZone
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.schemas import INVENTORY_BALANCE, LANDING_LINE
from partledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_POSITION_KEY = ("material_id", "plant", "storage_location")
_RECENCY_ORDER = ("snapshot_date", "landed_at", "file_name", "line_no")
_REPORT_COLUMNS = (
    *_POSITION_KEY,
    "snapshot_date",
    "qty_on_hand",
    "total_value_usd",
    "days_since_movement",
    "aging_bucket",
)
_COLUMN_TYPES = {
    **INVENTORY_BALANCE,
    **LANDING_LINE,
    "days_since_movement": "int",
    "aging_bucket": "string",
}


def stream_stock_extract_aging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest snapshot and age of each stock position as stock files land.

    A late-arriving older snapshot never overwrites a newer one. Malformed lines and rows missing a material, plant or
    snapshot date are quarantined.
    """
    job = StreamJob(spark, "stock_extract_aging", output_dir, pace)
    landing_zone = LandingZone(spark, job.folder, "inventory_balance")
    column_types = {
        name: _COLUMN_TYPES[name] for name in (*_REPORT_COLUMNS, *_RECENCY_ORDER)
    }
    position_table = KeyedTable(
        spark,
        f"{job.folder}/table",
        column_types,
        _POSITION_KEY,
        newest_by=_RECENCY_ORDER,
    )

    def cast_and_validate(parsed_df: DataFrame) -> DataFrame:
        return reject_if_missing(
            apply_types(parsed_df, INVENTORY_BALANCE),
            "material_id",
            "plant",
            "snapshot_date",
        )

    def upsert_positions(valid_df: DataFrame) -> None:
        latest_df = get_first_per_group(
            valid_df, _POSITION_KEY, [F.desc(name) for name in _RECENCY_ORDER]
        )
        position_table.upsert(with_age(latest_df, F.col("snapshot_date")))

    job.for_each_batch(
        job.source(data_dir, "landing_line"),
        lambda batch_df, _: landing_zone.load(
            batch_df, upsert_positions, cast_and_validate
        ),
    )
    return position_table.read().select(*_REPORT_COLUMNS)
