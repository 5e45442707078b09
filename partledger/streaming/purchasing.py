"""Streaming jobs for suppliers and purchase orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.purchasing import assemble_orders
from partledger.operators.suppliers.delivery import (
    DELIVERY_COUNT_COLUMNS,
    count_deliveries,
    with_otd,
)
from partledger.operators.suppliers.duplicates import (
    summarize_duplicate_groups,
    with_match_key,
)
from partledger.sources.buckets import StaticLookupTable
from partledger.sources.readers import Extracts
from partledger.streaming.counts import RunningCounts
from partledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_DELIVERY_KEY = {"supplier_id": "string", "plant": "string"}


def stream_supplier_duplicate_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update duplicate supplier groups and their golden records as new records arrive."""
    job = StreamJob(spark, "supplier_duplicate_watch", output_dir, pace)
    groups_df = summarize_duplicate_groups(
        with_match_key(job.source(data_dir, "supplier_master"))
    )
    return job.maintain(groups_df.filter(F.col("record_count") > 1), ["dedup_key"])


def stream_order_line_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Assemble orders from separate header and line streams, flagging those still missing a header or lines."""
    job = StreamJob(spark, "order_line_matching", output_dir, pace)
    headers_df = job.source(data_dir, "purchase_order_header")
    lines_df = job.source(data_dir, "purchase_order_line")
    return job.maintain(assemble_orders(headers_df, lines_df), ["po_number"])


def stream_supplier_otd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update on-time delivery (OTD) per known supplier and plant as order lines arrive.

    Each micro-batch is joined only to its matching order headers and aggregated as a batch query. This lets Spark
    split a skewed join key, which it cannot do in a stateful streaming query.
    """
    job = StreamJob(spark, "supplier_otd", output_dir, pace)
    delivery_counts = RunningCounts(
        spark, f"{job.folder}/table", _DELIVERY_KEY, DELIVERY_COUNT_COLUMNS
    )
    tables = Extracts(spark, data_dir)
    known_supplier_headers_df = tables["purchase_order_header"].join(
        tables["supplier_master"], "supplier_id", "left_semi"
    )
    header_lookup = StaticLookupTable(known_supplier_headers_df, "po_number")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts.add(
            count_deliveries(
                header_lookup.matching(batch_df), batch_df, *_DELIVERY_KEY
            ),
            batch_id,
        )

    lines_df = job.source(data_dir, "purchase_order_line")
    job.for_each_batch(
        lines_df.select("po_number", "promised_delivery_date", "actual_delivery_date"),
        process_batch,
    )
    return with_otd(delivery_counts.read())
