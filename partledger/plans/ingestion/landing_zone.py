"""Incremental batch ingestion of landed CSV lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators import landing
from partledger.operators.joins import join_summary
from partledger.operators.landing import FILE_KEY, LINE_KEY
from partledger.parallel import run_concurrently
from partledger.scratch import materialize
from partledger.sources.keyed_table import KeyedTable
from partledger.sources.schemas import LANDING_LINE, TABLES


class LandingZone:
    """Manages the header and quarantine tables for one source table's landed files.

    A file's lines may arrive out of order and across batches. Headers are persisted for later batches; lines that
    arrive before their header are quarantined and reprocessed when it arrives.
    """

    def __init__(self, spark: SparkSession, output_dir: str, source_table: str) -> None:
        self.spark = spark
        self.source_table = source_table
        header_schema = {name: LANDING_LINE[name] for name in (*FILE_KEY, "line_text")}
        self._headers = KeyedTable(
            spark,
            f"{output_dir}/landing/{source_table}_headers",
            header_schema,
            FILE_KEY,
        )
        # A line is released from quarantine by upserting it with a null reason (soft delete).
        quarantine_schema = {**LANDING_LINE, "reason": "string"}
        self._quarantine = KeyedTable(
            spark,
            f"{output_dir}/quarantine/{source_table}",
            quarantine_schema,
            LINE_KEY,
        )

    def quarantined(self) -> DataFrame:
        """Return the currently quarantined lines with their rejection reason."""
        return self._quarantine.read().filter(F.isnotnull("reason"))

    def load(
        self,
        lines: DataFrame,
        accept: Callable[[DataFrame], None],
        refine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Parse a batch, pass the valid rows to ``accept`` and quarantine the rest.

        ``refine`` may cast the parsed columns and set additional rejection reasons. Lines are released from quarantine
        only after they are accepted, so an interrupted batch is safe to retry as long as ``accept`` is idempotent.
        """
        lines = lines.filter(F.col("source_table") == self.source_table)
        new_headers = landing.get_header_lines(lines)
        headerless_lines = (
            self._quarantine.read()
            .filter(F.col("reason") == landing.HEADER_MISSING)
            .drop("reason")
        )
        retry_lines = join_summary(headerless_lines, new_headers, FILE_KEY, "left_semi")
        headers = self._headers.read().unionByName(new_headers).distinct()
        data_lines = landing.get_data_lines(lines.unionByName(retry_lines))
        parsed_df = landing.parse_lines(data_lines, headers, TABLES[self.source_table])

        validated_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(refine(parsed_df)),
            lambda: self._headers.upsert(new_headers),
        )
        accepted_df = validated_df.filter(F.isnull("reason"))
        accept(accepted_df)
        released_df = accepted_df.join(retry_lines, LINE_KEY, "left_semi")
        self._quarantine.upsert(
            validated_df.filter(F.isnotnull("reason")).unionByName(released_df)
        )
