"""Key and sampling helpers for document tables (``doc_id``, ``text`` and any other columns)."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a sortable composite key that identifies documents even when ids are null or duplicated.

    Documents sort by id, nulls last, and then by text hash. Rows with the same id and text are treated as duplicates
    of one document.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(
        sort_id.alias("place"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def collect_deterministic_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` rows, sampled by row hash so that the result is independent of partitioning.

    The threshold is computed from the hashes alone, so only sampled rows are transferred out of the scan tasks.
    """
    row_hash = F.xxhash64(*df.columns)
    threshold = (
        df.select(row_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    if threshold is None:
        return []
    return df.filter(row_hash <= threshold).orderBy(row_hash).limit(max_rows).collect()
