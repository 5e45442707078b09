"""Build a training sequence packing plan from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, including
any extra ones. Null text is treated as empty, text is never truncated, and empty input produces empty output. The
input directory contains the ``documents``, ``labels`` and ``benchmark`` tables.

    python corpus_pipeline.py run /data/corpus --save /data/packed
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.cli import main
from partledger.llm import decontamination, near_duplicates, packing, quality, tokens
from partledger.llm.pii.redaction import redact_pii
from partledger.llm.tables import (
    default_tokenizer_file,
    read_repartitioned,
    read_table,
    read_training_labels,
)
from partledger.llm.tasks import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset. Keep all if there are no labels."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, and deduplicate identical rows."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return decontamination.drop_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted = redact_pii(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence."""
    return packing.pack_pieces(
        tokens.with_checksums(
            tokens.tokenize_into_pieces(docs, default_tokenizer_file())
        )
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(plans={"run": run})
