"""Read corpus tables from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.sources import filesystem
from partledger.sources.readers import MissingInputError

TOKENIZER_NAME = "byte_bpe_50k.json"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, which may be a single file or a directory."""
    path = f"{data_dir}/{table}.parquet"
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"{data_dir} has no {table}.parquet")
    return spark.read.parquet(path)


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it has fewer partitions than cores."""
    df = read_table(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold (a fifth of the documents) whose labels are held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def default_tokenizer_file() -> str:
    """Return the path of the byte-level tokenizer, located via the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
