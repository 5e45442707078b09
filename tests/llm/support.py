"""Helpers that build small corpora for testing the training-data operators. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "document document_ fingerprint component_id key count score statistics spans content start end removed kept row "
    "lane number sequence_id offset owner passage words vector rank stripe turns band position token _position"
).split()

_SYLLABLES = "ka lo mi ne su ra ti vo be du fa gi".split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from tuples and repartition it into ``num_partitions`` partitions."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(num_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, with extra columns that must not affect any operator."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES`` that is not already present."""
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def words(seed: int, num_words: int) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate random words grouped into sentences."""
    all_words = words(seed, num_words)
    return " ".join(
        " ".join(all_words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
