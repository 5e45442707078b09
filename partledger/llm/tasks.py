"""Run numpy code inside Spark tasks, on pieces of bounded size, and store what several steps read."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from partledger.llm.arrays import find_run_starts
from partledger.scratch import materialize, materialize_with_count, get_checkpoint_root
from partledger.sources import filesystem

Columns = Mapping[str, Any]

# So much text is worked on at a time. The arrays made from it then fit the processor's cache.
SLICE_BYTES = 1 << 18

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Replace each partition's Arrow batches by the columns that ``function`` makes of them."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    run.__name__ = _get_function_name(function)
    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to consecutive rows that hold about ``SLICE_BYTES`` in the text or binary ``column``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(function, slice_batches(batches, column))

    run.__name__ = _get_function_name(function)
    return map_partitions(rows, run, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[list[str]], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Make a column function of one that returns a value for each text of a list. It sees null as an empty text."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array) -> pa.Array:
        parts = slice_batches([pa.record_batch([texts], ["text"])], "text")
        values = [pa.array(function(decode_texts(part)), arrow_type) for part in parts]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    run.__name__ = _get_function_name(function)
    return F.arrow_udf(run, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, about every ``size`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(sizes) // size), len(sizes)]
        ):
            yield batch.slice(start, end - start)


def decode_texts(batch: pa.RecordBatch) -> list[str]:
    """The column ``text``, with null as empty and with U+FFFD for bytes that are not UTF-8."""
    return [
        text.decode(errors="replace")
        for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage, and let Spark free the shuffle files that led to them."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Store ``rows`` and, in the same pass, count those that meet ``condition`` (all by default)."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize_with_count(rows, condition)


@cache
def ship_package(spark: SparkSession) -> None:
    """Send the library's source to the executors through the shared folder, so that they need not have it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("partledger"), "partledger"
        ):
            archive.writestr(name, source)
    folder = filesystem.create_temp_dir(spark, get_checkpoint_root(spark))
    path = f"{folder}/partledger-{uuid.uuid4().hex}.zip"
    filesystem.write_new_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_source_files(folder: Traversable, name: str) -> Iterator[tuple[str, bytes]]:
    for child in folder.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{name}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{name}/{child.name}", child.read_bytes()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, before)


def _get_function_name(function: Callable) -> str:
    """The name that a function, or a partial application of it, has in query plans."""
    return getattr(function, "func", function).__name__.lstrip("_")
