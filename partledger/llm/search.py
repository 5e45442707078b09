"""Exact top-k inner product search over quantised vectors, using a bit-sliced index.

The index is a table with one row per block of vectors. Queries are also grouped into blocks, and each task searches
one tile: a query block against a stripe of index blocks. Neither side is broadcast or collected, so both scale with
the cluster. Each tile emits at most k rows per query and index block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.llm import bit_slices
from partledger.llm.arrays import from_lists
from partledger.llm.tasks import (
    Columns,
    map_partitions,
    ship_package,
    store,
    materialize_and_count,
)
from partledger.operators.frames import get_shuffle_partitions

QUANTISATION_SCALE = 1024
DEFAULT_TOP_K = 10
BLOCK_COMPONENTS = 1 << 18
QUERIES_PER_TILE = 4096

_BLOCKS_PER_STRIPE = 16
_QUERY_BATCH_SIZE = 64
_INDEX_SCHEMA = "vec_ids array<long>, attributes int, slices binary"
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def build_index(
    vectors: DataFrame,
    scale: int = QUANTISATION_SCALE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Index ``vectors`` (``vec_id``, ``embedding``) in blocks of about ``block_components`` components.

    Each component x is quantised to floor(``scale`` * x). A row is dropped if its id or vector is null, a component is
    null or not finite, or its scaled squared norm reaches 2**62, where scores could overflow a long. Other columns are
    ignored.
    """
    build_blocks = partial(_build_index_blocks, block_components=block_components)
    return store(map_partitions(_quantise(vectors, scale), build_blocks, _INDEX_SCHEMA))


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    scale: int = QUANTISATION_SCALE,
    tile_queries: int = QUERIES_PER_TILE,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    ``queries`` has the same columns as the indexed vectors and is filtered and quantised the same way. A query never
    matches its own id, and matches all other rows if there are fewer than ``k``. Ties go to the smaller id. Vectors may
    differ in length or be empty: missing components are zero. Duplicate index rows are all candidates; queries are
    deduplicated by id, keeping the smallest vector. If either input is empty, the result is empty.
    """
    ship_package(index.sparkSession)
    distinct_queries = (
        _quantise(queries, scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    query_vectors, query_count = materialize_and_count(distinct_queries)
    block_count = max(index.count(), 1)
    query_block_count = max(-(-query_count // tile_queries), 1)
    stripe_count = max(
        -(-block_count // _BLOCKS_PER_STRIPE),
        min(block_count, get_shuffle_partitions(index)),
    )

    def partition_by_tile(
        df: DataFrame, stripe: Column, query_block: Column
    ) -> DataFrame:
        tiled = df.select("*", stripe.alias("stripe"), query_block.alias("query_block"))
        return tiled.repartition(get_shuffle_partitions(df), "stripe", "query_block")

    tiled_index = partition_by_tile(
        index,
        _hash_bucket(stripe_count, "vec_ids"),
        _explode_buckets(query_block_count),
    )
    tiled_queries = partition_by_tile(
        query_vectors,
        _explode_buckets(stripe_count),
        _hash_bucket(query_block_count, "vec_id"),
    )
    candidates = (
        tiled_index.groupBy("stripe", "query_block")
        .cogroup(tiled_queries.groupBy("stripe", "query_block"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_bucket(num_buckets: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # The norm filter also drops nulls and NaNs: a null component makes the sum null, and Spark sorts NaN highest.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_vectors = vectors.filter(F.isnotnull("vec_id") & (squared_norm < 2.0**62))
    vector = F.transform(scaled, lambda component: F.floor(component))
    return valid_vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _to_padded_matrix(vectors: pa.Array, min_columns: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a multiple of ``bit_slices.GROUP_SIZE`` columns."""
    components, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    num_columns = (
        -(-max(lengths.max(), min_columns) // bit_slices.GROUP_SIZE)
        * bit_slices.GROUP_SIZE
    )
    matrix = np.zeros((len(lengths), num_columns), np.int64)
    matrix[np.arange(num_columns) < lengths[:, None]] = components.to_numpy()
    return matrix


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], block_components: int
) -> Iterator[Columns]:
    """Yield bit-sliced index blocks. Each block is sorted by id, because row order is used to break ties."""
    for batch in batches:
        batch = batch.sort_by("vec_id")
        ids = batch["vec_id"].to_numpy()
        matrix = _to_padded_matrix(batch["vector"])
        for row_indices in np.array_split(
            np.arange(len(ids)), min(-(-matrix.size // block_components), len(ids))
        ):
            slices = bit_slices.to_slices(matrix[row_indices].T)
            yield {
                "vec_ids": [ids[row_indices]],
                "attributes": [matrix.shape[1]],
                "slices": [slices.tobytes()],
            }


def _search_tile(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(queries):
        return _RESULT_SCHEMA.empty_table()
    results = [
        batch
        for block_index in range(len(blocks))
        for batch in _search_block(blocks, block_index, queries, k)
    ]
    return pa.Table.from_batches(results, _RESULT_SCHEMA).combine_chunks()


def _search_block(
    blocks: pa.Table, block_index: int, queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    ids = blocks["vec_ids"][block_index].values.to_numpy()
    num_attributes = blocks["attributes"][block_index].as_py()
    slices = np.frombuffer(blocks["slices"][block_index].as_py(), "<u8").reshape(
        -1, num_attributes, -(-len(ids) // 64)
    )
    sums = bit_slices.subset_sums(slices)
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        weights = _to_padded_matrix(batch["vector"], num_attributes)[:, :num_attributes]
        scores = bit_slices.weighted_sums(sums, weights)
        query_rows, block_rows = bit_slices.select_top_k_rows(
            scores, bit_slices.to_bitmaps(ids != query_ids[:, None]), k
        )
        yield pa.record_batch(
            [
                query_ids[query_rows],
                ids[block_rows],
                bit_slices.values_at(scores, query_rows, block_rows),
            ],
            _RESULT_SCHEMA,
        )
