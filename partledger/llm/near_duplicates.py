"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated before any comparison and then bucketed by their Golay LSH keys. Each bucket emits a
spanning forest of its verified pairs rather than the full edge list. Oversized buckets are split into tiles of
bounded size, which are verified in parallel tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from partledger.llm import golay
from partledger.llm.arrays import from_lists, offsets_to_segment_ids
from partledger.llm.documents import document_key, unique_column_name
from partledger.llm.tasks import (
    Columns,
    map_partitions,
    store,
    materialize_and_count,
    make_text_udf,
)
from partledger.operators.graph import find_connected_components
from partledger.operators.joins import hide_partitioning, join_summary

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
TILE_SIDE = 512

# Maximum number of SimHash votes that fit in a 16-bit counter.
_VOTE_BATCH_SIZE = (1 << 16) - 1
_BUCKET_BATCH_SIZE = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null, empty and blank texts have fingerprint zero and are clustered like any other text; long
    texts are not truncated. Duplicate rows are preserved. Rows with a null id can connect other rows but never supply
    the ``component_id``, which is null only if every id in the cluster is null. Other columns are ignored, and empty
    input returns an empty result.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, tile_side
    )
    return join_summary(
        fingerprints, _force_shuffle_join(clusters), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the smallest id is kept, with null ids sorting last. If that row has exact duplicates, only one copy
    is kept. Each task deduplicates locally first, which avoids shuffling all copies to a single task.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, tile_side
    )
    key = unique_column_name(docs, "document")
    is_duplicated = F.col("count") > 1
    canonical = clusters.filter(F.col("first_document") == F.col("keeper")).select(
        F.col("keeper").alias("document")
    )
    counts = canonical.join(
        _force_shuffle_join(fingerprints.groupBy("document").count()), "document"
    ).withColumnRenamed("document", key)
    canonical_keys, duplicated_count = materialize_and_count(counts, is_duplicated)

    def filter_docs(keys: DataFrame) -> DataFrame:
        return docs.withColumn(key, document_key()).join(
            _force_shuffle_join(keys.select(key)), key, "left_semi"
        )

    deduped = filter_docs(canonical_keys.filter(~is_duplicated))
    if duplicated_count:
        deduped = deduped.unionByName(
            hide_partitioning(
                filter_docs(canonical_keys.filter(is_duplicated)), [key]
            ).dropDuplicates([key])
        )
    return deduped.drop(key)


def compute_simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed 64-bit integer: the bits that are set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is a single shingle.
    """
    words = text.encode().lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SHINGLE_SEED)),
        "<u8",
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) between the distinct values of ``fingerprint``.

    The edges form the same connected components as all pairs within ``max_distance`` would. Buckets with more than
    ``tile_side`` members are split into slices of about that size, and each pair of slices forms a tile.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys cover distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}."
        )
    lsh_keys = map_partitions(
        fingerprints.select("fingerprint"),
        _generate_golay_keys,
        "key long, fingerprint long",
    )
    candidate_buckets = lsh_keys.groupBy("key").count().filter("count > 1")
    slice_count = F.ceil(F.col("count") / tile_side)
    members = join_summary(
        lsh_keys, _force_shuffle_join(candidate_buckets), "key"
    ).select(
        "key",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), slice_count).alias("own"),
        F.explode(F.sequence(F.lit(0), slice_count - 1)).alias("other"),
    )
    tiles = members.groupBy(
        "key", F.least("own", "other"), F.greatest("own", "other")
    ).agg(F.collect_list("fingerprint").alias("members"))
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    return map_partitions(tiles.select("members"), find_edges, "src long, dst long")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's first document, cluster id and canonical document."""
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")
    simhash = make_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints = store(
        docs.select(
            "doc_id",
            document_key().alias("document"),
            simhash("text").alias("fingerprint"),
        )
    )
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.min("document").alias("first_document")
        )
    )
    components = find_connected_components(
        store(build_fingerprint_edges(nodes, max_distance, tile_side))
    )
    labelled = nodes.join(
        _force_shuffle_join(components.withColumnRenamed("node", "fingerprint")),
        "fingerprint",
        "left",
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    canonical_docs = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.min("first_document").alias("keeper")
    )
    return fingerprints, join_summary(
        labelled, _force_shuffle_join(canonical_docs), "component"
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark broadcasts neither side, since both grow with the corpus.

    Spark estimates each side's size from its source Parquet files. The fingerprint files are small, but each
    fingerprint expands into dozens of keys, which a broadcast would collect on the driver.
    """
    return df.hint("merge")


def _compute_fingerprints(texts: list[str], shingle_words: int) -> list[int]:
    return [compute_simhash(text, shingle_words) for text in texts]


def _generate_golay_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = golay.generate_lsh_keys(fingerprints)
        yield {"key": keys, "fingerprint": fingerprints[row_indices]}


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Yield spanning forest edges, vectorizing across tiles by comparing each tile's members at increasing strides."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BUCKET_BATCH_SIZE):
            members, offsets = from_lists(
                batch["members"].slice(start, _BUCKET_BATCH_SIZE)
            )
            bits = members.to_numpy().view(np.uint64)
            tile_ends = offsets[1:][offsets_to_segment_ids(offsets)]
            fingerprints, nodes = np.unique(members.to_numpy(), return_inverse=True)
            all_nodes = np.arange(len(fingerprints))
            parents = all_nodes.copy()
            active = np.arange(len(bits))
            for stride in range(1, np.diff(offsets).max()):
                active = active[active + stride < tile_ends[active]]
                matches = active[
                    np.bitwise_count(bits[active] ^ bits[active + stride])
                    <= max_distance
                ]
                _union_trees(parents, nodes[matches], nodes[matches + stride])
            roots = _find_roots(parents, all_nodes)
            has_parent = roots != all_nodes
            yield {
                "src": fingerprints[has_parent],
                "dst": fingerprints[roots[has_parent]],
            }


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of each pair of nodes in a union-find forest."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots
