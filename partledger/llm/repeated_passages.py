"""Deduplicate exact substrings across the corpus using sharded suffix arrays, keeping the first occurrence.

A *window* is a substring of ``min_bytes`` bytes. Shards must be small, but identical windows must be co-located. Each
window is therefore keyed by its *anchor* (minimizer): the fixed-length substring with the lowest hash, which depends
only on the window's content. All windows with the same anchor are routed to the shard of the anchor's *home*, one of
the text chunks that contain it. Adjacent anchors usually share a home, so a duplicated passage is shuffled as one
contiguous piece. A window whose anchor occurs only once in the corpus has no duplicates and is not routed.

Windows with a frequent anchor are salted across several shards to limit skew. Each shard deduplicates locally and
emits its first occurrences, which are compared in another round with longer anchors. No task ever holds all copies of
a passage. Hashes are only used for routing; the suffix array determines equality from the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger.llm import arrays
from partledger.llm.documents import document_key, text_or_empty
from partledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from partledger.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    store,
    materialize_and_count,
)
from partledger.operators.frames import get_shuffle_partitions, union_all
from partledger.operators.joins import join_summary

MIN_BYTES = 100
SHARD_BYTES = 1 << 21
ANCHORS_PER_SHARD = 256

_WINDOWS_PER_CHUNK = 2048
_POSITION_MASK = (1 << 24) - 1


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    anchors_per_shard: int = ANCHORS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans (``start``, ``end``) and the ``kept`` bytes for each row.

    A byte of the UTF-8 encoded text is removed if it lies in a substring of ``min_bytes`` bytes that also starts
    earlier: in a document with a smaller id, or at a lower offset in the same document. Substrings may overlap, never
    cross documents, and are matched against the original input. A span may start or end inside a multi-byte character.
    ``shard_bytes`` and ``anchors_per_shard`` tune performance and do not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text are treated as one document, and each receives its
    result. Other columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 1 or anchors_per_shard < 4:
        raise ValueError(
            "min_bytes must be at least 1 and anchors_per_shard at least 4."
        )
    texts = docs.select(
        "doc_id",
        document_key().alias("document"),
        text_or_empty().cast("binary").alias("content"),
    )
    chunks = _split_into_chunks(texts, min_bytes)
    anchor_bytes = -(-min_bytes // 3)
    duplicate_dfs = []
    while True:
        pieces = _route_pieces(chunks, min_bytes, anchor_bytes, anchors_per_shard)
        spans, pending_count = materialize_and_count(
            _search_shards(pieces, min_bytes, shard_bytes), F.isnotnull("content")
        )
        duplicate_dfs.append(spans.filter(F.isnull("content")))
        if not pending_count:
            break
        chunks = spans.filter(F.isnotnull("content")).drop("end").distinct()
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 9

    texts_with_spans = texts.join(
        _merge_spans(union_all(duplicate_dfs)), "document", "left"
    )
    deduped_content = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.isnotnull("removed"), F.col("content")), "removed"
    )
    return texts_with_spans.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(deduped_content, "content").alias("kept"),
    )


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split the texts into overlapping chunks so that each window is contained in exactly one chunk."""
    starts = F.sequence(
        F.lit(0), F.length("content") - min_bytes, F.lit(_WINDOWS_PER_CHUNK)
    )
    return (
        texts.filter(F.length("content") >= min_bytes)
        .select("document.*", "content", F.explode(starts).alias("start"))
        .withColumn(
            "content",
            F.substring(
                "content", F.col("start") + 1, _WINDOWS_PER_CHUNK + min_bytes - 1
            ),
        )
    )


def _route_pieces(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int, anchors_per_shard: int
) -> DataFrame:
    """Return the pieces of text whose anchors occur more than once, each with a ``group`` partition key."""
    chunks = chunks.withColumn("stretch", F.xxhash64("place", "text_hash", "start"))
    anchors = map_slices(
        chunks.select("stretch", "content"),
        "content",
        partial(_find_anchors, min_bytes=min_bytes, anchor_bytes=anchor_bytes),
        "anchor long, stretch long, first int, windows int, occurrences int",
    )
    # Round the number of salt buckets up to a power of two, so that a passage's anchors get the same number even if
    # their counts differ slightly.
    split_bits = F.greatest(
        F.lit(0), F.ceil(F.log2(F.col("occurrences") / anchors_per_shard))
    ).cast("int")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"), F.min("stretch").alias("home"))
        .filter("occurrences > 1")
        .select("anchor", "home", split_bits.alias("split_bits"))
    )
    routes = (
        join_summary(anchors.drop("occurrences"), repeated_anchors, "anchor")
        .repartition("stretch")
        .groupBy("stretch")
    )
    routes = store(
        routes.agg(
            F.collect_set(F.struct("first", "windows", "home", "split_bits")).alias(
                "routes"
            )
        )
    )
    return map_slices(
        chunks.join(routes, "stretch"),
        "content",
        partial(_extract_pieces, min_bytes=min_bytes),
        "group long, is_split boolean, place long, text_hash long, start int, content binary",
    )


def _find_anchors(batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int) -> Columns:
    """Return one row for each run of consecutive windows with the same anchor."""
    data, bounds = arrays.from_binaries(batch["content"])
    hashes = arrays.hash_spans(
        data, slice(len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
    )
    packed_keys = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    window_starts = arrays.concat_ranges(bounds[:-1], np.diff(bounds) - min_bytes + 1)
    minimizers = _sliding_minima(packed_keys, min_bytes - anchor_bytes + 1)[
        window_starts
    ]

    occurrences = arrays.find_run_starts(minimizers)
    anchors = hashes[minimizers[occurrences] & _POSITION_MASK]
    row_ids = np.searchsorted(bounds, window_starts[occurrences], side="right") - 1
    run_starts = arrays.find_run_starts(anchors, row_ids)
    return {
        "anchor": anchors[run_starts].view(np.int64),
        "stretch": batch["stretch"].take(row_ids[run_starts]),
        "first": window_starts[occurrences[run_starts]] - bounds[row_ids[run_starts]],
        "windows": np.diff(occurrences[run_starts], append=len(window_starts)),
        "occurrences": np.diff(run_starts, append=len(occurrences)),
    }


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_pieces(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Extract the bytes of the routed windows, merging adjacent windows assigned to the same group."""
    data, bounds = arrays.from_binaries(batch["content"])
    routes, route_bounds = arrays.from_lists(batch["routes"])
    row_ids = arrays.offsets_to_segment_ids(route_bounds)
    routes = routes.take(np.lexsort([routes.field("first").to_numpy(), row_ids]))
    first_window, window_counts, home, split_bits = (
        field.to_numpy().astype(np.int64) for field in routes.flatten()
    )
    salt = (
        batch["stretch"].to_numpy()[row_ids] & (1 << split_bits) - 1 | 1 << split_bits
    )
    groups = home ^ arrays.mix64(salt.view(np.uint64)).view(np.int64)

    window_bounds = arrays.lengths_to_offsets(window_counts)
    run_starts = arrays.find_run_starts(
        row_ids, groups, split_bits, first_window - window_bounds[:-1]
    )
    starts = bounds[row_ids[run_starts]] + first_window[run_starts]
    ends = (
        starts
        + np.diff(window_bounds[run_starts], append=window_bounds[-1])
        + min_bytes
        - 1
    )
    # Chunks with colliding hashes also receive each other's routes. The extra windows are harmless if in bounds.
    ends = np.minimum(ends, bounds[row_ids[run_starts] + 1])
    is_valid = ends - starts >= min_bytes
    run_starts, sources = run_starts[is_valid], batch.select(
        ["place", "text_hash", "start"]
    ).take(row_ids[run_starts[is_valid]])
    return {
        "group": groups[run_starts],
        "is_split": split_bits[run_starts] > 0,
        "place": sources["place"],
        "text_hash": sources["text_hash"],
        "start": sources["start"].to_numpy() + first_window[run_starts],
        "content": arrays.to_binaries(data, starts[is_valid], ends[is_valid]),
    }


def _search_shards(pieces: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return duplicate spans (null ``content``) and first occurrences that need another round (with ``content``)."""
    partitioned_df = (
        pieces.repartition(get_shuffle_partitions(pieces), "group")
        .distinct()
        .sortWithinPartitions("group")
    )
    search = partial(_search_partition, min_bytes=min_bytes, shard_bytes=shard_bytes)
    return map_partitions(
        partitioned_df,
        search,
        "place long, text_hash long, start int, end int, content binary",
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shard_bytes: int
) -> Iterator[Columns]:
    for shard in _iter_shards(batches, shard_bytes):
        yield from _search_shard(
            shard.sort_by([("place", "ascending"), ("text_hash", "ascending")]),
            min_bytes,
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield shards with a target size of ``shard_bytes`` from batches sorted by group, never splitting a group."""
    buffer = []
    buffered_bytes = 0
    previous_group = None
    for batch in batches:
        start_row = 0
        sizes = pc.binary_length(batch["content"]).to_pylist()
        for row, group in enumerate(batch["group"].to_pylist()):
            if buffered_bytes >= shard_bytes and group != previous_group:
                yield pa.Table.from_batches([*buffer, batch[start_row:row]])
                buffer, buffered_bytes, start_row = [], 0, row
            buffered_bytes = buffered_bytes + sizes[row]
            previous_group = group
        buffer.append(batch[start_row:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_shard(shard: pa.Table, min_bytes: int) -> Iterator[Columns]:
    """Find duplicate windows in pieces sorted by document. Identical windows are adjacent in the suffix array.

    Pieces are dictionary-encoded, so identical pieces appear only once in the suffix array's input.
    """
    contents = shard["content"].combine_chunks().dictionary_encode()
    data, bounds = arrays.from_binaries(contents.dictionary)
    suffix_array = build_suffix_array(data)
    prefix_ids = np.empty(len(data), np.int32)
    prefix_ids[suffix_array] = np.cumsum(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < min_bytes,
        dtype=np.int32,
    )

    place, text_hash, start = (
        shard[name].to_numpy() for name in ("place", "text_hash", "start")
    )
    document_indices = arrays.offsets_to_segment_ids(
        np.append(arrays.find_run_starts(place, text_hash), len(place))
    )
    content_indices = contents.indices.to_numpy()
    offsets = bounds[content_indices]
    window_counts = np.diff(bounds)[content_indices] - min_bytes + 1
    ranks = arrays.concat_ranges((document_indices << 32) + start, window_counts)
    window_keys = prefix_ids[arrays.concat_ranges(offsets, window_counts)]
    min_ranks = np.full(window_keys.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, window_keys, ranks)
    is_duplicate = ranks > min_ranks[window_keys]

    window_bounds = arrays.lengths_to_offsets(window_counts)
    run_starts = np.union1d(arrays.find_run_starts(is_duplicate), window_bounds[:-1])
    row_ids = np.searchsorted(window_bounds, run_starts, side="right") - 1
    run_offsets = run_starts - window_bounds[row_ids]
    lengths = np.diff(run_starts, append=len(ranks)) + min_bytes - 1
    is_pending = ~is_duplicate[run_starts] & shard["is_split"].to_numpy()[row_ids]
    for mask, with_content in ((is_duplicate[run_starts], False), (is_pending, True)):
        rows = row_ids[mask]
        doc_starts = start[rows] + run_offsets[mask]
        data_starts = offsets[rows] + run_offsets[mask]
        content = (
            arrays.to_binaries(data, data_starts, data_starts + lengths[mask])
            if with_content
            else [None] * len(rows)
        )
        spans = {
            "start": doc_starts,
            "end": doc_starts + lengths[mask],
            "content": content,
        }
        yield {"place": place[rows], "text_hash": text_hash[rows], **spans}


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted array for each ``document``."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.select(F.struct("place", "text_hash").alias("document"), "start", "end")
        .withColumn("follows_gap", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("follows_gap").over(window_spec))
        .groupBy("document", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy("document").agg(
        F.sort_array(F.collect_list("span")).alias("removed")
    )


def _remove_spans(contents: pa.Array, removed: pa.Array) -> pa.Array:
    def get_remaining_bytes(content: bytes, spans: list[dict[str, int]]) -> bytes:
        starts = [0, *[span["end"] for span in spans]]
        ends = [*[span["start"] for span in spans], len(content)]
        return b"".join(content[start:end] for start, end in zip(starts, ends))

    rows = zip(contents.to_pylist(), removed.to_pylist())
    return pa.array(
        [
            None if spans is None else get_remaining_bytes(content, spans)
            for content, spans in rows
        ],
        pa.binary(),
    )
