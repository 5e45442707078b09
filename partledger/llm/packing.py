"""Bin-pack document pieces into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is built from its length
histogram, whose size is bounded by the sequence capacity. Spark then numbers the pieces of each length and joins them
to their slots in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger.llm.tasks import store
from partledger.llm.tokens import SEQUENCE_TOKENS
from partledger.operators.frames import get_shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. All columns are preserved, except that an existing ``sequence_id`` or ``offset`` is overwritten.
    Rows with null ids and duplicate rows each get their own slot, and empty input returns an empty result. Pieces of
    equal length are salted by a hash of their ids and source partition, so numbering is spread across tasks even when
    ids are identical or null.
    """
    pieces = pieces.drop("sequence_id", "offset")
    salt = F.pmod(
        F.xxhash64("doc_id", "piece", F.spark_partition_id()),
        F.lit(get_shuffle_partitions(pieces)),
    )
    salted = store(
        pieces.select(
            F.col("length").cast("long"), salt.alias("lane"), F.struct("*").alias("row")
        )
    )
    if salted.filter(
        ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    ).take(1):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    bucket_counts = store(salted.groupBy("length", "lane").count())
    histogram = dict(bucket_counts.groupBy("length").agg(F.sum("count")).collect())

    # Full-length pieces may dominate the corpus, so number each length in parallel salt buckets ("lane") to avoid skew.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    local_index = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    # The row_number window needs this join's shuffle anyway, so broadcasting the bucket offsets would save nothing.
    bucket_offsets = bucket_counts.select(
        "length", "lane", bucket_offset.alias("earlier")
    ).hint("merge")
    numbered = salted.join(bucket_offsets, ["length", "lane"])
    numbered = numbered.select(
        "length", "row", (F.col("earlier") + local_index).alias("number")
    )

    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    slots = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_generate_slots(histogram, capacity)), schema)
    )
    assigned = numbered.join(F.broadcast(slots), "length").filter(
        "first_number <= number AND number < end_number"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - first_number) DIV copies AS sequence_id",
        "first_offset + (number - first_number) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``length``, concatenated ``ids``, and piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (combination of lengths, sequence count) pairs until all pieces are assigned.

    Each sequence starts with the longest remaining piece, which would be the hardest to place later, and is filled
    with the best-fit combination. That combination stays optimal until one of its lengths runs out, so all of its
    repeats are emitted at once. Each iteration at least halves the count of one length, so there are at most
    capacity * log2(pieces) combinations.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        combination = find_best_fit_combination(
            available | {longest: available[longest] - 1}, capacity - longest
        )
        combination[longest] += 1
        sequence_count = min(
            available[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            available[length] -= copies * sequence_count
            if not available[length]:
                del available[length]
        yield combination, sequence_count


def find_best_fit_combination(
    available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the counts per length that best fill ``capacity`` without exceeding it, preferring earlier lengths.

    Uses subset-sum dynamic programming over an integer bitset, where bit s is set if the sum s is reachable.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, copies in _split_counts_binary(available, capacity):
        steps.append((length, copies, reachable))
        reachable |= reachable << length * copies & capacity_mask
        if reachable >> capacity:
            break
    remaining = reachable.bit_length() - 1
    combination = Counter()
    for length, copies, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            combination[length] += copies
            remaining -= length * copies
    return combination


def _split_counts_binary(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into groups of 1, 2, 4, ... copies, so that any count that fits is a sum of groups."""
    for length, count in available.items():
        remaining = min(count, capacity // length)
        copies = 1
        while remaining:
            yield length, copies
            remaining -= copies
            copies = min(2 * copies, remaining)


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the piece number range, first sequence and first offset for each length in each combination."""
    assigned_counts, first_sequence = Counter(), 0
    for combination, sequence_count in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            end_number = assigned_counts[length] + copies * sequence_count
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        assigned_counts[length],
                        end_number,
                        copies,
                        first_sequence,
                        offset,
                    ),
                )
            )
            assigned_counts[length] = end_number
            offset += length * copies
        first_sequence += sequence_count
