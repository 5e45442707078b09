"""Find all pairs of strings within Levenshtein distance 2.

The shorter string of a pair is split into five segments. Two edits affect at most two of them, so the other three
appear unchanged in the longer string, shifted by at most one position per edit. Together, those three segments form
the signature. It covers most of the string, so a common suffix such as "TRADING GMBH" does not make unrelated names
candidates.

Strings that differ only in a short substring, such as numbered vendors, can still skew the join on one signature.
These hot signatures are refined using every way to delete up to two characters from the omitted segments. A true
match always shares at least one of these deletion variants.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.operators.frames import get_shuffle_partitions
from partledger.scratch import materialize_with_count

MAX_EDITS = 2
NUM_SEGMENTS = 5
HOT_SIGNATURE_THRESHOLD = 100


class _Alignment(NamedTuple):
    """The indices of the two omitted segments, the length increase, and the offset of the substring between them."""

    first: int
    second: int
    growth: int
    shift: int


def find_pairs_within_two_edits(
    df: DataFrame, hot_threshold: int = HOT_SIGNATURE_THRESHOLD
) -> DataFrame:
    """Return pairs of rows in the same ``block`` whose ``text`` is within edit distance 2, measured in code points.

    ``df`` must have a unique ``id`` and is read several times. Each pair appears once, as row structs ``a`` and ``b``
    with ``a.id`` < ``b.id``, along with its ``distance``.
    """
    # Each string expands to dozens of signatures, so repartition evenly before generating them.
    repartitioned = df.select("id", "block", "text").repartition(
        get_shuffle_partitions(df), "id"
    )
    longer_sigs = _generate_signatures(repartitioned, _enumerate_alignments())
    shorter_sigs = _generate_signatures(
        repartitioned, [a for a in _enumerate_alignments() if a.growth == a.shift == 0]
    )
    hot_sigs, hot_count = materialize_with_count(
        shorter_sigs.groupBy("signature").count().filter(F.col("count") > hot_threshold)
    )
    if hot_count:
        longer_sigs = _refine_hot_signatures(longer_sigs, hot_sigs)
        shorter_sigs = _refine_hot_signatures(shorter_sigs, hot_sigs)

    # Spark estimates both sides at the size of the input; the merge hint prevents a broadcast based on that estimate.
    candidates = (
        longer_sigs.join(
            shorter_sigs.select(F.col("id").alias("other_id"), "signature").hint(
                "merge"
            ),
            "signature",
        )
        .filter("id != other_id")
        .select(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
        )
        .distinct()
    )
    return (
        candidates.join(
            df.select(F.col("id").alias("id_a"), F.struct("*").alias("a")), "id_a"
        )
        .join(df.select(F.col("id").alias("id_b"), F.struct("*").alias("b")), "id_b")
        .select(
            "a", "b", F.levenshtein("a.text", "b.text", MAX_EDITS).alias("distance")
        )
        .filter("distance >= 0")
    )


def _enumerate_alignments() -> list[_Alignment]:
    """List the alignments in which two edits produce a string of equal or greater length.

    A deletion followed by an insertion is skipped: by symmetry, it is an insertion followed by a deletion in the
    other string.
    """
    alignments = []
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        for growth in range(MAX_EDITS + 1):
            # Adjacent segments have no substring between them to shift; they also cover two edits in one segment.
            shifts = [0] if second == first + 1 else range(max(growth - 1, 0), 2)
            alignments += [_Alignment(first, second, growth, shift) for shift in shifts]
    return alignments


def _generate_signatures(df: DataFrame, alignments: list[_Alignment]) -> DataFrame:
    """For each string and alignment, hash three segments into a ``signature`` and return the rest as ``left_out``."""
    stack_values = ", ".join(
        str(value) for alignment in alignments for value in alignment
    )
    aligned = df.selectExpr("id", "block", "text", "length(text) AS size").selectExpr(
        "*",
        f"stack({len(alignments)}, {stack_values}) AS (first, second, growth, shift)",
    )
    first, second, growth, shift = (
        F.col(name) for name in ("first", "second", "growth", "shift")
    )
    shorter_length = F.col("size") - growth

    def segment_start(segment: Column) -> Column:
        return F.floor(shorter_length * segment / NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("text", start + 1, end - start)

    bounds = [
        segment_start(first),
        segment_start(first + 1) + shift,
        segment_start(second) + shift,
        segment_start(second + 1) + growth,
    ]
    retained = [
        slice_text(F.lit(0), bounds[0]),
        slice_text(bounds[1], bounds[2]),
        slice_text(bounds[3], F.col("size")),
    ]
    return aligned.filter(
        (shorter_length >= 0) & (bounds[0] <= bounds[1]) & (bounds[2] <= bounds[3])
    ).select(
        "id",
        F.xxhash64("block", shorter_length, first, second, *retained).alias(
            "signature"
        ),
        F.concat(
            slice_text(bounds[0], bounds[1]), slice_text(bounds[2], bounds[3])
        ).alias("left_out"),
    )


def _refine_hot_signatures(
    signatures: DataFrame, hot_signatures: DataFrame
) -> DataFrame:
    """Replace each hot signature with one signature per deletion variant of its ``left_out`` text."""
    variants = F.when(F.isnotnull("count"), _deletion_hashes(F.col("left_out")))
    exploded = signatures.join(hot_signatures, "signature", "left").withColumn(
        "variant", F.explode_outer(variants)
    )
    return exploded.select("id", F.xxhash64("signature", "variant").alias("signature"))


def _deletion_hashes(text: Column) -> Column:
    """Return the distinct hashes of all variants of ``text`` with up to two characters deleted."""

    def delete_char(value: Column, position: Column) -> Column:
        return F.overlay(value, F.lit(""), position, F.lit(1))

    # Deleting past the end is a no-op, which yields the variants with fewer than two deletions.
    past_end = F.length(text) + 1

    def hash_variants(first: Column) -> Column:
        shortened = delete_char(text, first)
        return F.transform(
            F.sequence(first, past_end),
            lambda second: F.xxhash64(delete_char(shortened, second)),
        )

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), past_end), hash_variants))
    )
