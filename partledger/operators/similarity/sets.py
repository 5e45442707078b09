"""Find all pairs of sets whose Jaccard similarity meets a threshold.

1. Deduplicate identical sets to one representative, so duplicates are compared only once.
2. Apply prefix filtering: with tokens sorted by ascending frequency, two similar sets must share tokens in their
   prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
3. Use pairs of prefix tokens as signatures for small sets. These draw on a small vocabulary, in which even the rarest
   token becomes frequent as the data grows (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
4. Verify candidates against their full token sets.

Sets are kept as (``id``, ``token``) rows throughout, so there is no limit on set size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.operators.groups import OrderedGroups, ScanSpec
from partledger.operators.joins import join_many_to_many, join_summary
from partledger.scratch import materialize

SMALL_SET_THRESHOLD = 40
_COPIES_PER_TILE = 256


def find_similar_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` that meet the threshold, with ``shared`` token count and exact ``similarity``.

    ``members`` must have distinct (``id``, ``token``) rows. The threshold is compared as an exact fraction.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0.5 and at most 1, not {threshold}."
        )
    exact_threshold = Fraction(str(threshold))
    members = materialize(members.select("id", "token"))
    sets = materialize(_with_representatives(members))
    tokens = materialize(
        _rank_tokens_by_rarity(
            members.join(sets.filter("id = representative").select("id", "size"), "id")
        )
    )

    similar_pairs = _verify_candidates(
        _generate_candidate_pairs(tokens, exact_threshold), tokens, exact_threshold
    )
    identical_pairs = sets.filter("id = representative AND copies > 1").selectExpr(
        "id AS id_a", "id AS id_b", "size AS shared", "1D AS similarity"
    )
    return _expand_duplicate_sets(similar_pairs.unionByName(identical_pairs), sets)


def _with_representatives(members: DataFrame) -> DataFrame:
    """Return each set's ``size``, plus the minimum id (``representative``) and count (``copies``) of identical sets."""
    fingerprint = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "token")).alias(f"half_{seed}")
            for seed in (1, 2)
        ]
    )
    sets = members.groupBy("id").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    groups = sets.groupBy("size", "fingerprint").agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    )
    return join_summary(sets, groups, ["size", "fingerprint"]).drop("fingerprint")


def _rank_tokens_by_rarity(members: DataFrame) -> DataFrame:
    """Add each token's 1-based ``position`` within its set, ordered by global frequency and then by token."""
    with_frequency = join_summary(
        members, members.groupBy("token").agg(F.count("*").alias("frequency")), "token"
    )
    ordered_sets = OrderedGroups.measure(members, ["id"], ["frequency", "token"])
    return ordered_sets.scan(
        with_frequency, ScanSpec(totals={"position": F.lit(1)})
    ).drop("frequency")


def _generate_candidate_pairs(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a prefix signature and whose overlap upper bound meets the threshold."""
    size = F.col("size")
    best_overlap = F.col("best_overlap")
    signatures = materialize(
        _generate_signatures(tokens, threshold).filter(
            _meets_threshold(best_overlap, size, threshold)
        )
    )
    smaller_set_signatures = signatures.filter(
        _meets_threshold(best_overlap, 2 * size - best_overlap, threshold)
    )
    max_overlap = F.least("best_a", "best_b")
    left = smaller_set_signatures.toDF("id_a", "size_a", "signature", "best_a")
    return (
        join_many_to_many(
            left, signatures.toDF("id_b", "size_b", "signature", "best_b"), "signature"
        )
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(
            _meets_threshold(
                max_overlap, F.col("size_a") + F.col("size_b") - max_overlap, threshold
            )
        )
        .select("id_a", "id_b", (F.col("size_a") + F.col("size_b")).alias("both_sizes"))
        .distinct()
    )


def _generate_signatures(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate single-token signatures for large sets and prefix token pairs for sets that may match a small set.

    ``best_overlap`` is an upper bound on the overlap with another set, assuming the signature holds their first
    common tokens.
    """
    size, position = F.col("size"), F.col("position")
    token_signatures = tokens.filter(size > SMALL_SET_THRESHOLD).selectExpr(
        "id",
        "size",
        "xxhash64(token) AS signature",
        "size - position + 1 AS best_overlap",
    )
    # These sets have fewer than 2 * SMALL_SET_THRESHOLD tokens, which bounds the size of the collect_list.
    may_match_small_set = _meets_threshold(F.lit(SMALL_SET_THRESHOLD), size, threshold)
    pair_signatures = (
        tokens.filter(
            may_match_small_set & _meets_threshold(size - position + 2, size, threshold)
        )
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "token")))["token"].alias(
                "tokens"
            )
        )
        .selectExpr("id", "size", "tokens", "posexplode(tokens) AS (before, second)")
        .selectExpr(
            "id",
            "size",
            "before",
            "second",
            "explode(slice(tokens, 1, before)) AS first",
        )
        .selectExpr(
            "id",
            "size",
            "xxhash64(first, second) AS signature",
            "size - before + 1 AS best_overlap",
        )
    )
    return token_signatures.unionByName(pair_signatures)


def _verify_candidates(
    candidates: DataFrame, tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    union_size = F.col("both_sizes") - F.col("shared")
    return (
        candidates.join(tokens.select(F.col("id").alias("id_a"), "token"), "id_a")
        .join(tokens.select(F.col("id").alias("id_b"), "token"), ["id_b", "token"])
        .groupBy("id_a", "id_b", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold(F.col("shared"), union_size, threshold))
        .select(
            "id_a", "id_b", "shared", (F.col("shared") / union_size).alias("similarity")
        )
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the sets they represent.

    Every expanded pair belongs in the result. The duplicates on one side are salted into buckets (``tile``), so the
    pairs of a heavily duplicated set are spread across many tasks.
    """
    num_buckets = F.ceil(F.col("copies") / _COPIES_PER_TILE)
    bucket_counts = sets.filter("id = representative").select(
        F.col("id").alias("id_b"), num_buckets.alias("tiles")
    )
    left = sets.select(F.col("representative").alias("id_a"), F.col("id").alias("left"))
    right = sets.select(
        F.col("representative").alias("id_b"),
        F.pmod(F.xxhash64("id"), num_buckets).alias("tile"),
        F.col("id").alias("right"),
    )
    return (
        pairs.join(bucket_counts, "id_b")
        .join(left, "id_a")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .repartition("id_b", "tile")
        .join(right, ["id_b", "tile"])
        .filter("id_a != id_b OR left < right")
        .selectExpr(
            "least(left, right) AS id_a",
            "greatest(left, right) AS id_b",
            "shared",
            "similarity",
        )
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` using integer arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
