"""Estimate, without labelled pairs, the probability that two supplier records refer to the same company."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.names import normalize_name, tax_key
from partledger.functions.text import blank_to_null, null_to_empty
from partledger.operators.frames import union_all
from partledger.operators.joins import join_summary
from partledger.operators.learning.match_weights import (
    Pattern,
    estimate_match_probabilities,
)
from partledger.operators.similarity.edits import MAX_EDITS, find_pairs_within_two_edits
from partledger.operators.suppliers.duplicates import oldest_id
from partledger.scratch import materialize, materialize_with_count

AGREEMENTS = ("name_agreement", "tax_agreement", "country_agreement")

# Blocking keys used to group records. Each record is compared with the oldest record in each of its groups.
_MATCH_KEYS = {
    "name": ["name"],
    "tax": ["tax"],
    "name_tax": ["name", "tax"],
    "name_country": ["name", "country"],
    "golden": ["name", "country_as_typed"],
}
_RECORDS_PER_BUCKET = 1000


def score_pairs(
    suppliers: DataFrame, match_threshold: float = 0.95, review_threshold: float = 0.05
) -> DataFrame:
    """Return candidate record pairs with their ``AGREEMENTS``, ``rarity``, ``match_probability`` and ``decision``.

    Each record is compared with its golden record and with the oldest record sharing its name, its tax id, its name
    and country, and its name and tax id. Each name is also compared with every name within edit distance two, both
    within its country and across all countries.

    Agreement on a frequent value, such as "ONE-TIME VENDOR", is weaker evidence, so each pair's odds are scaled by
    ``rarity``: one over the number of other records with the matching name, times the same factor for the tax id.

    The two thresholds determine the decision: ``MATCH``, ``REVIEW`` or ``DISTINCT``. Records with different tax ids
    may be separate legal entities, so they never match without a review.
    """
    records, record_count = materialize_with_count(_prepare_records(suppliers))
    comparisons = materialize(_compare(_generate_candidate_pairs(records), records))
    estimates = _learn_probabilities(comparisons, records, record_count)
    by_pattern = [
        F.when(F.array(*AGREEMENTS) == F.lit(list(pattern)), value)
        for pattern, value in estimates.items()
    ]
    unadjusted = F.col("match_probability")
    scored = comparisons.withColumn(
        "match_probability", F.coalesce(*by_pattern, F.lit(0.0))
    ).withColumn(
        "match_probability",
        unadjusted
        * F.col("rarity")
        / (unadjusted * F.col("rarity") + (1 - unadjusted)),
    )
    probability = F.col("match_probability")
    tax_ids_differ = F.col("tax_agreement").eqNullSafe("DIFFERENT")
    decision = F.when((probability >= match_threshold) & ~tax_ids_differ, "MATCH").when(
        probability >= review_threshold, "REVIEW"
    )
    return scored.withColumn("decision", decision.otherwise("DISTINCT"))


def _learn_probabilities(
    comparisons: DataFrame, records: DataFrame, record_count: int
) -> dict[Pattern, float]:
    """Estimate the match probability of each agreement pattern, assuming no other record shares the pair's values."""
    counts = _count_patterns(comparisons)
    # The model also needs counts for the pairs that were not compared. Extrapolate them from a random sample.
    sample_counts = _count_patterns(
        _compare(_sample_random_pairs(records, record_count), records)
    )
    sample_counts = {
        pattern: count
        for pattern, count in sample_counts.items()
        if not _count_matching_identifiers(pattern)
    }
    uncompared_count = math.comb(record_count, 2) - sum(counts.values())
    for pattern, count in sample_counts.items():
        counts[pattern] = counts.get(pattern, 0) + uncompared_count * count / sum(
            sample_counts.values()
        )

    estimates = estimate_match_probabilities(
        counts, lambda pattern: _count_matching_identifiers(pattern) == 2
    )
    # Distinct suppliers have identical names more often than similar ones, but a typo must not outscore an exact match.
    return {
        (name, *rest): (
            min(value, estimates.get(("SAME", *rest), 1.0)) if name == "TYPO" else value
        )
        for (name, *rest), value in estimates.items()
    }


def _prepare_records(suppliers: DataFrame) -> DataFrame:
    """Normalize the match fields and add the group size and oldest record id for each of the ``_MATCH_KEYS``."""
    cleaned = materialize(
        suppliers.select(
            F.col("supplier_id").alias("id"),
            "created_date",
            blank_to_null(normalize_name("supplier_name")).alias("name"),
            tax_key("tax_id").alias("tax"),
            F.upper(F.trim(blank_to_null("country"))).alias("country"),
            null_to_empty("country").alias("country_as_typed"),
        )
    )
    records = cleaned
    for group, fields in _MATCH_KEYS.items():
        key = F.when(F.isnotnull(fields[0]), F.array(*fields)).alias("key")
        group_stats = cleaned.groupBy(key).agg(
            F.count("*").alias(f"{group}_records"),
            oldest_id("id").alias(f"{group}_oldest"),
        )
        records = join_summary(
            records.select("*", key), group_stats, "key", "left"
        ).drop("key")
    return records


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    oldest_ids = F.array(*[f"{group}_oldest" for group in _MATCH_KEYS])
    name_blocks = [
        records.filter("id = name_oldest").withColumn("block", F.lit("anywhere")),
        records.filter("id = name_country_oldest").withColumn(
            "block", F.concat_ws(" ", F.lit("in"), "country")
        ),
    ]
    names = union_all(name_blocks).selectExpr(
        "array(block, id) AS id", "id AS record", "block", "name AS text"
    )
    fuzzy_pairs = find_pairs_within_two_edits(names).selectExpr(
        "a.record AS id", "b.record AS other_id"
    )
    return _canonicalize_pairs(
        union_all(
            [records.select("id", F.explode(oldest_ids).alias("other_id")), fuzzy_pairs]
        )
    ).distinct()


def _sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Pair each record with the previous one in hash order, within buckets of a fixed expected size."""
    bucket = F.pmod(F.hash("id"), F.lit(record_count // _RECORDS_PER_BUCKET + 1))
    previous_id = F.lag("id").over(Window.partitionBy(bucket).orderBy(F.xxhash64("id")))
    return _canonicalize_pairs(records.select("id", previous_id.alias("other_id")))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.filter("id != other_id")
    return non_self_pairs.selectExpr(
        "least(id, other_id) AS sup_id_a", "greatest(id, other_id) AS sup_id_b"
    )


def _compare(pairs: DataFrame, records: DataFrame) -> DataFrame:
    def compare_field(field: str, mismatch_level: Column | str = "DIFFERENT") -> Column:
        is_equal = F.col(f"a.{field}") == F.col(f"b.{field}")
        return F.when(is_equal, "SAME").when(~is_equal, mismatch_level)

    typo_or_different = F.when(
        F.levenshtein("a.name", "b.name", MAX_EDITS) >= 0, "TYPO"
    ).otherwise("DIFFERENT")
    agreements = [
        compare_field("name", typo_or_different),
        compare_field("tax"),
        compare_field("country"),
    ]
    name_count = F.expr(
        "CASE name_agreement WHEN 'SAME' THEN a.name_records"
        " WHEN 'TYPO' THEN a.name_records + b.name_records ELSE 2 END"
    )
    tax_id_count = F.expr(
        "CASE tax_agreement WHEN 'SAME' THEN a.tax_records ELSE 2 END"
    )
    return (
        pairs.join(
            records.select(F.col("id").alias("sup_id_a"), F.struct("*").alias("a")),
            "sup_id_a",
        )
        .join(
            records.select(F.col("id").alias("sup_id_b"), F.struct("*").alias("b")),
            "sup_id_b",
        )
        .withColumns(dict(zip(AGREEMENTS, agreements)))
        .select(
            "sup_id_a",
            "sup_id_b",
            *AGREEMENTS,
            (1 / (name_count - 1) / (tax_id_count - 1)).alias("rarity"),
        )
    )


def _count_patterns(comparisons: DataFrame) -> dict[Pattern, float]:
    """Count pairs per agreement pattern, weighted by rarity. At most 4 * 3 * 3 patterns are collected."""
    return {
        tuple(pattern): count
        for *pattern, count in comparisons.groupBy(*AGREEMENTS).sum("rarity").collect()
    }


def _count_matching_identifiers(pattern: Pattern) -> int:
    name, tax, _ = pattern
    return (name in ("SAME", "TYPO")) + (tax == "SAME")
