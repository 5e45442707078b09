"""Deduplicate suppliers by normalized name and country. The oldest record in each group is the *golden* record.

One-time vendors skew the data heavily toward a single name, so no step here processes a whole group in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.codes import parse_flag
from partledger.functions.names import match_key, normalize_name
from partledger.functions.text import is_blank, null_to_empty
from partledger.operators.groups import OrderedGroups, ScanSpec, get_first_per_group
from partledger.operators.joins import join_summary
from partledger.scratch import materialize

# Fields that are filled from duplicates when blank on the golden record.
INHERITED_FIELDS = ("tax_id", "payment_terms", "risk_category")


def oldest_first_sort_key(id_column: str = "supplier_id") -> Column:
    """Return a struct sort key that orders by ``created_date``, nulls last, with its ``id`` field as the tiebreaker."""
    return F.struct(
        F.isnull("created_date").alias("undated"),
        "created_date",
        F.col(id_column).alias("id"),
    )


def oldest_id(id_column: str = "supplier_id") -> Column:
    """Return an aggregate expression for the id of the group's golden record."""
    return F.min(oldest_first_sort_key(id_column))["id"]


def with_match_key(
    suppliers: DataFrame, name_column: str = "supplier_name"
) -> DataFrame:
    """Add ``name_normalized`` and ``dedup_key``; both are null for a null name."""
    normalized = suppliers.withColumn("name_normalized", normalize_name(name_column))
    return normalized.withColumn("dedup_key", match_key("name_normalized", "country"))


def rank_duplicates(standardized: DataFrame) -> DataFrame:
    """Add the match key, the within-group ``dedup_rank`` and ``is_duplicate_candidate`` to standardized records."""
    keyed = materialize(
        with_match_key(standardized, "sup_name").withColumn(
            "_alone", _null_name_group_key("sup_id")
        )
    )
    groups = OrderedGroups.measure(
        keyed, ["dedup_key", "_alone"], [oldest_first_sort_key("sup_id")]
    )
    return _with_rank(
        groups.scan(keyed, ScanSpec(totals={"_rank": F.lit(1)})), F.col("_rank")
    ).drop("_alone", "_rank")


def get_golden_records(standardized: DataFrame) -> DataFrame:
    """Return the rank 1 rows of ``rank_duplicates`` without computing the full ranking."""
    keyed = with_match_key(standardized, "sup_name")
    return _with_rank(
        get_first_per_group(
            keyed,
            ["dedup_key", _null_name_group_key("sup_id")],
            [oldest_first_sort_key("sup_id")],
        ),
        F.lit(1),
    )


def get_duplicate_candidates(ranked: DataFrame) -> DataFrame:
    """Return an exception row for each record that ``rank_duplicates`` flagged as a duplicate of an older one."""
    return ranked.filter("is_duplicate_candidate").select(
        "sup_id",
        "sup_name",
        "country",
        "tax_id",
        "dedup_key",
        "dedup_rank",
        F.lit("SUP-DUP-001").alias("rule_id"),
        F.lit("Potential duplicate: same normalized name + country").alias("detail"),
    )


def summarize_duplicate_groups(keyed: DataFrame) -> DataFrame:
    """Return the golden record id and the total and active record counts per ``dedup_key``. Supports streaming input."""
    return (
        keyed.filter(F.isnotnull("supplier_name"))
        .groupBy("dedup_key")
        .agg(
            oldest_id().alias("golden_sup_id"),
            F.count("*").alias("record_count"),
            F.count_if(parse_flag("active")).alias("active_records"),
        )
    )


def with_golden_id(keyed: DataFrame) -> DataFrame:
    """Add ``golden_sup_id`` to the output of ``with_match_key``. A record with a null key is its own golden record."""
    golden_ids = keyed.groupBy("dedup_key").agg(oldest_id().alias("golden_sup_id"))
    mapped = join_summary(keyed, golden_ids, "dedup_key", "left")
    return mapped.withColumn(
        "golden_sup_id", F.coalesce("golden_sup_id", "supplier_id")
    )


def merge_duplicate_groups(suppliers: DataFrame) -> DataFrame:
    """Merge each group into its golden record, taking the oldest non-blank value for each of ``INHERITED_FIELDS``."""

    def select_oldest_where(field: str, condition: Column) -> Column:
        return F.min(
            F.when(
                condition,
                F.struct(
                    oldest_first_sort_key().alias("donor"), F.col(field).alias("value")
                ),
            )
        )

    groups = (
        with_match_key(suppliers)
        .groupBy(
            "name_normalized",
            null_to_empty("country"),
            _null_name_group_key("supplier_id"),
        )
        .agg(
            select_oldest_where("supplier_name", F.lit(True)).alias("golden"),
            F.count("*").alias("record_count"),
            *[
                select_oldest_where(field, ~is_blank(field)).alias(field)
                for field in INHERITED_FIELDS
            ],
            F.bool_or(parse_flag("active")).alias("any_active"),
        )
    )
    golden_id = F.col("golden.donor.id")
    inherited_flags = [
        F.when(F.col(f"{field}.donor.id") != golden_id, 1).otherwise(0)
        for field in INHERITED_FIELDS
    ]
    return groups.select(
        golden_id.alias("sup_id"),
        F.col("golden.value").alias("sup_name"),
        "record_count",
        *[F.col(f"{field}.value").alias(field) for field in INHERITED_FIELDS],
        "any_active",
        sum(inherited_flags).alias("fields_filled"),
    )


def _null_name_group_key(id_column: str) -> Column:
    """Return a secondary grouping key that puts each record with a null name in its own group."""
    return F.when(F.isnull("dedup_key"), F.col(id_column))


def _with_rank(keyed: DataFrame, rank: Column) -> DataFrame:
    return keyed.withColumns(
        {"dedup_rank": rank.cast("int"), "is_duplicate_candidate": rank > 1}
    )
