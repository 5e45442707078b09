"""Reconcile designs from the engineering (PLM) system with ERP materials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.codes import map_codes, parse_flag
from partledger.functions.text import (
    ascii_upper,
    blank_to_null,
    is_blank,
    null_to_empty,
)
from partledger.operators.groups import get_first_per_group
from partledger.vocabulary import ERP_SYSTEM, MATURITY_STATUSES

# Fields maintained in both ERP and PLM.
SHARED_FIELDS = ("description", "uom", "status")


def get_latest_designs(designs: DataFrame) -> DataFrame:
    """Return the latest revision of each article, conformed to ERP column names and codes.

    Article numbers are trimmed and upper-cased.
    """
    conformed = designs.filter(~is_blank("article_no")).select(
        F.upper(F.trim("article_no")).alias("mat_id"),
        F.col("title").alias("description"),
        F.upper(F.trim("spec.unit")).alias("uom"),
        map_codes("maturity", MATURITY_STATUSES, default=None).alias("status"),
        F.col("spec.hazardous").alias("is_hazmat"),
        "alternates",
        "revision",
        "modified_at",
        "record_id",
    )
    latest_first = [F.desc("revision"), F.desc("modified_at"), F.desc("record_id")]
    return get_first_per_group(conformed, ["mat_id"], latest_first).drop(
        "modified_at", "record_id"
    )


def find_designs_without_id(designs: DataFrame) -> DataFrame:
    """Return designs with a blank article number, which ``get_latest_designs`` filters out."""
    return designs.filter(is_blank("article_no"))


def conform_sources(materials: DataFrame, designs: DataFrame) -> DataFrame:
    """Merge ERP and PLM materials. ERP values take precedence; missing values fall back to the latest design."""
    source_system = (
        F.when(F.isnull("plm"), ERP_SYSTEM)
        .when(F.isnull("erp"), "PLM")
        .otherwise("BOTH")
    )
    return _join_erp_and_plm(materials, designs, "full").select(
        "mat_id",
        *[
            F.coalesce(
                blank_to_null(f"erp.{name}"), blank_to_null(f"plm.{name}")
            ).alias(name)
            for name in SHARED_FIELDS
        ],
        F.coalesce(F.col("erp.is_hazmat") | F.col("plm.is_hazmat"), F.lit(False)).alias(
            "is_hazmat"
        ),
        F.col("plm.revision").alias("plm_revision"),
        source_system.alias("src_system"),
    )


def find_design_mismatches(materials: DataFrame, designs: DataFrame) -> DataFrame:
    """Return one row per shared field that differs between a material and its latest design.

    The comparison ignores leading and trailing spaces and ASCII case. A design with no matching ERP material
    produces a single row for the field ``mat_id``.
    """

    def build_comparison(field: str, erp_value: Column, plm_value: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            erp_value.alias("erp_value"),
            plm_value.alias("plm_value"),
        )

    def normalize(name: str) -> Column:
        return ascii_upper(F.trim(null_to_empty(name)))

    comparisons = F.array(
        *[
            build_comparison(c, F.col(f"erp.{c}"), F.col(f"plm.{c}"))
            for c in SHARED_FIELDS
        ]
    )
    missing_in_erp = F.array(
        build_comparison("mat_id", F.lit(None).cast("string"), F.col("mat_id"))
    )
    return (
        _join_erp_and_plm(materials, designs, "right")
        .select(
            "mat_id",
            F.inline(F.when(F.isnull("erp"), missing_in_erp).otherwise(comparisons)),
        )
        .filter(normalize("erp_value") != normalize("plm_value"))
    )


def _join_erp_and_plm(materials: DataFrame, designs: DataFrame, how: str) -> DataFrame:
    status = F.col("lifecycle_status").alias("status")
    is_hazmat = parse_flag("hazmat_flag").alias("is_hazmat")
    erp = materials.select(
        F.col("material_id").alias("mat_id"),
        F.struct("description", "uom", status, is_hazmat).alias("erp"),
    )
    plm = get_latest_designs(designs).select(
        "mat_id", F.struct(*SHARED_FIELDS, "is_hazmat", "revision").alias("plm")
    )
    return erp.join(plm, "mat_id", how)
