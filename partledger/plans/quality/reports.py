"""Reports on rule violations and source table integrity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import AS_OF
from partledger.operators.inventory import aggregate_stock_by_material
from partledger.operators.quality import integrity, profiling, scorecards, trend
from partledger.operators.quality.purchasing_rules import PURCHASING_RULES
from partledger.operators.quality.rules import (
    Rule,
    build_exception_table,
    find_violations,
)
from partledger.operators.quality.standard_rules import (
    MATERIAL_ROW_RULES,
    STANDARD_RULES,
    get_standard_rules,
)
from partledger.plans.quality.steward_rules import STEWARD_RULES
from partledger.sources.readers import Extracts
from partledger.sources.schemas import ERP_EXTRACTS


def dq_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """List every rule violation with its business impact, one row per source row and rule."""
    return build_exception_table(
        find_violations(Extracts(spark, data_dir), rules, as_of)
    )


def dq_material_basic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag materials with a missing description or an invalid unit of measure."""
    return dq_exceptions(
        spark, data_dir, rules=get_standard_rules("MAT-001", "MAT-002")
    )


def dq_material_planning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag materials that cannot be scheduled because the MRP controller or lead time is missing."""
    return dq_exceptions(
        spark, data_dir, rules=get_standard_rules("MAT-003", "MAT-004", "MAT-006")
    )


def dq_material_plant_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag active materials with no plant view."""
    return dq_exceptions(spark, data_dir, rules=get_standard_rules("MAT-005"))


def dq_bom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag BOM items whose component is unavailable or missing from the material master."""
    return dq_exceptions(
        spark, data_dir, rules=get_standard_rules("BOM-001", "BOM-002")
    )


def dq_supplier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag active suppliers that lack payment terms or a tax ID, or are a high-risk single source."""
    return dq_exceptions(
        spark, data_dir, rules=get_standard_rules("SUP-001", "SUP-002", "SUP-003")
    )


def dq_inventory_rules(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Flag high-value stock with no movement for over a year, and stock with no material master record."""
    return dq_exceptions(
        spark, data_dir, as_of=as_of, rules=get_standard_rules("INV-001", "INV-002")
    )


def dq_purchasing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag open order lines for unavailable materials, and lines with an invalid quantity, price or date."""
    return dq_exceptions(spark, data_dir, rules=PURCHASING_RULES)


def dq_user_sql_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    rules: Sequence[Rule] = STEWARD_RULES
) -> DataFrame:
    """Run SQL rules defined by data stewards and return their violations in the standard exception format."""
    return dq_exceptions(spark, data_dir, as_of=as_of, rules=rules)


def dq_rule_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Count violations per rule, including rules with no violations."""
    return scorecards.count_violations_by_rule(
        find_violations(Extracts(spark, data_dir), rules, as_of), rules
    )


def dq_scorecard_by_domain(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Count violations per domain and severity without publishing anything."""
    return scorecards.build_domain_scorecard(
        dq_rule_counts(spark, data_dir, as_of=as_of, rules=rules)
    )


def dq_scorecard_by_plant(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Count violations per plant, domain and severity for site-level reporting."""
    tables = Extracts(spark, data_dir)
    return scorecards.build_plant_scorecard(
        find_violations(tables, rules, as_of), tables["plant_material_view"]
    )


def dq_steward_worklist(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, count: int = 20
) -> DataFrame:
    """List each planner's top materials for data cleansing, ranked by violation severity and stock value."""
    tables = Extracts(spark, data_dir)
    material_rules = [rule for rule in STANDARD_RULES if rule.domain != "Supplier"]
    violations = find_violations(tables, material_rules, as_of)
    stock = aggregate_stock_by_material(tables["inventory_balance"])
    return scorecards.build_steward_worklist(
        violations, tables["material_master"], stock, count
    )


def dq_violation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the material violations opened and resolved each month, to track data cleansing progress."""
    return trend.compute_violation_trend(
        Extracts(spark, data_dir)["material_change"], MATERIAL_ROW_RULES
    )


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned values of every foreign key between the ERP extracts."""
    return integrity.count_orphans(Extracts(spark, data_dir))


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys and distinguish exact duplicates from conflicting records."""
    return integrity.find_duplicate_keys(Extracts(spark, data_dir))


def dq_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per plant that stock quantities reconcile and that book value equals quantity times unit value."""
    return integrity.reconcile_stock(Extracts(spark, data_dir)["inventory_balance"])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value and approximate distinct counts for every column of the ERP extracts."""
    tables = Extracts(spark, data_dir)
    return profiling.profile_columns({name: tables[name] for name in ERP_EXTRACTS})
