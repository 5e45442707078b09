"""Aggregate the output of ``find_violations`` into scorecards and worklists for managers, plants and planners."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.numbers import TOTAL_TYPE
from partledger.functions.text import blank_to_null, join_sorted
from partledger.operators.frames import create_literal_df
from partledger.operators.quality.rules import Rule
from partledger.vocabulary import SEVERITIES

_SEVERITY_COLUMNS = [severity.lower() for severity in SEVERITIES]


def count_violations_by_rule(violations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the violation count for each rule, including rules with no violations."""
    rule_metadata = [
        {
            "rule_id": rule.rule_id,
            "rule_name": rule.name,
            "severity": rule.severity,
            "domain": rule.domain,
            "business_impact": rule.business_impact,
        }
        for rule in rules
    ]
    counts = violations.groupBy(F.col("registered_id").alias("rule_id")).agg(
        F.count("*").alias("violations")
    )
    # Safe to broadcast: the counts have at most one row per rule.
    rule_counts = create_literal_df(violations.sparkSession, rule_metadata).join(
        F.broadcast(counts), "rule_id", "left"
    )
    return rule_counts.fillna({"violations": 0})


def build_domain_scorecard(rule_counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_violations_by_rule`` by domain and severity. Domains with no violations show zeros."""
    return rule_counts.groupBy("domain").agg(*_count_by_severity(F.col("violations")))


def build_scorecard_with_total(rule_counts: DataFrame) -> DataFrame:
    """Return the same rows as ``build_domain_scorecard`` plus a ``TOTAL`` row across all domains."""
    scorecard = rule_counts.rollup("domain").agg(
        *_count_by_severity(F.col("violations"))
    )
    return scorecard.fillna({"domain": "TOTAL"})


def build_plant_scorecard(violations: DataFrame, plant_views: DataFrame) -> DataFrame:
    """Count violations by plant and domain. A material's violation counts in every plant where it has a plant view."""
    material_id = F.when(F.col("domain") == "Material", F.col("entity_id"))
    counts = violations.groupBy(
        material_id.alias("material_id"), "plant", "domain", "severity"
    ).count()
    material_plants = plant_views.select(
        "material_id", F.col("plant").alias("material_plant")
    ).distinct()
    return (
        counts.join(material_plants, "material_id", "left")
        .groupBy(F.coalesce("material_plant", "plant").alias("plant"), "domain")
        .agg(*_count_by_severity(F.col("count")))
    )


def build_steward_worklist(
    violations: DataFrame, materials: DataFrame, stock: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` materials per planner, ranked by violation count at each severity, then ``stock_value``."""
    material_violations = violations.groupBy(
        F.col("entity_id").alias("material_id")
    ).agg(
        *_count_by_severity(F.lit(1)),
        join_sorted(F.collect_set("rule_id")).alias("rule_ids")
    )
    planner = F.coalesce(F.trim(blank_to_null("mrp_controller")), F.lit("UNASSIGNED"))
    priority_window = Window.partitionBy("planner").orderBy(
        *[F.desc(name) for name in (*_SEVERITY_COLUMNS, "stock_value")], "material_id"
    )
    return (
        material_violations.join(
            materials.select("material_id", planner.alias("planner")), "material_id"
        )
        .join(stock, "material_id", "left")
        .withColumn("stock_value", F.zeroifnull("stock_value").cast(TOTAL_TYPE))
        .withColumn("position", F.row_number().over(priority_window))
        .filter(F.col("position") <= top_n)
        .select(
            "planner",
            "position",
            "material_id",
            *_SEVERITY_COLUMNS,
            "rule_ids",
            "stock_value"
        )
    )


def _count_by_severity(weight: Column) -> list[Column]:
    counts = [
        F.sum(F.when(F.col("severity") == name, weight).otherwise(0)).alias(
            name.lower()
        )
        for name in SEVERITIES
    ]
    return [*counts, F.sum(weight).alias("total")]
