"""Row-level and SQL data quality rules, and the runner that evaluates them into a single exception table."""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.functions.codes import map_codes
from partledger.functions.text import fill_template
from partledger.operators.frames import union_all
from partledger.sources.readers import register_views
from partledger.vocabulary import SEVERITIES

Tables = Mapping[str, DataFrame]

# Builds a rule's input DataFrame from the tables and the run date. The result must have an ``entity_id`` column;
# ``plant`` is optional.
Subject = Callable[[Tables, date], DataFrame]

EXCEPTION_COLUMNS = (
    "rule_id",
    "rule_name",
    "severity",
    "domain",
    "entity_id",
    "detail",
    "business_impact",
)
SQL_RULE_COLUMNS = ("entity_id", "rule_id", "rule_name", "severity", "detail")


class InvalidRuleError(ValueError):
    """Raised when a rule definition or rule set is invalid."""


@dataclass(frozen=True, kw_only=True)
class Rule:
    """Base class holding the metadata common to all rules."""

    rule_id: str
    name: str
    severity: str
    domain: str
    business_impact: str

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise InvalidRuleError(
                f"{self.rule_id}: severity must be one of {', '.join(SEVERITIES)}"
            )


@dataclass(frozen=True, kw_only=True)
class RowRule(Rule):
    """A predicate evaluated on each row of ``subject``. Rules with the same subject run in a single pass.

    ``detail`` is a template whose ``{placeholders}`` refer to columns of the subject. ``exception_name`` overrides
    ``name`` in the exception table.
    """

    subject: Subject
    violated: Callable[[], Column]
    detail: str
    exception_name: str | None = None


@dataclass(frozen=True, kw_only=True)
class SqlRule(Rule):
    """A rule defined by a single SELECT that returns ``SQL_RULE_COLUMNS``.

    The query references tables by name and may use the ``:as_of`` parameter.
    """

    sql: str


def find_violations(tables: Tables, rules: Sequence[Rule], as_of: date) -> DataFrame:
    """Evaluate the rules and return one row per source row and violated rule.

    The result has ``EXCEPTION_COLUMNS`` plus ``plant`` (null if the rule provides none) and ``registered_id``, the id
    under which the rule is listed and counted.
    """
    _validate_unique_ids(rules)
    rules_by_subject: dict[Subject, list[RowRule]] = defaultdict(list)
    for rule in rules:
        if isinstance(rule, RowRule):
            rules_by_subject[rule.subject].append(rule)
    results = [
        _find_subject_violations(subject(tables, as_of), group)
        for subject, group in rules_by_subject.items()
    ]

    sql_rules = [rule for rule in rules if isinstance(rule, SqlRule)]
    if sql_rules:
        register_views(tables)
        spark = next(iter(tables.values())).sparkSession
        results += [_find_sql_violations(spark, rule, as_of) for rule in sql_rules]
    return union_all(results)


def build_exception_table(violations: DataFrame) -> DataFrame:
    """Select the columns of the published exception table."""
    return violations.select(*EXCEPTION_COLUMNS)


def check_rows(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return each row once per violated rule, adding ``rule_id``, ``severity`` and ``detail``. Supports streaming."""
    # Spark cannot push a predicate down through the explode, so filter out valid rows first, at the scan.
    invalid_df = df.filter(reduce(or_, [rule.violated() for rule in rules]))
    rule_ids = F.array(*[F.when(rule.violated(), rule.rule_id) for rule in rules])
    details = [
        F.when(F.col("rule_id") == rule.rule_id, fill_template(rule.detail))
        for rule in rules
    ]
    severity = map_codes("rule_id", {rule.rule_id: rule.severity for rule in rules})
    violations = invalid_df.withColumn("rule_id", F.explode(rule_ids)).filter(
        F.isnotnull("rule_id")
    )
    return violations.withColumns(
        {"severity": severity, "detail": F.coalesce(*details)}
    )


def _validate_unique_ids(rules: Sequence[Rule]) -> None:
    if not rules:
        raise InvalidRuleError("There are no rules to run.")
    duplicate_ids = [
        rule_id
        for rule_id, count in Counter(rule.rule_id for rule in rules).items()
        if count > 1
    ]
    if duplicate_ids:
        raise InvalidRuleError(
            f"Rule ids are registered twice: {', '.join(duplicate_ids)}"
        )


def _find_subject_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    def lookup_by_rule_id(get_value: Callable[[RowRule], str]) -> Column:
        return map_codes("rule_id", {rule.rule_id: get_value(rule) for rule in rules})

    plant = F.col("plant") if "plant" in df.columns else F.lit(None).cast("string")
    return check_rows(df, rules).select(
        "rule_id",
        lookup_by_rule_id(lambda rule: rule.exception_name or rule.name).alias(
            "rule_name"
        ),
        "severity",
        lookup_by_rule_id(lambda rule: rule.domain).alias("domain"),
        F.col("entity_id").cast("string"),
        "detail",
        lookup_by_rule_id(lambda rule: rule.business_impact).alias("business_impact"),
        plant.alias("plant"),
        F.col("rule_id").alias("registered_id"),
    )


def _find_sql_violations(spark: SparkSession, rule: SqlRule, as_of: date) -> DataFrame:
    # Wrap the SQL in a subquery so that DDL and DML statements fail to parse.
    query = f"SELECT * FROM (\n{rule.sql.strip().rstrip(';')}\n)"
    df = spark.sql(query, args={"as_of": as_of})
    missing_columns = [
        name for name in SQL_RULE_COLUMNS if name not in map(str.lower, df.columns)
    ]
    if missing_columns:
        raise InvalidRuleError(
            f"{rule.rule_id} does not select {', '.join(missing_columns)}"
        )
    return df.select(
        *[F.col(name).cast("string").alias(name) for name in SQL_RULE_COLUMNS],
        F.lit(rule.domain).alias("domain"),
        F.lit(rule.business_impact).alias("business_impact"),
        (F.col("plant") if "plant" in df.columns else F.lit(None))
        .cast("string")
        .alias("plant"),
        F.lit(rule.rule_id).alias("registered_id"),
    )
