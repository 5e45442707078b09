"""The quality scorecard job."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from partledger.defaults import AS_OF, RUN_TS
from partledger.operators.quality import scorecards
from partledger.operators.quality.rules import (
    Rule,
    build_exception_table,
    find_violations,
)
from partledger.operators.quality.standard_rules import STANDARD_RULES
from partledger.operators.suppliers import delivery
from partledger.parallel import run_concurrently
from partledger.plans import inputs, layout
from partledger.plans.publishing import (
    JobOutput,
    resolve_output_dir,
    build_report_writers,
    write_load_report,
)
from partledger.scratch import materialize
from partledger.sources.readers import Extracts
from partledger.sources.schemas import ERP_EXTRACTS
from partledger.sources.writers import write_csv


def quality_scorecard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Run the standard and extra rules, publish the exceptions and reports, and return the scorecard."""
    tables = Extracts(spark, data_dir).require(ERP_EXTRACTS)
    return publish(
        tables,
        resolve_output_dir(spark, output_dir),
        as_of,
        run_ts,
        (*STANDARD_RULES, *extra_rules),
    ).result


def publish(
    tables: Extracts,
    output_dir: str,
    as_of: date,
    run_ts: datetime,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> JobOutput:
    """Write the exception table, violation counts per rule, scorecard and supplier delivery reports."""
    spark = tables.spark
    lazy_violations = find_violations(tables, rules, as_of)
    otd = delivery.compute_supplier_otd(
        *inputs.get_orders(tables), tables["supplier_master"]
    )
    violations, ranking = run_concurrently(
        spark,
        lambda: materialize(lazy_violations),
        lambda: delivery.rank_worst_first(otd),
    )

    counts = scorecards.count_violations_by_rule(violations, rules)
    scorecard = scorecards.build_scorecard_with_total(counts)
    exceptions, load_report, *_ = run_concurrently(
        spark,
        lambda: write_csv(
            build_exception_table(violations), f"{output_dir}/{layout.RULE_EXCEPTIONS}"
        ),
        lambda: write_load_report(
            "quality", tables, ERP_EXTRACTS, output_dir, as_of, run_ts
        ),
        *build_report_writers(
            output_dir,
            dq_rule_counts=counts,
            dq_scorecard=scorecard,
            supplier_otd_ranking=ranking.orderBy("otd_rank_worst_first", "supplier_id"),
            supplier_otd_worst_ten=delivery.get_worst_suppliers(ranking),
        ),
    )
    return JobOutput(scorecard, {"rule_exceptions": exceptions}, load_report)
