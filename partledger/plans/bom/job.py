"""The BOM costing job."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.defaults import AS_OF, MAX_DEPTH, RUN_TS
from partledger.operators.bom import costing, impact
from partledger.operators.frames import count_rows
from partledger.operators.sorting import sort_compactly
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
from partledger.sources.writers import write_csv

INPUT_TABLES = ("material_master", "bom_header", "bom_item")


def bom_costing_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Explode and cost every current BOM, publish the result with its reports, and return the costed paths."""
    tables = Extracts(spark, data_dir).require(INPUT_TABLES)
    return publish(
        tables, resolve_output_dir(spark, output_dir), as_of, run_ts, max_depth
    ).result


def publish(
    tables: Extracts,
    output_dir: str,
    as_of: date,
    run_ts: datetime,
    max_depth: int = MAX_DEPTH,
) -> JobOutput:
    """Write the sorted BOM explosion and its reports. The explosion is materialized once and reused."""
    materials = tables["material_master"]
    explosion = materialize(
        costing.build_costed_explosion(
            inputs.current_edges(tables, as_of), materials, max_depth
        )
    )
    sorted_explosion = sort_compactly(
        explosion,
        ["root_material", "bom_level", "parent_material", "component_material"],
    )
    published, _, load_report = run_concurrently(
        tables.spark,
        lambda: write_csv(sorted_explosion, f"{output_dir}/{layout.BOM_EXPLOSION}"),
        lambda: _publish_reports(explosion, materials, output_dir),
        lambda: write_load_report(
            "bom", tables, INPUT_TABLES, output_dir, as_of, run_ts
        ),
    )
    return JobOutput(explosion, {"bom_explosion": published}, load_report)


def _publish_reports(
    explosion: DataFrame, materials: DataFrame, output_dir: str
) -> None:
    """Write the reports. Affected products are written as rows, since a common part's list would not fit in a cell."""
    spark = explosion.sparkSession
    rollup, affected = run_concurrently(
        spark,
        lambda: materialize(costing.roll_up_materialized_costs(explosion)),
        lambda: materialize(impact.find_affected_products_from_paths(explosion)),
    )
    problem_components = impact.count_affected_products(affected)
    impact_sort_order = [F.desc("affected_finished_goods"), "component_material"]
    writers = build_report_writers(
        output_dir,
        bom_cost_rollup=rollup.orderBy(F.desc("total_bom_cost_usd"), "root_material"),
        bom_top_cost_products=costing.get_top_cost_products(rollup),
        bom_problem_components=impact.with_description(
            problem_components, materials
        ).orderBy(*impact_sort_order),
        bom_affected_products=affected,
        bom_top_impact_components=impact.get_top_impact_components(problem_components),
        bom_explosion_counts=count_rows(
            exploded_rows=explosion,
            root_count=rollup,
            problem_components=problem_components,
        ),
    )
    run_concurrently(spark, *writers)
