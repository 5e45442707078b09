"""Tests that the BOM job's shuffle size optimizations return the same rows as the unoptimized versions."""

from decimal import Decimal
from itertools import product

import pytest

from partledger.defaults import AS_OF, RUN_TS
from partledger.operators.bom import costing
from partledger.operators.sorting import sort_compactly
from partledger.plans.bom import job as bom_job
from partledger.sources.readers import Extracts
from tests.support.comparison import assert_same_rows
from tests.support.tables import create_dataframe

EXPLOSION_SORT_COLUMNS = [
    "root_material",
    "bom_level",
    "parent_material",
    "component_material",
]


def get_shuffle_write_bytes(df):
    """Return the total shuffle bytes written by a DataFrame that has already been collected."""

    def sum_bytes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_bytes(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def explosions(spark, sample_dir, tmp_path_factory):
    """Return the job's materialized BOM explosion and the sorted DataFrame it passes to the CSV writer."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bom_job, "write_csv", lambda df, _: df)
        job_output = bom_job.publish(
            Extracts(spark, sample_dir),
            str(tmp_path_factory.mktemp("output")),
            AS_OF,
            RUN_TS,
        )
    return job_output.result, job_output.tables["bom_explosion"]


def test_explosion_sort_shuffles_fewer_bytes_than_order_by(explosions):
    materialized_df, sorted_df = explosions
    baseline_df = materialized_df.orderBy(*EXPLOSION_SORT_COLUMNS)
    actual = sorted_df.collect()
    expected = baseline_df.collect()
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert_same_rows(actual, expected)
    assert (
        0
        < get_shuffle_write_bytes(sorted_df)
        < 0.8 * get_shuffle_write_bytes(baseline_df)
    )


def test_materialized_cost_rollup_shuffles_fewer_bytes_than_baseline(explosions):
    optimized_df = costing.roll_up_materialized_costs(explosions[0])
    baseline_df = costing.roll_up_costs(explosions[0])
    assert optimized_df.dtypes == baseline_df.dtypes
    assert_same_rows(optimized_df.collect(), baseline_df.collect())
    assert (
        0
        < get_shuffle_write_bytes(optimized_df)
        < 0.8 * get_shuffle_write_bytes(baseline_df)
    )


def test_compact_sort_preserves_nulls_control_characters_and_numeric_order(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic strings containing the delimiter and escape characters used by the sort.
    texts = [
        None,
        "",
        " ",
        "a",
        "a\x1f",
        "\x1f",
        "\x1e",
        "\x1es",
        "\x1ee",
        "\x1e\x1f",
        'é,"\n',
        "工\x00",
    ]
    amounts = [None, Decimal("-0.0001"), Decimal("0"), Decimal("9" * 34 + ".9999")]
    schema = {
        "name": "string",
        "level": "int",
        "amount": "decimal(38,4)",
        "note": "string",
    }
    df = create_dataframe(
        spark, schema, list(product(texts, [None, -1, 2, 10], amounts, texts))
    )
    sorted_df = sort_compactly(df, list(schema))
    assert sorted_df.dtypes == df.dtypes
    assert sorted_df.collect() == df.orderBy(*schema).collect()
