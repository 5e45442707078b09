"""Helpers for inspecting Spark query plans."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After the DataFrame is collected, this shows the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context, including intermediate tables."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_write(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_write))
        yield plans


def count_scanned_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the total number of rows output by its file scans."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
