"""Check each exact plan against its DuckDB reference query on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from partledger.catalog import PLANS
from tests.support.comparison import assert_matches_sql
from tests.support.plans import get_physical_plan
from tests.support.statements import STATEMENTS

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(spark, name, data_dir):
    result_df = PLANS[name](spark, data_dir)
    assert_scalable(result_df)
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])


@pytest.fixture(scope="module")
def guarded_writes(spark):
    """Check the physical plan of every write for unscalable operators, including writes of intermediate tables."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def check_and_get_writer(df):
        assert_scalable(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(check_and_get_writer))
        yield


@pytest.fixture(scope="module")
def outcomes(spark, request, guarded_writes):
    """Run the selected cases concurrently and yield their futures; a single case is too small to saturate Spark."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            check,
            spark.newSession(),
            case["name"],
            request.getfixturevalue(case["dataset"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_query(outcomes, name, dataset):
    outcomes[name, dataset].result()
