"""Shared fixtures: a local Spark session and directories of source tables."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from partledger.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Thousands of tiny queries run faster with the parallel GC, a small page size and minimal query plan history.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables with a few thousand materials."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that cover edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the tables passed as keyword arguments and returns their directory.

    All other tables are left empty.
    """
    return partial(write_tables, tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")
