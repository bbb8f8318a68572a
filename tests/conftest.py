"""Shared fixtures: a single SparkSession for the test suite, and reusable study datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.flock import write_study_tables
from tests.rows import LARGE_SCALE_CONF, session_settings
from trackframe.plans.outputs import OUTPUTS
from trackframe.plans.study import Study
from trackframe.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many small plans once each, so the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study(spark, data_dir, tmp_path_factory) -> Study:
    """Return the medium (sf0.01) study with all outputs prebuilt, for reuse by jobs that run in its directory."""
    medium_study = Study(spark, data_dir / "sf0.01", tmp_path_factory.mktemp("study"))
    medium_study.build(list(OUTPUTS))
    return medium_study


@pytest.fixture(scope="session")
def flock_dir(tmp_path_factory) -> str:
    """Write a small synthetic study with many edge cases and return its directory."""
    return write_study_tables(tmp_path_factory.mktemp("flock"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
