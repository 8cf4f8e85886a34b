"""Fixtures shared by all tests. TEST_DATA_DIR points to the directory containing the sample tables."""

import os

import pytest

from marquee.session import build_session
from marquee.sources.outputs import Outputs
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import write_tables


def pytest_sessionstart():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so use one that is far from UTC and has daylight saving.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return raw table directories: a realistic sample, a small one with edge cases and hot keys, and an empty one."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows as raw tables in a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
