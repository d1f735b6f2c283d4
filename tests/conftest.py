"""Shared fixtures for the local SparkSession and the test tables."""

from __future__ import annotations

import os

import pytest

from offspan.runtime import build_session
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.brute_force import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Allow one retry per task to mimic a cluster.
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # The tests run the same plans repeatedly, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("offspan-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Tables(str(data_dir))


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "awkward sf0.01").split()
)
def tables(request) -> Tables:
    """Provide each dataset in ``TEST_TABLES``: the edge-case tables or a subdirectory of ``TEST_DATA_DIR``."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")
