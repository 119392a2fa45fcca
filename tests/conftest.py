"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.ml.regression import RandomForestRegressor

from filmframe.runtime import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_inputs


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Directory of sample tables with a few thousand rows."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of sample tables with tens of thousands of rows."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def tiny_dir():
    """Directory of sample tables with a few hundred rows."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables covering edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with an empty version of every input table."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def pass_megabytes(monkeypatch):
    """Record ``maxMemoryInMB``, the per-pass budget for split statistics, for each random forest regressor fit."""
    memory_limits_mb = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(regressor, df):
        memory_limits_mb.append(regressor.getMaxMemoryInMB())
        return original_fit(regressor, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    return memory_limits_mb
