"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests import odd_data
from tickloom.operators.timeline import MIN_ROWS_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A fractional-hour UTC offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tickloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data sets")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return str(odd_data.write_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def tiny_slices(spark):
    """Lower the row threshold so timelines split small keys the way they split skewed symbols in production."""
    spark.conf.set(MIN_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_ROWS_SETTING)


@pytest.fixture(autouse=True)
def no_streams_left_running(spark):
    yield
    for query in spark.streams.active:
        query.stop()
