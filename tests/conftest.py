import os
from pathlib import Path

import pandas as pd
import pytest
from gatelag.session import build_session
from tests.building import (
    make_data_folder,
    make_flights_with_signal,
    make_edge_case_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return make_data_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return make_data_folder(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in make_edge_case_tables()}
    )


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def signal_data(tmp_path_factory) -> str:
    """Write the edge-case tables, replacing the flights with ones whose delays a model can learn."""
    return make_data_folder(
        tmp_path_factory.mktemp("signal"),
        **(make_edge_case_tables() | {"flights": make_flights_with_signal(3000)})
    )
