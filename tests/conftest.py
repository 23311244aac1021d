import os
from pathlib import Path

import pytest
from homeband.session import build_session
from tests import samples

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_folder):
    """Return the path to a dataset with 4,800 listings."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables(data_folder):
    """Return the path to a dataset with 480 listings."""
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write a dataset of edge cases and return its path."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session setting for the duration of one test."""
    original_values = {}

    def override_setting(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in original_values.items():
        spark.conf.set(name, value)
