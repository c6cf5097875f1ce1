import os
from pathlib import Path

import pytest

from tests.support.books import write_skewed_dataset, write_tables
from tillwatch.session import build_session
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_book(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_book(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def crowded_book(tmp_path_factory):
    return write_skewed_dataset(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
