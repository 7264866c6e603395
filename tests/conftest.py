import os

import pytest

from rollcall import build_session
from tests.made_up import make_null_tables, make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone far from UTC, with a DST transition in the data's range, exposes time zone bugs.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def large_dir(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def blank_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("blank"), make_null_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")
