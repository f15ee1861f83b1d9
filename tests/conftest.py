"""Shared fixtures: the Spark session and the test data directories."""

import os

import pytest

from orderlens.session import CHECKPOINT_DIR_SETTING, build_session, create_local_df
from orderlens.sources.schemas import TABLE_SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import read_rows, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_dir(data_root):
    """The shop dataset with thousands of rows, enough for assertions about model quality."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    """The shop dataset with hundreds of rows."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """The tiny dataset with more missing values, edge-case strings, and one row duplicated to a third of its table."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(tiny_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module", params=["shop_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the regular and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    """A dataset in which every table except ``column_rules`` is empty."""
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        write_rows(
            output_dir,
            name,
            read_rows(tiny_dir, name) if name == "column_rules" else [],
        )
    return output_dir
