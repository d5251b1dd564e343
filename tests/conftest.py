"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import make_edge_case_rows, write_tables
from wordheft import settings
from wordheft.session import session_builder

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("wordheft tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a large UTC offset to expose dates that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(params=[1, 4, 10**6], ids=["byte_splits", "small_splits", "one_split"])
def any_split(spark, request):
    """Run the test with several input split sizes for text files."""
    with settings.preferring(spark, {settings.SPLIT_BYTES: str(request.param)}):
        yield


@pytest.fixture
def cramped(spark):
    """Lower the broadcast and rows-per-task limits so small tables use the large-table plans."""
    limits = {settings.BROADCAST_BYTES: "1500", settings.ROWS_PER_TASK: "12"}
    with settings.preferring(spark, limits):
        yield
