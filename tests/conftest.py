import os

import pytest

from matchframe.session import build_session
from tests import awkward
from tests.helpers import LARGE_SCALE_CONF, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use only the C1 JIT compiler, which is faster for many short queries.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    # A time zone with daylight saving exposes any job that depends on the session time zone.
    session = build_session(
        "matchframe-tests",
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.sql.ui.retainedExecutions": "80",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a dataset with a few leagues (about 30,000 box scores)."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset with many leagues (about 300,000 box scores)."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to a dataset with one small league (about 3,000 box scores)."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
