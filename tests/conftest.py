import os

import pytest

from milepost import settings
from milepost.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The test data spans a DST transition in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with thresholds low enough that a few rows trigger skew handling."""
    session = spark.newSession()
    session.conf.set(settings.CHUNK_ROWS.key, 3)
    session.conf.set(settings.TILE_ROWS.key, 6)
    session.conf.set(settings.FINES_PER_PAGE.key, 5)
    session.conf.set(settings.EDGES_PER_BLOCK.key, 12)
    session.conf.set(settings.BROADCAST_ROWS.key, 2)
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes lists of rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
