import os

import pytest

from roomlake.jobs.warehouse import Warehouse
from roomlake.session import build_session
from tests.awkward_market import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a daylight saving zone far from both UTC and Seoul to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables (about 1,300 current listings)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small generated tables with ties, nulls, duplicates and bad values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture
def data_of(tmp_path_factory):
    """Return a factory that writes row lists to a data directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def warehouse_of(spark, data_of, tmp_path):
    """Return a Warehouse factory backed by ``data_of``, with one shared output path per test."""
    return lambda **tables: Warehouse(
        spark, data_of(**tables), str(tmp_path / "warehouse")
    )
