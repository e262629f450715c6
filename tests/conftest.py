import os

import pytest

from tests.awkward import write_edge_case_dataset
from tripmart.session import session_builder
from tripmart.warehouse.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return write_edge_case_dataset(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
