import os

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.tables import FileStreamFeed, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in an unusual time zone to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic tables large enough to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small edge-case tables with ties, boundary values, hot keys and malformed input."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def restart(tmp_path):
    return str(tmp_path / "restart")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for empty stream source directories that tests fill one file at a time."""
    return lambda table_name: FileStreamFeed(spark, tmp_path / table_name, table_name)
