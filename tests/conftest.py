import pytest
from pyspark.sql import SparkSession

from starload.session import settings, configure_session
from starload.sources.literal import literal_rows
from starload.sources.tables import Warehouse
from tests.awkward import TABLES
from tests.seed import SHOP
from tests.support import get_sample_folder, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a DST time zone, to expose time-zone-dependent results. Failed tasks are retried once."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A folder of edge-case extracts."""
    return write_extracts(tmp_path_factory.mktemp("awkward"), TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A folder of empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def seed(tmp_path_factory):
    """A folder of extracts with a small, valid shop dataset."""
    return write_extracts(tmp_path_factory.mktemp("seed"), SHOP)


@pytest.fixture(params=["sample", "awkward"])
def extracts(request, awkward):
    """A folder of extracts, parametrized over the sample and edge-case datasets."""
    return get_sample_folder("sf0.01") if request.param == "sample" else awkward


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: literal_rows(spark, rows, schema)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
