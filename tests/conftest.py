import os

import pytest
from pyspark.sql import SparkSession

from airskill.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables, write_tables
from tests.building import indicators, station, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with a 30-minute DST shift, to expose any reliance on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The root directory of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        spark, str(tmp_path_factory.mktemp("awkward")), build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    """A warehouse seeded with stations 1 and 2 and the five pollutants."""
    seeded_warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    seeded_warehouse.dim_station.replace(
        table(spark, "dim_station", [station(1), station(2)]).coalesce(1)
    )
    seeded_warehouse.dim_indicator.replace(
        table(spark, "dim_indicator", indicators()).coalesce(1)
    )
    return seeded_warehouse
