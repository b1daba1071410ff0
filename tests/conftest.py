import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.builders import write_dataset
from tests.conditions import large_data_paths
from threadmill.sources.stores import Stores

# Use a time zone with daylight saving time to catch code that assumes UTC.
NON_UTC_TIMEZONE = "America/St_Johns"

# The tests run many small jobs, so compilation time dominates execution time.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Duser.timezone={NON_UTC_TIMEZONE}",
    "spark.sql.session.timeZone": NON_UTC_TIMEZONE,
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("threadmill-tests")
        .config(map=SPARK_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def stores(spark, tmp_path) -> Stores:
    """Return empty stores with the posts table already created."""
    stores = Stores.in_folder(spark, str(tmp_path))
    stores.table.create()
    return stores
