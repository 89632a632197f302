from contextlib import closing

import pytest
from pyspark.sql import SparkSession

from cartloom.runtime.session import STARTUP_SETTINGS
from cartloom.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.job_runs import JobRuns
from tests.support import settings, get_shared_data_path, write_exports

# Force large-data execution plans on small inputs: shuffle joins and work split across many tasks.
# The time zone has historical daylight saving transitions that skip midnight.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}
# On data this small, the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return get_shared_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_shared_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(spark, request):
    """Yield the directory of each input dataset: realistic, edge-case and empty."""
    with settings(spark, CLUSTER_LIKE_SETTINGS if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def runs(spark, data_dir, request, tmp_path_factory):
    """Run the test module's ``JOBS`` and yield their results, keyed by job."""
    warehouse_root = tmp_path_factory.mktemp("runs")
    with closing(
        JobRuns(spark, data_dir, warehouse_root, request.module.JOBS)
    ) as job_runs:
        yield job_runs
