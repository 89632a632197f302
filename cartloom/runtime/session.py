"""Recommended Spark session settings. They affect performance only, not job results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Static settings, which must be set on the builder before the session starts.
STARTUP_SETTINGS = {
    # Capturing the call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates more distinct classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Parallelism settings whose defaults don't scale with cluster size.
_PARALLELISM_SETTINGS = (
    _SHUFFLE_PARTITIONS,
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def recommended_settings(spark: SparkSession) -> AbstractContextManager[None]:
    parallelism_settings = dict.fromkeys(_PARALLELISM_SETTINGS, get_parallelism(spark))
    return default_settings(spark, RECOMMENDED_SETTINGS | parallelism_settings)


@contextmanager
def default_settings(
    spark: SparkSession, wanted: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings in ``wanted`` that aren't already set."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use for work whose cost isn't reflected in its input size."""
    n_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return n_cores
    return max(int(spark.conf.get(_SHUFFLE_PARTITIONS)), n_cores)
