"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartloom.runtime.filesystem import FileSystem
from cartloom.runtime.session import is_local

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cartloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, scoped to the current step or the application."""
    parent = _step_folder.get() or _scratch_folder(spark, get_shared_folder(spark))
    return f"{parent}/{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage like a checkpoint. It also enables column pruning downstream and gives
    Spark accurate size statistics for planning broadcast joins.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession), partition_by)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete its intermediate scratch tables.

    Steps can be nested. Tables created in other threads are retained until the application ends.
    """
    path = new_scratch_path(spark)
    with _scoped_temp_folder(spark) as folder:
        token = _step_folder.set(folder)
        try:
            return _write_and_reload(step(), path)
        finally:
            _step_folder.reset(token)


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield ``rows`` as a scratch table read through ``spark``, and delete the table on exit.

    Streaming queries run indefinitely, so they can't rely on cleanup at application shutdown.
    """
    with _scoped_temp_folder(spark) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scoped_temp_folder(spark: SparkSession) -> AbstractContextManager[str]:
    parent = _scratch_folder(spark, get_shared_folder(spark))
    return FileSystem(spark, parent).short_lived_folder(parent)


@cache
def _scratch_folder(spark: SparkSession, parent: str) -> str:
    return FileSystem(spark, parent).make_temporary_folder(parent, "cartloom-scratch")
