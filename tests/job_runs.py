"""Run jobs concurrently ahead of their tests, since a single small job can't use all the cores."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from cartloom.plans import Job, stores_tables
from cartloom.sources.warehouse import Warehouse


def assert_result_schema(job: Job, result_df: DataFrame) -> None:
    """Those who read a job's result rely on the names and types in ``result_columns.txt``."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    if ddl := dict(line.split(": ") for line in lines).get(job.__name__):
        assert result_df.schema.simpleString() == StructType.fromDDL(ddl).simpleString()


@dataclass(frozen=True)
class JobRun:
    result: DataFrame
    rows: list[Row]
    warehouse: Warehouse


class JobRuns:
    """Concurrent job runs on one data directory, each with an isolated warehouse."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: Path, jobs: Iterable[Job]
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._root = root
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._ahead = {job: self._pool.submit(self._run, job) for job in jobs}

    def __getitem__(self, job: Job) -> JobRun:
        future = self._ahead[job]
        return self._run(job) if future.cancel() else future.result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, job: Job) -> JobRun:
        warehouse = Warehouse(self.spark, self._root / job.__name__)
        options = {"target": warehouse.root} if stores_tables(job) else {}
        result_df = job(self.spark, self.data_dir, **options)
        assert_result_schema(job, result_df)
        return JobRun(result_df, result_df.collect(), warehouse)
