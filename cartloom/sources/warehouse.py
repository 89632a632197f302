"""Named Parquet tables with atomic commits.

Spark writes each change to a new directory under ``<root>/<table>/data``. A numbered snapshot file
under ``<root>/<table>/versions`` references that directory only after the write and its validation
succeed. As a result, output from failed jobs is never read, files are never overwritten during a
read, and object stores are as safe as HDFS. Only one application may write to a table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, trunc
from pyspark.sql.types import StructType

from cartloom.operators.calendar import dates_around
from cartloom.operators.integrity import validate_primary_key
from cartloom.operators.relational import empty_frame, first_per_key
from cartloom.runtime.filesystem import FileSystem
from cartloom.runtime.scratch import get_shared_folder

_MONTH_PARTITION_COLUMN = "stored_month"
# Streaming writes are merged once this many of them contain the same number of micro-batches.
_MERGE_FAN_IN = 4


class TableNotFoundError(LookupError):
    """Raised when a table is accessed before it has been created."""


class MicroBatch(NamedTuple):
    """A micro-batch identifier. Batches arrive in order, and the latest may be replayed."""

    stream: str
    number: int


class StagedWrite(NamedTuple):
    """Data that has been written and validated but not yet committed to its table."""

    table: str
    write: str
    folders: list[str]
    rows: DataFrame


@dataclass
class _Snapshot:
    """Metadata for one version of a table.

    ``folders`` are named ``<write_id>`` or ``<write_id>/stored_month=<month>``. ``labels`` maps
    each append label to its write ID, or to None after compaction. ``batches`` holds each stream's
    last committed batch, and ``batch_counts`` the number of batches in each streaming write.
    """

    ddl: str = ""
    by_month: str | None = None
    folders: list[str] = field(default_factory=list)
    labels: dict[str, str | None] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    batch_counts: dict[str, int] = field(default_factory=dict)
    newest_per: Sequence[str] = ()
    number: int = 0

    def start_over(self, folders: list[str]) -> None:
        self.folders, self.labels, self.batches, self.batch_counts = folders, {}, {}, {}


class Warehouse:
    """Manages tables under ``root``, by default a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_shared_folder(spark)}/cartloom-warehouse-{uuid4().hex}"
        )
        self._files = FileSystem(spark, self.root)
        self._publishing = Lock()
        self._seen_versions: dict[str, int] = {}

    def exists(self, table: str) -> bool:
        return self._latest(table) is not None

    def read(self, table: str, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``months`` (formatted as '2024-01-01')."""
        snapshot = self._current(table)
        folders = [
            f
            for f in snapshot.folders
            if months is None or _parse_partition_month(f) in months
        ]
        return self._scan(table, snapshot, folders)

    def read_around(
        self,
        table: str,
        timestamps_df: DataFrame,
        days_before: int = 0,
        days_after: int = 0,
    ) -> DataFrame:
        """Read the full month partitions within the given days of single-column ``timestamps_df``."""
        return self.read(
            table,
            _collect_month_partitions(
                dates_around(timestamps_df, days_before, days_after), "date"
            ),
        )

    def has_label(self, table: str, label: str) -> bool:
        return label in self._current(table).labels

    def has_batch(self, table: str, batch: MicroBatch) -> bool:
        return batch.number <= self._current(table).batches.get(batch.stream, -1)

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for table in filter(self.exists, self._files.names(f"{self.root}/*")):
            self.read(table).createOrReplaceTempView(table)

    def create(
        self,
        table: str,
        ddl: str,
        by_month: str | None = None,
        newest_per: Sequence[str] = (),
    ) -> None:
        """Create an empty table if it is missing. ``by_month`` is the time column to partition by.

        ``newest_per`` lists the key columns followed by a version column that increases with each
        update. Updates can then be appended, because reads return the latest record for each key.
        """
        if not self.exists(table):
            with self._next_version(table) as snapshot:
                snapshot.ddl, snapshot.by_month, snapshot.newest_per = (
                    ddl,
                    by_month,
                    newest_per,
                )

    def create_like(self, table: str, df: DataFrame, **table_options) -> None:
        """Call ``create`` with the schema of ``df``."""
        self.create(table, df.schema.toNullable().toDDL(), **table_options)

    def truncate(self, table: str) -> None:
        """Remove all rows, labels and batch history from the table, keeping its schema."""
        self._current(table)
        with self._next_version(table) as snapshot:
            snapshot.start_over([])

    def replace(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        by_month: str | None = None,
        batch: MicroBatch | None = None,
    ) -> DataFrame:
        """Validate any primary ``key``, overwrite the table with ``df`` and return the written rows."""
        metadata = _Snapshot(df.schema.toNullable().toDDL(), by_month)
        staged = self._write(table, metadata, df, key)
        with self._next_version(table) as snapshot:
            snapshot.ddl, snapshot.by_month, snapshot.newest_per = (
                metadata.ddl,
                by_month,
                (),
            )
            snapshot.start_over(staged.folders)
            snapshot.batches.update([batch] if batch else [])
        return staged.rows

    def append(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df``, matching columns by name, and return the written rows.

        Rows previously appended with the same ``label`` are replaced, so labelled appends are
        idempotent and safe to retry.
        """
        staged = self.draft(table, df)
        self.publish(staged, label)
        return staged.rows

    def draft(self, table: str, df: DataFrame) -> StagedWrite:
        """Stage an append that the caller can commit later with ``publish``."""
        return self._write(table, self._current(table), df)

    def publish(self, staged: StagedWrite, label: str | None = None) -> None:
        """Commit an append staged by ``draft``."""
        with self._next_version(staged.table) as snapshot:
            previous_write_id = snapshot.labels.get(label)
            if previous_write_id or label not in snapshot.labels:
                snapshot.folders = (
                    _exclude_writes(snapshot.folders, [previous_write_id])
                    + staged.folders
                )
                snapshot.labels.update({} if label is None else {label: staged.write})

    def append_batch(self, table: str, df: DataFrame, batch: MicroBatch) -> None:
        """Append a micro-batch unless it has already been committed.

        Tiered compaction merges small writes, so the directory count and write amplification
        grow only logarithmically with the number of batches.
        """
        if self.has_batch(table, batch):
            return
        current = self._current(table)
        n_batches, merged_ids = 1, []
        while (
            len(tier_ids := _find_writes_by_batch_count(current, n_batches))
            == _MERGE_FAN_IN - 1
        ):
            n_batches, merged_ids = n_batches * _MERGE_FAN_IN, merged_ids + tier_ids
        if merged_ids:
            existing_df = self._scan(
                table,
                current,
                [f for f in current.folders if _parse_write_id(f) in merged_ids],
            )
            df = _get_latest_records(
                existing_df.union(df.select(existing_df.columns)), current
            ).hint("rebalance")
        staged = self._write(table, current, df)
        with self._next_version(table) as snapshot:
            snapshot.folders = (
                _exclude_writes(snapshot.folders, merged_ids) + staged.folders
            )
            unmerged_counts = {
                write_id: n
                for write_id, n in snapshot.batch_counts.items()
                if write_id not in merged_ids
            }
            snapshot.batch_counts = unmerged_counts | {staged.write: n_batches}
            snapshot.batches.update([batch])

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``df`` by ``key`` into a table partitioned by month.

        Only affected partitions are rewritten. A row that matches ``delete_if`` deletes its key
        instead. ``df`` is evaluated several times, so materialize it if it is expensive to compute.
        """
        key = list(key)
        metadata = self._current(table)
        timestamps_df = df.select(metadata.by_month)
        if metadata.by_month not in key:
            timestamps_df = timestamps_df.union(
                self.read(table)
                .join(df, key, "left_semi")
                .select(timestamps_df.columns)
            )
        months = _collect_month_partitions(timestamps_df, metadata.by_month)
        if not months:
            return
        unchanged_df = self.read(table, months).join(df, key, "left_anti")
        upserts_df = df if delete_if is None else df.filter(~delete_if.eqNullSafe(True))
        folders = self._write(
            table,
            metadata,
            unchanged_df.union(upserts_df.select(unchanged_df.columns)),
            key,
        ).folders
        with self._next_version(table) as snapshot:
            snapshot.folders = [
                f for f in snapshot.folders if _parse_partition_month(f) not in months
            ] + folders

    def compact(self, table: str) -> None:
        """Compact the files from many appends into a few large files.

        Labels are retained, and appending with a compacted label is a no-op.
        """
        staged = self.draft(table, self.read(table).hint("rebalance"))
        with self._next_version(table) as snapshot:
            snapshot.folders, snapshot.batch_counts = staged.folders, {}
            snapshot.labels = dict.fromkeys(snapshot.labels)

    def unused_folders(self, table: str) -> list[str]:
        """List directories of superseded snapshots and uncommitted writes, for retention cleanup."""
        active_write_ids = set(map(_parse_write_id, self._current(table).folders))
        data_dir = f"{self.root}/{table}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(f"{data_dir}/*")
            if name not in active_write_ids
        ]

    def _write(
        self, table: str, metadata: _Snapshot, df: DataFrame, key: Sequence[str] = ()
    ) -> StagedWrite:
        write_id = uuid4().hex
        path = f"{self.root}/{table}/data/{write_id}"
        schema = StructType.fromDDL(metadata.ddl)
        df = df.select(schema.names).to(schema)
        if metadata.by_month:
            partitioned_df = df.withColumn(
                _MONTH_PARTITION_COLUMN, _month_partition_value(metadata.by_month)
            ).hint("rebalance", _MONTH_PARTITION_COLUMN)
            partitioned_df.write.partitionBy(_MONTH_PARTITION_COLUMN).parquet(path)
            folders = [
                f"{write_id}/{name}"
                for name in self._files.names(f"{path}/{_MONTH_PARTITION_COLUMN}=*")
            ]
        else:
            df.write.parquet(path)
            folders = [write_id]
        written_df = self._scan(table, metadata, folders)
        if key:
            validate_primary_key(written_df, key, table)
        return StagedWrite(table, write_id, folders, written_df)

    def _scan(self, table: str, snapshot: _Snapshot, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, snapshot.ddl)
        paths = [f"{self.root}/{table}/data/{folder}" for folder in folders]
        return _get_latest_records(
            self.spark.read.schema(snapshot.ddl).parquet(*paths), snapshot
        )

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/versions/{version:010d}.json"

    def _latest(self, table: str) -> _Snapshot | None:
        """Find the latest snapshot. Versions are contiguous, so exponential search avoids a listing."""
        version = self._seen_versions.get(table, 0)
        stride = 1
        while stride:
            if self._files.exists(self._version_path(table, version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        self._seen_versions[table] = version
        if version == 0:
            return None
        return _Snapshot(
            **json.loads(self._files.read_text(self._version_path(table, version)))
        )

    def _current(self, table: str) -> _Snapshot:
        snapshot = self._latest(table)
        if snapshot is None:
            raise TableNotFoundError(f"there is no table {table} in {self.root}")
        return snapshot

    @contextmanager
    def _next_version(self, table: str) -> Iterator[_Snapshot]:
        with self._publishing:
            snapshot = self._latest(table) or _Snapshot()
            yield snapshot
            snapshot.number += 1
            path = self._version_path(table, snapshot.number)
            self._files.create_text(path, json.dumps(asdict(snapshot)))


def _get_latest_records(df: DataFrame, snapshot: _Snapshot) -> DataFrame:
    if not snapshot.newest_per:
        return df
    *key, version_column = snapshot.newest_per
    return first_per_key(df, key, -col(version_column))


def _find_writes_by_batch_count(snapshot: _Snapshot, n_batches: int) -> list[str]:
    return [
        write_id
        for write_id, count in snapshot.batch_counts.items()
        if count == n_batches
    ]


def _exclude_writes(folders: list[str], write_ids: Collection[str | None]) -> list[str]:
    return [folder for folder in folders if _parse_write_id(folder) not in write_ids]


def _month_partition_value(column: str) -> Column:
    return coalesce(trunc(to_date(column), "month").cast("string"), lit("none"))


def _collect_month_partitions(df: DataFrame, column: str) -> set[str]:
    return {
        month
        for (month,) in df.select(_month_partition_value(column)).distinct().collect()
    }


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_month(folder: str) -> str:
    return folder.partition(f"/{_MONTH_PARTITION_COLUMN}=")[2]
