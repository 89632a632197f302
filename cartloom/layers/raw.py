"""The raw layer: nine typed tables with not-null, primary key and foreign key constraints.

A load parses each CSV record once and materializes the result in a scratch table. Validation reads
only the columns it needs from that table, and rows are appended only after they pass.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from cartloom.operators.csv_typing import cast_records
from cartloom.operators.integrity import ConstraintViolation
from cartloom.operators.relational import union_all
from cartloom.operators.vetting import (
    validate_files,
    find_rejected_records,
    repair_records,
)
from cartloom.runtime.scratch import materialize
from cartloom.runtime.threads import Result, map_concurrently
from cartloom.schema import MODEL_RUNS, SOURCE_TABLES, Table, group_by_load_dependency
from cartloom.sources.csv_records import CsvRecords, CsvSource, require_files
from cartloom.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
LOAD_REPORT_DDL = (
    "entity string, file_name string, n_records bigint, loaded boolean, n_rows bigint, "
    "n_categories_nulled bigint, reason string, load_id string"
)
QUARANTINE = "quarantine"
QUARANTINE_DDL = "record_id bigint, entity string, file_name string, record_text string, reason string"

_ADOPTED_IDS = "adopted_ids"
_ADOPTED_IDS_DDL = "entity string, first_id bigint, last_id bigint, load_id string"
_MAX_BROADCAST_FILE_NAMES = 100_000


@dataclass(frozen=True)
class LoadResult:
    """The per-file load report and this run's appended rows per table, with a ``repaired`` flag."""

    report: DataFrame
    appended: Mapping[Table, DataFrame]


@dataclass(frozen=True)
class _ValidatedFiles:
    """Validation results for a table's input files: accepted rows, staged report and metrics."""

    accepted: DataFrame
    report: StagedWrite
    n_rows: int
    n_nulled: int
    n_rejected: int
    first_rejection: str | None

    @property
    def rejections(self) -> str:
        return (
            f"rejected {self.n_rejected} files, the first being {self.first_rejection}"
        )


class RawLayer:
    """Manage a warehouse's raw tables, creating them and the run log if they don't exist."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        for table in (*SOURCE_TABLES, MODEL_RUNS):
            id_ddl = f"{table.generated_id} bigint, " if table.generated_id else ""
            warehouse.create(table.name, id_ddl + table.ddl)
        warehouse.create(LOAD_REPORT, LOAD_REPORT_DDL)

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read(table.name)

    def last_id(self, table: Table) -> int:
        """Return the maximum id of a table with generated ids, or 0 if the table is empty."""
        return self.read(table).agg(F.max(table.generated_id)).first()[0] or 0

    def adopt(
        self, exports: Mapping[Table, DataFrame], load_id: str | None = None
    ) -> None:
        """Append already typed rows, such as another system's export, without validation."""
        load_id = load_id or uuid4().hex
        self.warehouse.create(_ADOPTED_IDS, _ADOPTED_IDS_DDL)

        def append_export(table: Table) -> None:
            staged_write = self._draft(table, exports[table])
            if id_col := table.generated_id:
                id_range_df = staged_write.rows.agg(F.min(id_col), F.max(id_col)).toDF(
                    "first_id", "last_id"
                )
                metadata_df = id_range_df.withColumns(
                    {"entity": lit(table.name), "load_id": lit(load_id)}
                )
                self._note(
                    self.warehouse.draft(_ADOPTED_IDS, metadata_df.fillna(0)),
                    table,
                    load_id,
                )
            self.warehouse.publish(staged_write, load_id)

        self._per_table(append_export, exports)

    def adopted_ids(self, table: Table, load_id: str) -> tuple[int, int]:
        """Return the first and last id generated by ``adopt``, or (0, 0) if it added no rows."""
        metadata_df = self._notes(_ADOPTED_IDS, load_id).filter(
            col("entity") == table.name
        )
        return metadata_df.select("first_id", "last_id").first()

    def load(
        self,
        source: CsvSource,
        tables: Collection[Table] = SOURCE_TABLES,
        load_id: str | None = None,
        strict: bool = False,
    ) -> LoadResult:
        """Append the files of ``tables``, parent tables first. Each file loads atomically.

        Each table commits ``load_id`` together with its rows, so rerunning with the same id skips
        completed tables and retries the rest. Partially written output is never read.

        With ``strict``, the first table with a rejected file raises ``ConstraintViolation``
        instead of loading; earlier tables are not rolled back. A strict load raises
        ``FileNotFoundError`` before loading anything if a table has no file.
        """
        if strict:
            require_files(source, tables)
        load_id = load_id or uuid4().hex
        parsed_dfs = self._parse_unfinished(source, tables, load_id)
        appended_dfs = {}
        for group in group_by_load_dependency(parsed_dfs):
            appended_dfs |= self._load_group(
                {table: parsed_dfs[table] for table in group}, load_id, strict
            )
        return LoadResult(self._notes(LOAD_REPORT, load_id), appended_dfs)

    def load_with_quarantine(
        self, source: CsvRecords, load_id: str | None = None
    ) -> DataFrame:
        """Append valid records, parent tables first, and quarantine the rest.

        Returns the quarantined records with their rejection reasons. As with ``load``, passing a
        ``load_id`` makes the load resumable.
        """
        load_id = load_id or uuid4().hex
        self.warehouse.create(QUARANTINE, f"{QUARANTINE_DDL}, load_id string")
        parsed_dfs = self._parse_unfinished(source, SOURCE_TABLES, load_id)

        def load_table(table: Table) -> None:
            rejected_df = materialize(
                find_rejected_records(parsed_dfs[table], table, self.read)
            )
            source_df = source.rows.filter(col("entity") == table.name)
            quarantine_df = source_df.join(rejected_df, "record_id").withColumn(
                "load_id", lit(load_id)
            )
            self._note(self.warehouse.draft(QUARANTINE, quarantine_df), table, load_id)
            valid_df = parsed_dfs[table].join(rejected_df, "record_id", "left_anti")
            staged_write = self._draft(
                table, repair_records(valid_df, table, self.read)
            )
            self.warehouse.publish(staged_write, load_id)
            log.info("%s: inserted %d rows", table.name, staged_write.rows.count())

        for group in group_by_load_dependency(parsed_dfs):
            self._per_table(load_table, group)
        return self._notes(QUARANTINE, load_id)

    def truncate(self, tables: Collection[Table] = SOURCE_TABLES) -> None:
        """Truncate ``tables`` and all their dependents, children first. Generated ids are reset."""
        affected_tables = []
        for table in SOURCE_TABLES:
            if table in tables or table.parents.intersection(affected_tables):
                affected_tables.append(table)
        for table in reversed(affected_tables):
            self.warehouse.truncate(table.name)

    def row_counts(self, count_col: str = "n_rows") -> DataFrame:
        """Return a snapshot of each table's row count; later loads don't change the result."""
        return _count_by_entity(
            {table: self.read(table) for table in SOURCE_TABLES}, count_col
        )

    def reconcile(self, source: CsvSource) -> DataFrame:
        """Count the source's records and the stored rows independently, and compare them."""
        return (
            _count_by_entity(source.by_table(SOURCE_TABLES), "source_records")
            .join(self.row_counts("stored_rows"), "entity")
            .withColumn("counts_match", col("source_records") == col("stored_rows"))
        )

    def _parse_unfinished(
        self, source: CsvSource, tables: Collection[Table], load_id: str
    ) -> dict[Table, DataFrame]:
        pending = [
            table
            for table in tables
            if not self.warehouse.has_label(table.name, load_id)
        ]
        source_dfs = source.by_table(pending) if pending else {}
        return self._per_table(
            lambda t: materialize(cast_records(source_dfs[t], t)), pending
        )

    def _load_group(
        self, parsed_dfs: Mapping[Table, DataFrame], load_id: str, strict: bool
    ) -> dict[Table, DataFrame]:
        """Validate and append a group of independent tables concurrently."""
        validated = self._per_table(
            lambda t: self._vet_files(t, parsed_dfs[t], load_id), parsed_dfs
        )
        failed_table = next(
            (table for table in validated if strict and validated[table].n_rejected),
            None,
        )
        tables_to_load = list(
            takewhile(lambda table: table is not failed_table, validated)
        )
        appended_dfs = self._per_table(
            lambda t: self._store_files(t, validated[t], load_id), tables_to_load
        )
        if failed_table:
            raise ConstraintViolation(
                f"{failed_table.name}: {validated[failed_table].rejections}"
            )
        return appended_dfs

    def _vet_files(
        self, table: Table, parsed_df: DataFrame, load_id: str
    ) -> _ValidatedFiles:
        records_df = repair_records(parsed_df, table, self.read)
        is_loaded = isnull("reason")
        metrics = Observation()
        report_df = validate_files(records_df, table, self.read).withColumns(
            {
                "entity": lit(table.name),
                "loaded": is_loaded,
                "n_rows": when(is_loaded, col("n_records")).otherwise(0),
                "n_categories_nulled": when(is_loaded, col("n_repaired")).otherwise(0),
                "load_id": lit(load_id),
            }
        )
        observed_df = report_df.observe(
            metrics,
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            zeroifnull(F.sum("n_categories_nulled")).alias("n_nulled"),
            count("reason").alias("n_rejected"),
            F.min(concat("file_name", lit(": "), "reason")).alias("first_rejection"),
        )
        staged_report = self.warehouse.draft(LOAD_REPORT, observed_df)
        if metrics.get["n_rejected"]:
            # Broadcast explicitly when small: Spark estimates this at the size of the full report.
            rejected_df = staged_report.rows.filter(~is_loaded).select("file_name")
            can_broadcast = metrics.get["n_rejected"] <= _MAX_BROADCAST_FILE_NAMES
            rejected_df = broadcast(rejected_df) if can_broadcast else rejected_df
            records_df = records_df.join(rejected_df, "file_name", "left_anti")
        return _ValidatedFiles(
            records_df.select(*table.columns, "repaired"), staged_report, **metrics.get
        )

    def _store_files(
        self, table: Table, files: _ValidatedFiles, load_id: str
    ) -> DataFrame:
        self._note(files.report, table, load_id)
        self.warehouse.publish(self._draft(table, files.accepted), load_id)
        log.info("%s: inserted %d rows", table.name, files.n_rows)
        if files.n_rejected:
            log.warning("%s: %s", table.name, files.rejections)
        if files.n_nulled:
            log.warning(
                "%s: %d unknown categories became null", table.name, files.n_nulled
            )
        return files.accepted

    def _note(self, staged_metadata: StagedWrite, table: Table, load_id: str) -> None:
        """Publish load metadata, replacing any from an earlier attempt at the same load.

        Call this before publishing the table's rows, so a completed table always has its metadata.
        """
        self.warehouse.publish(staged_metadata, f"{load_id}/{table.name}")

    def _notes(self, metadata_table: str, load_id: str) -> DataFrame:
        return (
            self.warehouse.read(metadata_table)
            .filter(col("load_id") == load_id)
            .drop("load_id")
        )

    def _draft(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage a write to ``table``, adding generated ids if it uses them.

        New ids exceed all stored ones, and may have gaps so that tasks don't need to coordinate.
        """
        if table.generated_id:
            new_id = monotonically_increasing_id() + self.last_id(table) + 1
            df = df.withColumn(table.generated_id, new_id)
        return self.warehouse.draft(table.name, df)

    def _per_table(
        self, action: Callable[[Table], Result], tables: Collection[Table]
    ) -> dict[Table, Result]:
        return map_concurrently(self.warehouse.spark, action, tables)


def _count_by_entity(
    dfs_by_table: Mapping[Table, DataFrame], count_col: str
) -> DataFrame:
    return union_all(
        df.agg(lit(table.name).alias("entity"), count("*").alias(count_col))
        for table, df in dfs_by_table.items()
    )
