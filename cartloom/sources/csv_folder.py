"""Read a folder of CSV files with header rows.

The output is *split records*: ``file_name``, ``header`` (normalized, comma-separated column names),
``fields`` (an array of unquoted strings) and ``n_fields``. Column order may differ between a
table's files, so fields are read by position and each record includes its file's header.
"""

import logging
import re
from collections.abc import Collection
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    substring_index,
    url_decode,
)

from cartloom.functions import csv_fields
from cartloom.operators.relational import empty_frame, union_all
from cartloom.runtime.filesystem import FileSystem
from cartloom.runtime.session import recommended_settings
from cartloom.schema import CSV_RECORDS, SOURCE_TABLES, Table
from cartloom.sources.csv_lines import CsvLines

log = logging.getLogger(__name__)

# The partitioned layout stores parts under fixed-length IDs, plus a manifest of original file names.
PARTS, PART_NAMES = "csv_parts", "csv_part_names"

_CSV_NAME = re.compile(r"[^_].*\.(?i:csv)(\.gz|\.bz2)?")
_TABLES_BY_KEYWORD = {
    keyword: table for table in SOURCE_TABLES for keyword in table.file_keywords
}
_TEXT_DDL = "value string, path string, block_start bigint, entity string, file string"


def match_table_by_file_name(file_name: str) -> Table | None:
    """Return the table whose keyword appears first in a CSV file name (ignoring case), or None."""
    match = re.search("|".join(_TABLES_BY_KEYWORD), file_name.lower())
    return (
        _TABLES_BY_KEYWORD[match[0]]
        if match and _CSV_NAME.fullmatch(file_name)
        else None
    )


def split_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each row's ``header_line`` and ``record_text`` into a split record."""
    return records.select(
        *passthrough_columns,
        "file_name",
        csv_fields.normalize_header(col("header_line")).alias("header"),
        csv_fields.split_fields(col("record_text")).alias("fields"),
    ).withColumn("n_fields", size("fields"))


class CsvFolder:
    """A folder of CSV files named after their tables or written by ``CsvRecords.write_folder``.

    Each method reads the folder's current contents and scans the files it needs once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._files = FileSystem(spark, self.path)
        if not self._files.exists(self.path):
            raise FileNotFoundError(f"there is no folder {self.path}")

    def absent_tables(self, tables: Collection[Table] = SOURCE_TABLES) -> list[Table]:
        """Return the ``tables`` that have no file in this folder."""
        if self._is_laid_out:
            entities = self._part_names().select("entity").distinct()
            present = {row.entity for row in entities.collect()}
        else:
            present = {table.name for table in self._assignments().values() if table}
        return [table for table in tables if table.name not in present]

    def by_table(self, tables: Collection[Table]) -> dict[Table, DataFrame]:
        """Return the split records for each table."""
        records = split_records(self._scan(tables).records(), "entity")
        return {
            t: records.filter(records.entity == t.name).drop("entity") for t in tables
        }

    def files(self) -> DataFrame:
        """Return each file's ``entity`` (empty if unmatched), ``header_line`` and ``n_records``."""
        file_key = ["entity", "file_name"]
        lines = self._scan(SOURCE_TABLES)
        tables_by_file = self._assignments()
        entities = [table.name if table else "" for table in tables_by_file.values()]
        columns = [
            pa.array(names, pa.string()) for names in (entities, list(tables_by_file))
        ]
        listing = pa.table(columns, file_key)
        record_counts = (
            lines.records().groupBy(file_key).agg(count("*").alias("n_records"))
        )
        file_headers = self.spark.createDataFrame(listing).join(
            lines.headers(), file_key, "full"
        )
        return file_headers.join(record_counts, file_key, "left").fillna(
            {"header_line": "", "n_records": 0}
        )

    def as_records(self) -> DataFrame:
        """Return all records as input for ``CsvRecords``, with IDs in entity, file and line order.

        Materialize the result before use, because the IDs are not stable across evaluations.
        """
        return (
            self._scan(SOURCE_TABLES)
            .records()
            .orderBy("entity", "file_name", "block_start", "position")
            .withColumn("record_id", monotonically_increasing_id())
            .select(CSV_RECORDS.columns)
        )

    @cached_property
    def _is_laid_out(self) -> bool:
        return self._files.exists(f"{self.path}/{PART_NAMES}")

    def _assignments(self) -> dict[str, Table | None]:
        names = (
            []
            if self._is_laid_out
            else self._files.names(f"{_escape_glob(self.path)}/[^.]*")
        )
        return {name: match_table_by_file_name(name) for name in names}

    def _part_names(self) -> DataFrame:
        reader = self.spark.read.schema("entity string, file_name string, file string")
        return reader.parquet(_escape_glob(f"{self.path}/{PART_NAMES}"))

    def _scan(self, tables: Collection[Table]) -> CsvLines:
        with recommended_settings(self.spark):
            return (
                self._scan_parts(tables)
                if self._is_laid_out
                else self._scan_named_files(tables)
            )

    def _scan_parts(self, tables: Collection[Table]) -> CsvLines:
        text_df = self._text([PARTS])
        part = text_df.part if "part" in text_df.columns else lit("")
        entity, file_id = (substring_index(part, "-", n_fields) for n_fields in (1, 2))
        filtered_df = _with_file_metadata(
            text_df.filter(entity.isin([table.name for table in tables])),
            entity,
            file_id,
        )
        return CsvLines(
            filtered_df, lambda df: df.join(self._part_names(), ["entity", "file"])
        )

    def _scan_named_files(self, tables: Collection[Table]) -> CsvLines:
        tables_by_file = self._assignments()
        if unmatched_files := [
            name for name, table in tables_by_file.items() if table is None
        ]:
            log.warning(
                "no table takes these files in %s: %s",
                self.path,
                ", ".join(unmatched_files),
            )
        encoded_name = col("_metadata.file_name")
        text_dfs = [empty_frame(self.spark, _TEXT_DDL)]
        for table in tables:
            if names := [
                name for name in tables_by_file if tables_by_file[name] is table
            ]:
                text_dfs.append(
                    _with_file_metadata(
                        self._text(names), lit(table.name), encoded_name
                    )
                )
            else:
                log.warning(
                    "%s: no file in %s is named after it", table.name, self.path
                )
        # Spark reports URI-encoded file names. Escape "+" so it isn't decoded as a space.
        decoded_name = url_decode(replace("file", lit("+"), lit("%2B")))
        return CsvLines(
            union_all(text_dfs), lambda df: df.withColumn("file_name", decoded_name)
        )

    def _text(self, names: list[str]) -> DataFrame:
        paths = [_escape_glob(f"{self.path}/{name}") for name in names]
        return self.spark.read.text(paths, lineSep="\n")


def _with_file_metadata(
    text_df: DataFrame, entity: Column, file_id: Column
) -> DataFrame:
    return text_df.select(
        "value",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        entity.alias("entity"),
        file_id.alias("file"),
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)
