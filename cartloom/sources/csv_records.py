"""CSV files with header rows, staged as a table with one row per record."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    min_by,
    pmod,
    row_number,
    trim,
    when,
    xxhash64,
)

from cartloom.functions import csv_fields
from cartloom.runtime.session import get_parallelism
from cartloom.schema import SOURCE_TABLES, Table
from cartloom.sources.csv_folder import PART_NAMES, PARTS, CsvFolder, split_records


class CsvRecords:
    """A source backed by a ``schema.CSV_RECORDS`` table. Skips blank rows and unknown entities."""

    def __init__(self, rows: DataFrame):
        is_known_entity = col("entity").isin([table.name for table in SOURCE_TABLES])
        text = col("record_text")
        is_blank = (text == "") | (text.startswith(" ") & (trim(text) == ""))
        self._delivered = rows.withColumn("is_record", is_known_entity & ~is_blank)
        self.rows = rows.filter(is_known_entity & ~is_blank)

    def absent_tables(self, tables: Collection[Table] = SOURCE_TABLES) -> list[Table]:
        """Return the ``tables`` that have no file. A file of only blank rows counts as present."""
        entities = self._delivered.select("entity").distinct()
        present = entities.filter(
            entities.entity.isin([table.name for table in tables])
        ).collect()
        return [table for table in tables if (table.name,) not in present]

    def files(self) -> DataFrame:
        """Return each file's first ``header_line`` and ``n_records``, even for unknown entities."""
        return self._delivered.groupBy("entity", "file_name").agg(
            min_by("header_line", "record_id").alias("header_line"),
            count_if("is_record").alias("n_records"),
        )

    def split(self) -> DataFrame:
        """Return split records in the ``CsvFolder`` format, plus ``record_id`` and ``entity``."""
        return split_records(self.rows, "record_id", "entity")

    def by_table(self, tables: Collection[Table]) -> dict[Table, DataFrame]:
        """Return the split records for each table."""
        records = self.split()
        return {table: records.filter(col("entity") == table.name) for table in tables}

    def write_folder(self, path: str, records_per_part: int = 500_000) -> CsvFolder:
        """Write the records as partitioned CSV files and return a ``CsvFolder`` that reads them.

        Large files are split into parts, each with a header row, so that no single task has to
        write an entire file. Parts are named by ID because the original file name may not be valid
        on the target file system.
        """
        spark = self.rows.sparkSession
        file_id = concat_ws("-", "entity", md5("file_name")).alias("file")
        n_parts = ceil(count("*") / records_per_part).alias("n_parts")
        manifest = self.rows.groupBy("entity", "file_name").agg(file_id, n_parts)
        manifest.write.parquet(f"{path}/{PART_NAMES}")
        stored_manifest = spark.read.schema(manifest.schema).parquet(
            f"{path}/{PART_NAMES}"
        )
        multipart_files = stored_manifest.filter(col("n_parts") > 1).drop("file")
        bucket = pmod(xxhash64("record_id"), coalesce("n_parts", lit(1)))

        part_window = Window.partitionBy("part").orderBy("record_id")
        header_line = csv_fields.as_line(
            csv_fields.normalize_header(col("header_line"))
        )
        header = when(row_number().over(part_window) == 1, header_line)
        text = concat_ws("\n", header, csv_fields.as_line(col("record_text")))
        lines = (
            self.rows.join(multipart_files, ["entity", "file_name"], "left")
            .withColumn(
                "part", concat_ws("-", file_id, F.hex(xxhash64("header_line", bucket)))
            )
            .repartition(get_parallelism(spark), "part")
            .select("part", text.alias("text"))
        )
        lines.write.partitionBy("part").text(f"{path}/{PARTS}")
        return CsvFolder(spark, path)


CsvSource = CsvRecords | CsvFolder


def require_files(source: CsvSource, tables: Collection[Table] = SOURCE_TABLES) -> None:
    """Raise ``FileNotFoundError`` if any of ``tables`` has no file in ``source``."""
    if missing := source.absent_tables(tables):
        raise FileNotFoundError(
            f"no source file for {', '.join(table.name for table in missing)}"
        )
