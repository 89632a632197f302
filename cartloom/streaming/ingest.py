"""Streaming CSV ingestion. Records are cast individually, without primary or foreign key checks."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from cartloom.layers.raw import QUARANTINE_DDL
from cartloom.operators.csv_typing import ERROR_TYPES, cast_records
from cartloom.operators.relational import union_all
from cartloom.runtime.scratch import materialized
from cartloom.runtime.threads import map_concurrently
from cartloom.schema import SOURCE_TABLES, Table
from cartloom.sources.csv_records import CsvRecords
from cartloom.sources.warehouse import MicroBatch, Warehouse
from cartloom.streaming.plumbing import create_batch_writer

STREAM_QUARANTINE = "ingested_quarantine"


def ingested_table_name(table: Table) -> str:
    return f"ingested_{table.name}"


def ingest_records(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Append valid records to one typed table per entity, and quarantine invalid records."""
    warehouse.create(STREAM_QUARANTINE, QUARANTINE_DDL)
    for table in SOURCE_TABLES:
        warehouse.create(
            ingested_table_name(table),
            f"record_id bigint, file_name string, {table.ddl}",
        )

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        with materialized(df, warehouse.spark) as batch_df, ExitStack() as stack:
            source = CsvRecords(batch_df)
            records_by_table = source.by_table(SOURCE_TABLES)

            def ingest_table(table: Table) -> DataFrame:
                materialization = materialized(
                    cast_records(records_by_table[table], table), warehouse.spark
                )
                typed_df = stack.enter_context(materialization)
                warehouse.append_batch(
                    ingested_table_name(table), typed_df.filter(isnull("fault")), batch
                )
                return typed_df.select(
                    "record_id", col("fault").alias("reason")
                ).dropna()

            if tables := set(SOURCE_TABLES).difference(source.absent_tables()):
                errors_by_table = map_concurrently(
                    warehouse.spark, ingest_table, tables
                )
                invalid_df = source.rows.join(
                    union_all(errors_by_table.values()), "record_id"
                )
                warehouse.append_batch(STREAM_QUARANTINE, invalid_df, batch)

    return create_batch_writer(records, warehouse, "ingest", "append", process_batch)


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Count each file's accepted records, and its quarantined records by error type."""
    outcomes = [
        warehouse.read(STREAM_QUARANTINE).select("entity", "file_name", "reason")
    ]
    for table in SOURCE_TABLES:
        file_names_df = warehouse.read(ingested_table_name(table)).select("file_name")
        accepted_columns = {"entity": lit(table.name), "reason": lit("accepted")}
        outcomes.append(file_names_df.withColumns(accepted_columns))
    return (
        union_all(outcomes)
        .groupBy("entity", "file_name")
        .agg(
            *(
                count_if(col("reason") == r).alias(f"n_{r}")
                for r in ("accepted", *ERROR_TYPES)
            )
        )
    )
