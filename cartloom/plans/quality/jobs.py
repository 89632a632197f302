"""Jobs that validate incoming CSV records and stored tables, reporting issues without raising."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.operators import audits, csv_typing, deliveries, integrity
from cartloom.schema import CSV_RECORDS, ITEMS, ORDERS, PAYMENTS, SOURCE_TABLES
from cartloom.sources.csv_records import CsvRecords
from cartloom.sources.exports import exports_by_name, read_export, read_exports

_KEYED_TABLES = [table for table in SOURCE_TABLES if table.key]


def check_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every table has a file, every file maps to a table and every header is valid."""
    return deliveries.check_delivery(
        CsvRecords(read_export(spark, data_dir, CSV_RECORDS)).files()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming records and files with missing values for each required column."""
    return csv_typing.count_missing_required(_read_incoming_records(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming values that are invalid for their column's data type."""
    return csv_typing.find_invalid_fields(_read_incoming_records(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys that appending the incoming records would duplicate."""
    existing_tables = exports_by_name(spark, data_dir, *_KEYED_TABLES)
    return csv_typing.find_key_conflicts(
        _read_incoming_records(spark, data_dir), existing_tables
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values that are missing from their parent tables."""
    existing_tables = exports_by_name(spark, data_dir, *_KEYED_TABLES)
    return integrity.find_foreign_key_violations(existing_tables, _KEYED_TABLES)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose payment total doesn't match their order line total."""
    return audits.find_unreconciled_orders(
        *read_exports(spark, data_dir, ORDERS, ITEMS, PAYMENTS)
    )


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose timestamps are out of sequence or inconsistent with their status."""
    return audits.find_timeline_issues(read_export(spark, data_dir, ORDERS))


def _read_incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return CsvRecords(read_export(spark, data_dir, CSV_RECORDS)).split()
