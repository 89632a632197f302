"""Read the typed input tables for jobs.

The data directory either contains Parquet exports (one ``<table>.parquet`` file or folder per
table) or is a warehouse root, in which case the warehouse's raw tables are read.
"""

from pyspark.sql import DataFrame, SparkSession

from cartloom.schema import Table
from cartloom.sources.warehouse import Warehouse


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(table.name):
        return warehouse.read(table.name).select(table.columns)
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_exports(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_export(spark, data_dir, table) for table in tables]


def exports_by_name(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: read_export(spark, data_dir, table) for table in tables}
