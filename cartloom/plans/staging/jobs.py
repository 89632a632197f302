"""Jobs that rebuild staging tables from the exports and return the stored results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartloom.layers import staging
from cartloom.operators.profiling import compute_table_shapes
from cartloom.sources.exports import read_export
from cartloom.sources.warehouse import Warehouse


def build_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all nine staging tables and report the stored tables' row and column counts."""
    read_raw = partial(read_export, spark, data_dir)
    return compute_table_shapes(
        staging.build_staging(Warehouse(spark, target), read_raw)
    )


def stg_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage customers, replacing raw city names with normalized ones."""
    return _build_staging_table(spark, data_dir, target, "stg_customers")


def stg_geolocation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage mean coordinates per ZIP prefix, state and normalized city."""
    return _build_staging_table(spark, data_dir, target, "stg_geolocation")


def stg_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage category names and their translations."""
    return _build_staging_table(spark, data_dir, target, "stg_categories")


def stg_sellers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage sellers, replacing raw city names with normalized ones."""
    return _build_staging_table(spark, data_dir, target, "stg_sellers")


def stg_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage products, setting categories missing from the categories table to null."""
    return _build_staging_table(spark, data_dir, target, "stg_products")


def stg_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage orders, adding the purchase date and the delivered and canceled flags."""
    return _build_staging_table(spark, data_dir, target, "stg_orders")


def stg_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage order lines, adding the total of price and freight."""
    return _build_staging_table(spark, data_dir, target, "stg_items")


def stg_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage payments, flagging each order's payment with sequence number 1."""
    return _build_staging_table(spark, data_dir, target, "stg_payments")


def stg_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage reviews, flagging those that have a message."""
    return _build_staging_table(spark, data_dir, target, "stg_reviews")


def _build_staging_table(
    spark: SparkSession, data_dir: str, target: str | None, name: str
) -> DataFrame:
    read_raw = partial(read_export, spark, data_dir)
    return staging.build_staging(Warehouse(spark, target), read_raw, [name])[name]
