"""Jobs that build the marts, or parts of them, from the exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartloom.layers import marts
from cartloom.layers.staging import build_staging, build_staging_table
from cartloom.operators import facts
from cartloom.sources.exports import read_export
from cartloom.sources.warehouse import Warehouse


def build_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the order tables, rebuild the marts and report row counts, date ranges and revenue."""
    warehouse = Warehouse(spark, target)
    build_staging(warehouse, partial(read_export, spark, data_dir), marts.MART_INPUTS)
    marts.build_marts(warehouse)
    return marts.describe_marts(warehouse)


def fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the order fact table with delivery durations and item, payment and review totals."""
    order_facts = facts.build_order_facts(
        *_load_staged_tables(spark, data_dir, *marts.MART_INPUTS)
    )
    return marts.store_order_facts(Warehouse(spark, target), order_facts)


def fact_daily_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the daily fact table with sales and review metrics per purchase date."""
    order_facts = facts.build_order_facts(
        *_load_staged_tables(spark, data_dir, "stg_orders", "stg_items", "stg_reviews")
    )
    return marts.store_daily_facts(
        Warehouse(spark, target), facts.build_daily_facts(order_facts)
    )


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension, covering the first through the last purchase date."""
    return marts.store_date_dimension(
        Warehouse(spark, target), *_load_staged_tables(spark, data_dir, "stg_orders")
    )


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, price, freight and total value for each order with items."""
    return facts.compute_item_totals(*_load_staged_tables(spark, data_dir, "stg_items"))


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total paid, max installments and first payment type for each order with payments."""
    return facts.compute_payment_totals(
        *_load_staged_tables(spark, data_dir, "stg_payments")
    )


def order_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed order's mean score and whether any of its reviews has a message."""
    return facts.summarize_reviews(*_load_staged_tables(spark, data_dir, "stg_reviews"))


def _load_staged_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [
        build_staging_table(name, partial(read_export, spark, data_dir))
        for name in names
    ]
