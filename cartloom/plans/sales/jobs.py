"""Jobs that report on sales, baskets, buyers and payments."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.operators import baskets, customers, sales, sketches
from cartloom.schema import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from cartloom.sources.exports import read_export, read_exports
from cartloom.sources.warehouse import Warehouse


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, orders and revenue by month and category, with subtotals and a grand total."""
    return sales.build_category_rollup(
        *read_exports(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return sales.get_top_products(
        *read_exports(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    )


def weekly_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series of units and revenue for each product sold."""
    return sales.compute_weekly_demand(*read_exports(spark, data_dir, ITEMS, ORDERS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with their support and lift."""
    return baskets.find_product_pairs(read_export(spark, data_dir, ITEMS))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment type and installment usage by month."""
    return sales.compute_payment_mix(*read_exports(spark, data_dir, PAYMENTS, ORDERS))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return customers.build_monthly_cohorts(
        *read_exports(spark, data_dir, CUSTOMERS, ORDERS)
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of order value and delivery time per customer state."""
    return sketches.estimate_order_quantiles(
        *read_exports(spark, data_dir, ORDERS, CUSTOMERS, ITEMS)
    )


def approx_active_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and use them to estimate daily and 30-day active buyers."""
    daily_sketches = sketches.daily_buyer_sketches(
        *read_exports(spark, data_dir, ORDERS, CUSTOMERS)
    )
    return sketches.estimate_active_buyers(
        Warehouse(spark, target).replace("daily_buyer_sketches", daily_sketches)
    )
