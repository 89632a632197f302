"""Jobs that evaluate sellers and routes, track the backlog and predict delivery times."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.models import delivery_time
from cartloom.operators import logistics
from cartloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from cartloom.sources.exports import read_export, read_exports
from cartloom.sources.warehouse import Warehouse


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's sales, cancellations, missed shipping deadlines and review score."""
    tables = read_exports(spark, data_dir, SELLERS, ITEMS, ORDERS, REVIEWS)
    return logistics.build_seller_scorecard(*tables)


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times and delays by seller state and customer state."""
    tables = read_exports(spark, data_dir, ORDERS, ITEMS, SELLERS, CUSTOMERS)
    return logistics.summarize_delivery_by_route(*tables)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of undelivered and overdue orders."""
    return logistics.compute_open_order_backlog(read_export(spark, data_dir, ORDERS))


def seller_history_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 90-day delivery performance for each order's sellers as of purchase time."""
    return logistics.compute_seller_history_at_purchase(
        *read_exports(spark, data_dir, ITEMS, ORDERS)
    )


def predict_delivery_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a delivery time model and return predicted days for the most recent orders."""
    tables = read_exports(
        spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION
    )
    features = delivery_time.build_order_features(*tables)
    return delivery_time.train_and_test(Warehouse(spark, target), features)
