"""Jobs that profile the source tables: shapes, columns, keys, values and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import profiling, sketches
from cartloom.schema import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCE_TABLES,
)
from cartloom.sources.exports import exports_by_name, read_export, read_exports

CANDIDATE_KEYS = {
    CUSTOMERS.name: [CUSTOMERS.key, ["customer_unique_id"]],
    GEOLOCATION.name: [["geolocation_zip_code_prefix"]],
    CATEGORIES.name: [CATEGORIES.key],
    SELLERS.name: [SELLERS.key],
    PRODUCTS.name: [PRODUCTS.key],
    ORDERS.name: [ORDERS.key, ["customer_id"]],
    ITEMS.name: [ITEMS.key, ["order_id"], ["order_item_id"], ["product_id"]],
    PAYMENTS.name: [PAYMENTS.key, ["order_id"], ["payment_sequential"]],
    REVIEWS.name: [REVIEWS.key, ["order_id"], ["review_id"]],
}


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table."""
    return profiling.compute_table_shapes(
        exports_by_name(spark, data_dir, *SOURCE_TABLES)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of each source column."""
    return profiling.column_profile(exports_by_name(spark, data_dir, *SOURCE_TABLES))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each source column without shuffling the values."""
    return sketches.estimate_distinct_counts(
        exports_by_name(spark, data_dir, *SOURCE_TABLES)
    )


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each table's candidate keys."""
    return profiling.profile_candidate_keys(
        exports_by_name(spark, data_dir, *SOURCE_TABLES), CANDIDATE_KEYS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full frequency tables for order status, payment type and review score."""
    columns_by_table = {
        ORDERS.name: ["order_status"],
        PAYMENTS.name: ["payment_type"],
        REVIEWS.name: ["review_score"],
    }
    tables = exports_by_name(spark, data_dir, ORDERS, PAYMENTS, REVIEWS)
    return profiling.value_counts(tables, columns_by_table)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent raw values for state, city and product category."""
    columns_by_table = {
        CUSTOMERS.name: ["customer_state", "customer_city"],
        GEOLOCATION.name: ["geolocation_state", "geolocation_city"],
        SELLERS.name: ["seller_state", "seller_city"],
        PRODUCTS.name: ["product_category_name"],
    }
    tables = exports_by_name(spark, data_dir, CUSTOMERS, GEOLOCATION, SELLERS, PRODUCTS)
    return profiling.top_values(tables, columns_by_table)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIP prefixes, sellers and products that make up at least 0.5% of their table's rows."""
    geolocation, items = read_exports(spark, data_dir, GEOLOCATION, ITEMS)
    frequent_prefixes = sketches.find_frequent_values(
        geolocation, ["geolocation_zip_code_prefix"]
    )
    return frequent_prefixes.unionByName(
        sketches.find_frequent_values(items, ["seller_id", "product_id"])
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate geolocation rows and count their occurrences."""
    return profiling.find_duplicates(
        read_export(spark, data_dir, GEOLOCATION), GEOLOCATION.columns
    )


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review records that are duplicates on every column except ``order_id``."""
    return profiling.find_duplicates(
        read_export(spark, data_dir, REVIEWS),
        [column for column in REVIEWS.columns if column != "order_id"],
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    ).select("review_id", "first_order_id", "last_order_id", "n_copies")


def domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare states, categories and ZIP prefixes across table pairs, showing each side's gaps."""
    customers, sellers, geolocation, products, categories = read_exports(
        spark, data_dir, CUSTOMERS, SELLERS, GEOLOCATION, PRODUCTS, CATEGORIES
    )
    category_col = "product_category_name"
    geolocation_prefixes = geolocation.select("geolocation_zip_code_prefix")
    return profiling.compute_domain_coverage(
        {
            "state": (
                customers.select("customer_state"),
                sellers.select("seller_state"),
            ),
            "category": (
                products.select(category_col),
                categories.select(category_col),
            ),
            "customer_zip": (
                customers.select("customer_zip_code_prefix"),
                geolocation_prefixes,
            ),
            "seller_zip": (
                sellers.select("seller_zip_code_prefix"),
                geolocation_prefixes,
            ),
        }
    )
