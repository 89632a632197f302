"""Feature engineering jobs for products, customers and order lines."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.models.embeddings import embed_categories
from cartloom.operators import catalog, customers, order_lines
from cartloom.schema import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from cartloom.sources.exports import read_export, read_exports


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its order, customer, product, category and seller."""
    tables = read_exports(
        spark, data_dir, ITEMS, ORDERS, CUSTOMERS, PRODUCTS, CATEGORIES, SELLERS
    )
    return order_lines.enrich_lines(*tables)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and spend per unique customer, across all their customer IDs."""
    return customers.build_person_features(
        *read_exports(spark, data_dir, CUSTOMERS, ORDERS, ITEMS)
    )


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate product categories to English, falling back to the original name or 'unknown'."""
    return catalog.translate_categories(
        *read_exports(spark, data_dir, PRODUCTS, CATEGORIES)
    )


def impute_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null name lengths, description lengths and photo counts with their medians."""
    products = read_export(spark, data_dir, PRODUCTS).select(
        "product_id", *catalog.COUNT_COLUMNS
    )
    return catalog.impute_medians(products, catalog.COUNT_COLUMNS)


def group_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category, grouping those under 0.5% of the catalog into 'other'."""
    return catalog.group_rare_categories(read_export(spark, data_dir, PRODUCTS))


def target_encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each product's category as the mean review score of its order lines."""
    return catalog.target_encode_by_review_score(
        *read_exports(spark, data_dir, PRODUCTS, ITEMS, REVIEWS)
    )


def category_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-dimensional embeddings that place co-purchased categories close together."""
    return embed_categories(*read_exports(spark, data_dir, ITEMS, PRODUCTS))
