"""Staging transforms that normalize names and add shared flags. None of them filters out rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartloom.functions.orders import is_canceled, is_delivered, purchase_day
from cartloom.functions.text import normalize_text
from cartloom.operators.integrity import count_orphans, nullify_orphan_keys
from cartloom.schema import CATEGORIES, PRODUCTS

log = logging.getLogger(__name__)


def stage_customers(customers: DataFrame) -> DataFrame:
    return _with_normalized_city(customers, "customer_city")


def stage_sellers(sellers: DataFrame) -> DataFrame:
    return _with_normalized_city(sellers, "seller_city")


def stage_geolocation(points: DataFrame) -> DataFrame:
    """Compute mean coordinates per ZIP prefix, state and normalized city.

    Points are pre-aggregated by raw city spelling, so that each spelling is normalized once per
    prefix instead of once per point.
    """
    per_spelling = points.groupBy(
        col("geolocation_zip_code_prefix").alias("zip_prefix"),
        "geolocation_state",
        "geolocation_city",
    ).agg(
        F.sum("geolocation_lat").alias("lat_sum"),
        F.sum("geolocation_lng").alias("lng_sum"),
        count("*").alias("n"),
    )
    return (
        _with_normalized_city(per_spelling, "geolocation_city")
        .groupBy("zip_prefix", "geolocation_state", "geolocation_city_norm")
        .agg(
            (F.sum("lat_sum") / F.sum("n")).alias("lat_mean"),
            (F.sum("lng_sum") / F.sum("n")).alias("lng_mean"),
            F.sum("n").alias("n_points"),
        )
    )


def stage_categories(categories: DataFrame) -> DataFrame:
    return categories.select(CATEGORIES.columns)


def stage_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Set unknown product categories to null, logging a warning with the count if any are found."""
    column = "product_category_name"
    if n_orphans := count_orphans(products, categories, column):
        log.warning(
            "%d products have an unknown category, which becomes null", n_orphans
        )
    return nullify_orphan_keys(products, categories, column, "category_nulled").select(
        PRODUCTS.columns
    )


def stage_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "order_date": purchase_day(),
            "is_delivered": is_delivered(),
            "is_canceled": is_canceled(),
        }
    )


def stage_items(items: DataFrame) -> DataFrame:
    return items.withColumn("item_total", col("price") + col("freight_value"))


def stage_payments(payments: DataFrame) -> DataFrame:
    return payments.withColumn(
        "is_first_payment", col("payment_sequential").eqNullSafe(1)
    )


def stage_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("has_comment", col("review_comment_message").isNotNull())


def _with_normalized_city(df: DataFrame, city_column: str) -> DataFrame:
    """Normalize ``city_column`` and rename it to ``<city_column>_norm``."""
    normalized = df.withColumn(city_column, normalize_text(col(city_column)))
    return normalized.withColumnRenamed(city_column, f"{city_column}_norm")
