"""Build the order and daily fact tables from staged tables.

Items, payments and reviews are each aggregated to one row per order before joining. This avoids
join fan-out, reduces hot keys before the shuffle, and lets all joins share one partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, try_divide, when

from cartloom.functions.orders import delay_days, delivery_days

_ITEM_TOTALS = ("n_items", "items_price_sum", "freight_sum", "order_gross_value")


def compute_item_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count("*").alias("n_items"),
        F.sum("price").alias("items_price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        (F.sum("price") + F.sum("freight_value")).alias("order_gross_value"),
    )


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order. ``first_payment_type`` is null if the sequence starts at 2."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.max(when(col("is_first_payment"), col("payment_type"))).alias(
            "first_payment_type"
        ),
    )


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Compute each order's mean review score and whether any review has a comment.

    The mean is rounded to two decimal places, half away from zero.
    """
    return reviews.groupBy("order_id").agg(
        avg("review_score").cast("decimal(7,2)").alias("review_score_avg"),
        bool_or("has_comment").alias("has_comment"),
    )


def build_order_facts(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    payments: DataFrame | None = None,
) -> DataFrame:
    """Build one row per order with its delivery intervals and totals.

    Item totals default to 0; missing payments or reviews yield nulls. The payment columns are
    omitted if ``payments`` is None, as the daily facts don't need them.
    """
    facts = (
        orders.select(
            "order_id",
            "customer_id",
            "order_date",
            "order_status",
            "is_delivered",
            "is_canceled",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            delivery_days().alias("delivery_time_days"),
            delay_days().alias("delay_vs_estimated_days"),
        )
        .join(compute_item_totals(items), "order_id", "left")
        .fillna(0, _ITEM_TOTALS)
    )
    if payments is not None:
        facts = facts.join(compute_payment_totals(payments), "order_id", "left")
    return facts.join(summarize_reviews(reviews), "order_id", "left")


def build_daily_facts(order_facts: DataFrame) -> DataFrame:
    """Aggregate sales of non-canceled orders and reviews of all orders by purchase date.

    A date with only canceled orders still gets a row, with ``n_orders`` 0 and null sales.
    """
    is_sale = ~col("is_canceled")

    def sum_sales(column: str) -> Column:
        return F.sum(when(is_sale, col(column)))

    def safe_divide(total: Column, count: Column) -> Column:
        return try_divide(total.cast("double"), count)

    gross_revenue = sum_sales("items_price_sum") + sum_sales("freight_sum")
    return order_facts.groupBy("order_date").agg(
        count_if(is_sale).alias("n_orders"),
        gross_revenue.alias("gross_revenue"),
        sum_sales("items_price_sum").alias("items_revenue"),
        sum_sales("freight_sum").alias("freight_revenue"),
        safe_divide(gross_revenue, count_if(is_sale)).alias("avg_order_value"),
        sum_sales("n_items").alias("n_items"),
        safe_divide(F.sum("review_score_avg"), F.count("review_score_avg")).alias(
            "avg_review_score"
        ),
        F.count("review_score_avg").alias("n_reviewed_orders"),
        count_if("has_comment").alias("n_commented_reviews"),
    )
