"""Build the denormalized order lines table."""

from pyspark.sql import DataFrame

from cartloom.operators.staging import stage_items, stage_orders


def enrich_lines(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Left join each order line to its order, customer, product, category and seller.

    Orders are pre-joined to customers, and products to categories, so the lines are shuffled at
    most three times. Each join reads directly from a shuffle, so Spark can split skewed partitions.
    """
    return (
        stage_items(items)
        .join(sellers, "seller_id", "left")
        .join(
            products.join(categories, "product_category_name", "left"),
            "product_id",
            "left",
        )
        .join(
            stage_orders(orders).join(customers, "customer_id", "left"),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            "item_total",
            "order_status",
            "order_date",
            "customer_unique_id",
            "customer_state",
            "product_category_name",
            "product_weight_g",
            "product_category_name_english",
            "seller_state",
        )
    )
