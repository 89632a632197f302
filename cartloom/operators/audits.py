"""Consistency checks for order records that pass every constraint but contradict each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from cartloom.functions.orders import is_delivered


def find_unreconciled_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payments don't exactly match their line items, each with a ``finding``.

    The order ids of orphaned line items and payments are also reported.
    """
    charges = items.select(
        "order_id", (col("price") + col("freight_value")).alias("charge")
    )
    order_totals = (
        charges.unionByName(
            payments.select("order_id", "payment_value"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(F.sum("charge").alias("billed"), F.sum("payment_value").alias("paid"))
    )
    finding = (
        when(isnull("order_status"), "unknown_order")
        .when(isnull("billed"), "no_lines")
        .when(isnull("paid"), "no_payments")
        .when(col("difference") > 0, "overpaid")
        .when(col("difference") < 0, "underpaid")
    )
    return (
        orders.select("order_id", "order_status")
        .join(order_totals, "order_id", "full")
        .withColumn("difference", zeroifnull("paid") - zeroifnull("billed"))
        .withColumn("finding", finding)
        .filter(isnotnull("finding"))
    )


def find_timeline_issues(orders: DataFrame) -> DataFrame:
    """Find timestamps that are out of sequence or inconsistent with the order status.

    Returns one row per order and ``issue``.
    """
    purchased = col("order_purchase_timestamp")
    approved = col("order_approved_at")
    shipped = col("order_delivered_carrier_date")
    delivered = col("order_delivered_customer_date")
    checks = {
        "approved_before_purchase": approved < purchased,
        "carrier_before_approval": shipped < approved,
        "delivered_before_carrier": delivered < shipped,
        "delivered_before_purchase": delivered < purchased,
        "delivered_without_time": is_delivered() & delivered.isNull(),
        "time_without_delivered": ~is_delivered() & delivered.isNotNull(),
    }
    issues = array(*(when(condition, issue) for issue, condition in checks.items()))
    flagged = orders.select("order_id", explode(issues).alias("issue"), "order_status")
    return flagged.filter(isnotnull("issue"))
