"""Customer behaviour metrics, keyed by ``customer_unique_id`` as ``customer_id`` is per order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    months_between,
    when,
    zeroifnull,
)

from cartloom.functions.orders import is_canceled, purchase_day, purchase_month
from cartloom.operators.sales import compute_order_values


def build_person_features(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build recency, frequency and monetary (RFM) features for each unique customer.

    Recency is relative to the latest purchase date across all orders.
    """
    per_customer_id = (
        orders.join(compute_order_values(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            count_if(is_canceled()).alias("n_canceled_orders"),
            F.sum(when(~is_canceled(), col("gross_value"))).alias("gross_value"),
            F.min(purchase_day()).alias("first_order_date"),
            F.max(purchase_day()).alias("last_order_date"),
        )
    )
    latest_purchase_date = orders.agg(F.max(purchase_day())).scalar()
    return (
        customers.join(per_customer_id, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            count("*").alias("n_customer_ids"),
            zeroifnull(F.sum("n_orders")).alias("n_orders"),
            zeroifnull(F.sum("n_canceled_orders")).alias("n_canceled_orders"),
            zeroifnull(F.sum("gross_value")).cast("decimal(31,2)").alias("gross_value"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
        .withColumn("recency_days", datediff(latest_purchase_date, "last_order_date"))
    )


def build_monthly_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    # The collected set is bounded by the number of months, regardless of a customer's order count.
    active_months = (
        orders.filter(~is_canceled())
        .join(customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(collect_set(purchase_month()).alias("months"))
    )
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        active_months.withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )
