"""Delivery performance metrics for sellers and routes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from cartloom.functions.orders import (
    delay_days,
    delivery_day,
    delivery_days,
    is_canceled,
    is_completed,
    purchase_day,
)
from cartloom.operators.calendar import date_span
from cartloom.operators.relational import exact_percentiles
from cartloom.operators.reviews import compute_order_scores
from cartloom.operators.split_window import SplitWindow


def build_seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate orders, cancellations, sales, late shipments and mean review score per seller.

    An order with items from multiple sellers counts once for each seller.
    """
    is_sale = ~is_canceled()
    is_late = col("order_delivered_carrier_date") > col("shipping_limit_date")
    per_order = (
        items.join(orders, "order_id")
        .groupBy("order_id", "seller_id")
        .agg(
            bool_or(is_canceled()).alias("is_canceled"),
            count_if(is_sale).alias("n_items"),
            F.sum(when(is_sale, col("price"))).alias("items_revenue"),
            count_if(is_sale & is_late).alias("n_late_items"),
        )
        .join(compute_order_scores(reviews), "order_id", "left")
    )
    totals = {
        "n_orders": count("*"),
        "n_canceled_orders": count_if("is_canceled"),
        "n_items": F.sum("n_items"),
        "items_revenue": F.sum("items_revenue").cast("decimal(20,2)"),
        "n_late_items": F.sum("n_late_items"),
        "n_reviewed_orders": count("order_score"),
    }
    per_seller = per_order.groupBy("seller_id").agg(
        *(total.alias(name) for name, total in totals.items()),
        avg("order_score").alias("avg_review_score"),
    )
    return (
        sellers.select("seller_id")
        .join(per_seller, "seller_id", "left")
        .fillna(0, list(totals))
    )


def summarize_delivery_by_route(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize delivery time and late rate of completed orders by seller and customer state.

    Percentiles are exact and computed from each route's histogram of delivery days.
    """
    route_cols = ["seller_state", "customer_state"]
    origins = items.join(sellers, "seller_id").select("order_id", "seller_state")
    deliveries = (
        orders.filter(is_completed())
        .join(customers, "customer_id")
        .select(
            "order_id",
            "customer_state",
            delivery_days().alias("days"),
            (delay_days() > 0).alias("is_late"),
        )
    )
    histogram = (
        origins.join(deliveries, "order_id")
        .distinct()
        .groupBy(*route_cols, "days")
        .agg(count("*").alias("n"), count_if("is_late").alias("n_late"))
    )
    return exact_percentiles(
        histogram,
        route_cols,
        "days",
        "n",
        {"median_days": 50, "p90_days": 90},
        F.sum("n").alias("n_orders"),
        (F.sum(col("days") * col("n")) / F.sum("n")).alias("avg_days"),
        (F.sum("n_late") / F.sum("n")).alias("late_share"),
    ).select(
        *route_cols, "n_orders", "avg_days", "median_days", "p90_days", "late_share"
    )


def compute_open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders for each day from the first purchase to the last.

    Each order emits +1 when it becomes open or overdue and -1 on delivery. A running sum of these
    daily deltas avoids exploding to one row per order per open day.
    """
    first_overdue_day = greatest(
        purchase_day(), date_add("order_estimated_delivery_date", 1)
    )
    start_dates = {"n_open": purchase_day(), "n_overdue": first_overdue_day}
    events = [
        struct(
            lit(measure).alias("measure"), date.alias("date"), lit(delta).alias("step")
        )
        for measure, start_date in start_dates.items()
        for date, delta in (
            (start_date, 1),
            (_clip_lower(delivery_day(), start_date), -1),
        )
    ]
    deltas = orders.filter(~is_canceled()).select(inline(array(*events))).dropna()
    date_spine = (
        date_span(orders, purchase_day())
        .select(explode("dates").alias("date"))
        .withColumns({"step": lit(0), "listed": lit(True)})
        .withColumn("measure", explode(lit(list(start_dates))))
    )
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("measure", "date")
        .agg(F.sum("step").alias("step"), bool_or("listed").alias("listed"))
        .withColumn(
            "level", F.sum("step").over(Window.partitionBy("measure").orderBy("date"))
        )
        .filter("listed")
        .groupBy("date")
        .pivot("measure", list(start_dates))
        .sum("level")
    )


def compute_seller_history_at_purchase(
    items: DataFrame, orders: DataFrame, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """Compute point-in-time delivery metrics for each order and seller.

    The metrics cover the seller's other deliveries in the ``lookback`` window before the purchase.
    Joining purchases to deliveries would be quadratic in a seller's order count. Instead, each
    delivery emits events on entering and leaving the window, and each purchase uses the seller's
    running sums as of its timestamp. Large sellers are split across tasks to mitigate skew.
    """
    purchased = col("order_purchase_timestamp")
    delivered = col("order_delivered_customer_date")
    metrics = {
        "orders": lit(1),
        "late": (delay_days() > 0).cast("int"),
        "days": delivery_days(),
    }

    def build_event(timestamp: Column, delta: int, include: Column) -> Column:
        return struct(
            timestamp.alias("at"),
            lit(delta).alias("step"),
            *(
                when(include, value).otherwise(0).alias(name)
                for name, value in metrics.items()
            ),
        )

    # With out-of-order timestamps, an order can fall in its own window and must be subtracted.
    in_own_window = (
        is_completed() & (delivered < purchased) & (purchased <= delivered + lookback)
    )
    events = array(
        build_event(purchased, 0, in_own_window),
        when(is_completed(), build_event(delivered, 1, lit(True))),
        when(is_completed(), build_event(delivered + lookback, -1, lit(True))),
    )
    # Purchases sort before window entry and exit events with the same timestamp.
    seller_window = SplitWindow(["seller_id"], ["at", "is_change", "order_id"])
    sliced_events = seller_window.slice(
        items.select("order_id", "seller_id")
        .repartition("order_id")
        .distinct()
        .join(orders, "order_id")
        .select("order_id", "seller_id", inline(events))
        .filter(isnotnull("at"))
        .withColumn("is_change", col("step") != 0)
    )
    deltas = {f"sum_{name}": col("step") * col(name) for name in metrics}
    prior_totals = {name: col(f"sum_{name}") - col(name) for name in metrics}
    return (
        seller_window.running_sums(sliced_events, deltas)
        .filter(~col("is_change"))
        .select(
            "order_id",
            "seller_id",
            prior_totals["orders"].alias("n_prior_orders"),
            prior_totals["late"].alias("n_prior_late"),
            try_divide(prior_totals["days"], prior_totals["orders"]).alias(
                "avg_prior_days"
            ),
        )
    )


def _clip_lower(date: Column, min_date: Column) -> Column:
    """Clip ``date`` to a lower bound of ``min_date``. Unlike ``greatest``, this preserves nulls."""
    return when(date < min_date, min_date).otherwise(date)
