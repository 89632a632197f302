"""Column expressions for the order and review business rules shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, to_date, trunc, when

DELIVERED_STATUS = "delivered"
CANCELED_STATUSES = ("canceled", "unavailable")

SCORES_BY_SENTIMENT = {"negative": (1, 2), "neutral": (3,), "positive": (4, 5)}


def is_delivered() -> Column:
    return col("order_status").eqNullSafe(DELIVERED_STATUS)


def is_canceled() -> Column:
    return coalesce(col("order_status").isin(*CANCELED_STATUSES), lit(False))


def is_completed() -> Column:
    """Return whether the order has delivered status and a non-null delivery timestamp."""
    return is_delivered() & col("order_delivered_customer_date").isNotNull()


def purchase_day() -> Column:
    return to_date("order_purchase_timestamp")


def purchase_month() -> Column:
    return trunc(purchase_day(), "month")


def delivery_day() -> Column:
    return to_date("order_delivered_customer_date")


def delivery_days() -> Column:
    """Return signed calendar days from purchase to delivery; 23:59 to 00:01 counts as one day."""
    return datediff(delivery_day(), purchase_day())


def delay_days() -> Column:
    """Return calendar days from estimated to actual delivery; negative for early deliveries."""
    return datediff(delivery_day(), "order_estimated_delivery_date")


def has_valid_score() -> Column:
    return col("review_score").between(1, 5)


def has_sentiment(label: str) -> Column:
    return col("review_score").isin(*SCORES_BY_SENTIMENT[label])


def sentiment() -> Column:
    """Return the sentiment label for a review score, or null if the score is outside 1 to 5."""
    return coalesce(
        *(when(has_sentiment(label), label) for label in SCORES_BY_SENTIMENT)
    )
