"""Process the order change feed (CDC), which may contain late, out-of-order and duplicate rows.

Each order's changes are sequenced by ``changed_at``, then ``update_id``, ignoring arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from cartloom.operators.split_window import SplitWindow
from cartloom.schema import ORDERS

CHANGE_ORDER = ("changed_at", "update_id")


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest state of each order, with the timestamp and id of its last change."""
    state = struct(
        *(name for name in ORDERS.columns if name != "order_id"), *CHANGE_ORDER
    )
    latest = max_by(state, struct(*CHANGE_ORDER)).alias("latest")
    return updates.groupBy("order_id").agg(latest).select("order_id", "latest.*")


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses. Each period ends when the next one starts."""
    window = SplitWindow(["order_id"], CHANGE_ORDER)
    changes = window.slice(
        updates.select("order_id", *CHANGE_ORDER, "order_status").distinct()
    )
    starts_period = ~equal_null("order_status", "previous_status")
    numbered = window.running_sums(
        window.previous(changes, "order_status", "previous_status"),
        {"period_no": starts_period.cast("int")},
    )

    # The change that starts a period also closes the previous one, so emit a row for both.
    closes_previous = starts_period & (col("period_no") > 1)
    closing_flags = when(closes_previous, lit([False, True])).otherwise(lit([False]))
    is_closing = col("closes")
    status = when(is_closing, col("previous_status")).otherwise(col("order_status"))
    return (
        numbered.withColumn("closes", explode(closing_flags))
        .groupBy(
            "order_id",
            (col("period_no") - is_closing.cast("int")).cast("int").alias("period_no"),
            status.alias("order_status"),
        )
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.max(when(is_closing, col("changed_at"))).alias("valid_to"),
            count_if(~is_closing).alias("n_updates"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )
