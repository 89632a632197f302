"""Streaming jobs for orders and order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cartloom.functions.orders import is_canceled, purchase_day
from cartloom.operators.changes import CHANGE_ORDER
from cartloom.operators.facts import compute_item_totals
from cartloom.operators.staging import stage_items
from cartloom.runtime.scratch import materialized
from cartloom.sources.warehouse import MicroBatch, Warehouse
from cartloom.streaming.lookups import StaticLookup
from cartloom.streaming.plumbing import create_batch_writer
from cartloom.streaming.repeats import drop_repeats

DAILY_SALES = "daily_sales"
ORDER_STATES = "order_states"


def daily_sales(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame
) -> DataStreamWriter:
    """Maintain order counts and revenue by purchase date, including late-arriving orders.

    ``items`` is static and is read once to compute order totals. Each batch looks up the totals
    for its orders and adds them to the target table, which has one row per day.
    """
    metric_columns = ["n_orders", "n_canceled_orders", "n_items", "gross_revenue"]
    warehouse.create(
        DAILY_SALES,
        "order_date date, n_orders bigint, n_canceled_orders bigint, n_items bigint, "
        "gross_revenue decimal(31,2)",
    )
    order_totals_df = compute_item_totals(stage_items(items)).select(
        "order_id", "n_items", "order_gross_value"
    )
    totals_lookup = StaticLookup(warehouse, "order_totals", order_totals_df, "order_id")
    is_sale = ~col("canceled")

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        if warehouse.has_batch(DAILY_SALES, batch):
            return
        with materialized(df, warehouse.spark) as batch_df:
            increments_df = batch_df.join(
                totals_lookup.rows_for(batch_df), "order_id", "left"
            ).select(
                "order_date",
                is_sale.cast("bigint"),
                (~is_sale).cast("bigint"),
                when(is_sale, zeroifnull("n_items")),
                when(is_sale, zeroifnull("order_gross_value")),
            )
            existing_df = warehouse.read(DAILY_SALES)
            sums = [
                F.sum(name).cast(existing_df.schema[name].dataType).alias(name)
                for name in metric_columns
            ]
            daily_totals_df = (
                existing_df.union(increments_df).groupBy("order_date").agg(*sums)
            )
            warehouse.replace(DAILY_SALES, daily_totals_df, batch=batch)

    orders = orders.select(
        "order_id", purchase_day().alias("order_date"), is_canceled().alias("canceled")
    )
    return create_batch_writer(orders, warehouse, DAILY_SALES, "append", process_batch)


def order_states(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Maintain each order's latest status, update count and late update count.

    Updates are deduplicated by ``update_id``. The latest is selected with ``max``, which is
    independent of arrival order and partially aggregated before the shuffle, avoiding skew. Each
    batch appends only the changed states; reads return the latest record for each order.
    """
    is_late = col("received_at") > col("changed_at") + expr("interval 24 hours")
    states_df = (
        updates.select(
            "order_id", *CHANGE_ORDER, "order_status", is_late.alias("is_late")
        )
        .transform(drop_repeats, ["update_id"])
        .groupBy("order_id")
        .agg(
            F.max(struct(*CHANGE_ORDER, "order_status")).alias("latest"),
            count("*").alias("n_updates"),
            count_if("is_late").alias("n_late_updates"),
        )
        .select(
            "order_id",
            "latest.order_status",
            col("latest.changed_at").alias("last_changed_at"),
            col("latest.update_id").alias("last_update_id"),
            "n_updates",
            "n_late_updates",
        )
    )
    warehouse.create_like(ORDER_STATES, states_df, newest_per=["order_id", "n_updates"])

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        # Materialize even committed batches: Spark only updates its state when rows are computed.
        with materialized(df, warehouse.spark) as changed_df:
            warehouse.append_batch(ORDER_STATES, changed_df, batch)

    return create_batch_writer(
        states_df, warehouse, ORDER_STATES, "update", process_batch
    )
