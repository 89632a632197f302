"""Jobs that apply the ``order_updates`` change feed to stored tables or summarize it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartloom.layers import current_orders, marts
from cartloom.layers.staging import build_staging_table
from cartloom.operators.changes import get_latest_changes, build_status_history
from cartloom.operators.facts import build_order_facts
from cartloom.operators.staging import stage_orders
from cartloom.runtime.scratch import materialize
from cartloom.schema import ORDER_UPDATES, ORDERS
from cartloom.sources.exports import read_export
from cartloom.sources.warehouse import Warehouse


def upsert_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into the orders table, seeded from the export, and return all rows."""
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(current_orders.CURRENT_ORDERS):
        current_orders.store_orders_snapshot(
            warehouse, read_export(spark, data_dir, ORDERS)
        )
    current_orders.merge_changes(warehouse, read_export(spark, data_dir, ORDER_UPDATES))
    return warehouse.read(current_orders.CURRENT_ORDERS).select(
        *ORDERS.columns, col("update_id").alias("last_update_id"), "origin"
    )


def refresh_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to the marts and return the daily facts with affected dates flagged.

    If the marts don't exist in ``target``, they are first built from the exports. The flag depends
    only on the exports and the feed, so rerunning the refresh returns the same rows.
    """
    warehouse = Warehouse(spark, target)
    read_raw = partial(read_export, spark, data_dir)
    orders, *child_tables = (
        build_staging_table(name, read_raw) for name in marts.MART_INPUTS
    )
    if not warehouse.exists(marts.DIM_DATE):
        marts.store_marts(warehouse, build_order_facts(orders, *child_tables))

    changed_orders = materialize(
        stage_orders(get_latest_changes(read_raw(ORDER_UPDATES)))
    )
    marts.refresh_marts(warehouse, changed_orders, *child_tables)
    original_dates = orders.join(changed_orders, "order_id", "left_semi").select(
        "order_date"
    )
    affected_dates = original_dates.union(
        changed_orders.select("order_date")
    ).distinct()
    return (
        warehouse.read(marts.FACT_DAILY_ORDERS)
        .join(affected_dates.withColumn("refreshed", lit(True)), "order_date", "left")
        .fillna(False, "refreshed")
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals that each order spent in each status."""
    return build_status_history(read_export(spark, data_dir, ORDER_UPDATES))
