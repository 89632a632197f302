"""Maintain the current orders table from the change data capture (CDC) feed.

Each row stores the version of its last applied change, so merges are idempotent and the result
does not depend on how the feed is batched.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from cartloom.operators.changes import CHANGE_ORDER, get_latest_changes
from cartloom.runtime.scratch import materialize
from cartloom.schema import BIGINT, ORDERS, TIME
from cartloom.sources.warehouse import Warehouse

CURRENT_ORDERS = "current_orders"


def store_orders_snapshot(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Overwrite the table with a snapshot of unversioned rows, which any change supersedes."""
    cdc_defaults = {
        "changed_at": lit(None).cast(TIME),
        "update_id": lit(None).cast(BIGINT),
        "origin": lit("kept"),
    }
    snapshot_df = orders_df.select(ORDERS.columns).withColumns(cdc_defaults)
    warehouse.replace(
        CURRENT_ORDERS, snapshot_df, ORDERS.key, by_month="order_purchase_timestamp"
    )


def merge_changes(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert the changes that are newer than the stored rows, and return the changed orders.

    ``origin`` records an order's state relative to the snapshot: 'inserted', 'updated' or 'kept'.
    Only the purchase-month partitions of changed orders are rewritten.
    """
    version = struct(*CHANGE_ORDER)
    order_ids_df = updates_df.select("order_id").distinct()
    stored_df = warehouse.read(CURRENT_ORDERS).join(
        order_ids_df, "order_id", "left_semi"
    )
    stored_df = stored_df.select("order_id", "origin", version.alias("stored_version"))
    origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    changed_df = materialize(
        get_latest_changes(updates_df)
        .join(stored_df, "order_id", "left")
        .filter(isnull("stored_version.update_id") | (version > col("stored_version")))
        .withColumn("origin", origin)
        .drop("stored_version")
    )
    warehouse.upsert(CURRENT_ORDERS, changed_df, ORDERS.key)
    return changed_df.select(ORDERS.columns)
