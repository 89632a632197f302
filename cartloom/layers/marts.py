"""The mart layer, in dependency order: ``fact_orders``, ``fact_daily_orders`` and ``dim_date``.

A mart is published only if its primary key is valid; otherwise the previous version is retained.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from cartloom.operators.calendar import build_calendar_dimension
from cartloom.operators.facts import build_daily_facts, build_order_facts
from cartloom.operators.integrity import validate_primary_key
from cartloom.operators.relational import union_all
from cartloom.runtime.scratch import materialize
from cartloom.runtime.session import recommended_settings
from cartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FACT_ORDERS = "fact_orders"
FACT_DAILY_ORDERS = "fact_daily_orders"
DIM_DATE = "dim_date"

# The staging tables that the marts are built from, in ``build_order_facts`` argument order.
MART_INPUTS = ("stg_orders", "stg_items", "stg_reviews", "stg_payments")


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild the three marts from the warehouse's staging layer."""
    store_marts(warehouse, build_order_facts(*map(warehouse.read, MART_INPUTS)))


def store_marts(warehouse: Warehouse, facts_df: DataFrame) -> None:
    """Overwrite the three marts with ``facts_df`` and its derived tables, in dependency order."""
    stored_facts_df = store_order_facts(warehouse, facts_df)
    stored_daily_df = store_daily_facts(warehouse, build_daily_facts(stored_facts_df))
    store_date_dimension(warehouse, stored_daily_df)


def store_order_facts(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Overwrite ``fact_orders``, partitioned by month so refreshes rewrite only affected months."""
    facts_df = facts_df.withColumn(
        "review_score_avg", col("review_score_avg").cast("decimal(5,2)")
    )
    return _store_mart(
        warehouse, FACT_ORDERS, facts_df, "order_id", by_month="order_date"
    )


def store_daily_facts(warehouse: Warehouse, daily_df: DataFrame) -> DataFrame:
    return _store_mart(warehouse, FACT_DAILY_ORDERS, daily_df, "order_date")


def store_date_dimension(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Overwrite ``dim_date`` with a calendar covering the ``order_date`` range of ``df``."""
    return _store_mart(
        warehouse, DIM_DATE, build_calendar_dimension(df, "order_date"), "date"
    )


def refresh_marts(
    warehouse: Warehouse,
    changed_orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Incrementally refresh the marts with new and changed orders, and return the affected dates.

    All inputs use the staging schemas; ``changed_orders`` has one row per order. Only those
    orders' facts and the daily aggregates for their old and new dates are recomputed.
    ``fact_orders`` is the only record of the old dates, so it is published last to make an
    interrupted refresh safe to retry.
    """
    orders_df = materialize(changed_orders)
    validate_primary_key(orders_df, ["order_id"], "the changed orders")
    child_dfs = (
        df.join(orders_df, "order_id", "left_semi") for df in (items, reviews, payments)
    )
    with recommended_settings(warehouse.spark):
        changed_facts_df = materialize(build_order_facts(orders_df, *child_dfs))

    stored_facts_df = warehouse.read(FACT_ORDERS)
    old_and_new_df = stored_facts_df.join(
        changed_facts_df, "order_id", "left_semi"
    ).unionByName(changed_facts_df)
    affected_dates_df = materialize(old_and_new_df.select("order_date").distinct())
    unchanged_facts_df = (
        warehouse.read_around(FACT_ORDERS, affected_dates_df)
        .join(affected_dates_df, "order_date", "left_semi")
        .join(changed_facts_df, "order_id", "left_anti")
    )
    unchanged_daily_df = warehouse.read(FACT_DAILY_ORDERS).join(
        affected_dates_df, "order_date", "left_anti"
    )
    recomputed_df = build_daily_facts(unchanged_facts_df.unionByName(changed_facts_df))

    store_date_dimension(
        warehouse,
        store_daily_facts(warehouse, unchanged_daily_df.unionByName(recomputed_df)),
    )
    warehouse.upsert(FACT_ORDERS, changed_facts_df, ["order_id"])
    return affected_dates_df


def describe_marts(warehouse: Warehouse) -> DataFrame:
    """Return each mart's row count, date range and revenue, to check cross-mart consistency."""
    order_revenue = when(~col("is_canceled"), col("order_gross_value"))
    marts = [
        (FACT_ORDERS, "order_date", zeroifnull(F.sum(order_revenue))),
        (FACT_DAILY_ORDERS, "order_date", zeroifnull(F.sum("gross_revenue"))),
        (DIM_DATE, "date", lit(None)),
    ]
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            revenue.cast("decimal(31,2)").alias("gross_revenue"),
        )
        for name, date_col, revenue in marts
    )


def _store_mart(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    key_col: str,
    by_month: str | None = None,
) -> DataFrame:
    stored_df = warehouse.replace(name, df, [key_col], by_month)
    if log.isEnabledFor(logging.INFO):
        log.info("built %s with %d rows", name, stored_df.count())
    return stored_df
