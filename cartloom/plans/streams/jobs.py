"""Jobs that backfill a stream from the exports and return its output table.

When rerun with the same ``target``, a job resumes from its checkpoint and processes only the files
added to the stream's input directory since the previous run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartloom.schema import CSV_RECORDS, ITEMS, ORDER_UPDATES, ORDERS, REVIEWS, Table
from cartloom.sources.exports import read_export
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming import ingest, orders, reviews
from cartloom.streaming.plumbing import Stream, backfill


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse incoming CSV records into typed rows and count accepted and quarantined per file."""
    warehouse = _backfill_warehouse(
        spark, data_dir, target, ingest.ingest_records, CSV_RECORDS
    )
    return ingest.summarize_ingestion(warehouse)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update daily order counts and revenue as orders arrive."""
    stream = partial(orders.daily_sales, items=read_export(spark, data_dir, ITEMS))
    return _backfill_warehouse(spark, data_dir, target, stream, ORDERS).read(
        orders.DAILY_SALES
    )


def stream_order_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track each order's current status, handling duplicate and out-of-order change events."""
    warehouse = _backfill_warehouse(
        spark, data_dir, target, orders.order_states, ORDER_UPDATES
    )
    return warehouse.read(orders.ORDER_STATES)


def stream_review_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute daily review counts and mean score, deduplicating reviews shared across orders."""
    warehouse = _backfill_warehouse(
        spark, data_dir, target, reviews.daily_review_scores, REVIEWS
    )
    return warehouse.read(reviews.DAILY_REVIEW_SCORES)


def stream_orders_with_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join orders to reviews answered within 30 days, regardless of which arrives first."""
    warehouse = _backfill_warehouse(
        spark, data_dir, target, reviews.reviewed_orders, ORDERS, REVIEWS
    )
    return warehouse.read(reviews.REVIEWED_ORDERS)


def stream_seller_review_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the sellers and one-week sliding windows in which most reviews are negative."""
    stream = partial(reviews.seller_alerts, items=read_export(spark, data_dir, ITEMS))
    return _backfill_warehouse(spark, data_dir, target, stream, REVIEWS).read(
        reviews.SELLER_ALERTS
    )


def _backfill_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    stream: Stream,
    *tables: Table
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    backfill(
        warehouse,
        {table: read_export(spark, data_dir, table) for table in tables},
        stream,
    )
    return warehouse
