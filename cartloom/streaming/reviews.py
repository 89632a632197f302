"""Streaming jobs for reviews."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, to_date
from pyspark.sql.streaming import DataStreamWriter

from cartloom.functions.orders import (
    SCORES_BY_SENTIMENT,
    delay_days,
    has_sentiment,
    has_valid_score,
)
from cartloom.operators.calendar import dates_around
from cartloom.operators.reviews import (
    find_negative_review_windows,
    count_reviews_per_seller_day,
)
from cartloom.runtime.scratch import materialized
from cartloom.runtime.threads import map_concurrently
from cartloom.sources.warehouse import MicroBatch, Warehouse
from cartloom.streaming.lookups import StaticLookup
from cartloom.streaming.plumbing import create_overwrite_writer, create_batch_writer
from cartloom.streaming.repeats import drop_repeats

DAILY_REVIEW_SCORES = "daily_review_scores"
SELLER_ALERTS = "seller_alerts"
REVIEWED_ORDERS = "reviewed_orders"

_SELLER_DAYS = "seller_alerts_daily_counts"
_SEEN_ORDERS = "reviewed_orders_seen_orders"
_SEEN_REVIEWS = "reviewed_orders_seen_reviews"
_PURCHASE_TIME_COLUMN = "order_purchase_timestamp"
_ANSWER_TIME_COLUMN = "review_answer_timestamp"


def daily_review_scores(warehouse: Warehouse, reviews: DataFrame) -> DataStreamWriter:
    """Maintain counts and the average score of deduplicated reviews by answer date."""
    daily_scores_df = (
        reviews.filter(has_valid_score())
        .select("review_id", _ANSWER_TIME_COLUMN, "review_score")
        .transform(drop_repeats)
        .groupBy(to_date(_ANSWER_TIME_COLUMN).alias("answer_date"))
        .agg(
            count("*").alias("n_reviews"),
            *(
                count_if(has_sentiment(name)).alias(f"n_{name}")
                for name in SCORES_BY_SENTIMENT
            ),
            avg("review_score").alias("avg_score"),
        )
    )
    return create_overwrite_writer(daily_scores_df, warehouse, DAILY_REVIEW_SCORES)


def seller_alerts(
    warehouse: Warehouse,
    reviews: DataFrame,
    items: DataFrame,
    window_days: int = 7,
    min_negative: int = 2,
) -> DataStreamWriter:
    """Maintain alerts for sellers with mostly negative reviews in a sliding window.

    A late review can raise or retract an alert for a past window. To avoid unbounded streaming
    state, each batch appends its daily counts per seller to a table, and the affected windows are
    recomputed from that table. ``items`` is static and is read once.
    """
    counts_ddl = "n_reviews bigint, n_negative bigint"
    warehouse.create(
        _SELLER_DAYS, f"seller_id string, day date, {counts_ddl}", by_month="day"
    )
    warehouse.create(
        SELLER_ALERTS,
        f"seller_id string, window_start date, {counts_ddl}",
        by_month="window_start",
    )
    order_sellers_df = items.select("order_id", "seller_id").distinct()
    seller_lookup = StaticLookup(
        warehouse, "order_sellers", order_sellers_df, "order_id"
    )
    max_offset_days = window_days - 1
    should_clear_alert = 2 * col("n_negative") <= col("n_reviews")

    def recompute_affected_windows(new_counts_df: DataFrame) -> DataFrame:
        """Recompute affected windows. Counts only grow, so those with alerts still meet ``min_negative``."""
        daily_counts_df = warehouse.read_around(
            _SELLER_DAYS, new_counts_df.select("day"), max_offset_days, max_offset_days
        )
        seller_days_df = daily_counts_df.join(new_counts_df, "seller_id", "left_semi")
        windows_df = find_negative_review_windows(
            seller_days_df, window_days, min_negative
        )
        affected_starts_df = dates_around(
            new_counts_df.select("day"), max_offset_days, 0
        ).toDF("window_start")
        return windows_df.join(affected_starts_df, "window_start", "left_semi")

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        spark = warehouse.spark
        with (
            materialized(df, spark) as batch_df,
            materialized(
                count_reviews_per_seller_day(
                    batch_df, seller_lookup.rows_for(batch_df)
                ),
                spark,
            ) as new_counts_df,
        ):
            warehouse.append_batch(_SELLER_DAYS, new_counts_df, batch)
            with materialized(
                recompute_affected_windows(new_counts_df), spark
            ) as changed_df:
                warehouse.upsert(
                    SELLER_ALERTS,
                    changed_df,
                    ["seller_id", "window_start"],
                    should_clear_alert,
                )

    scores_df = reviews.filter(has_valid_score()).select(
        "order_id", _ANSWER_TIME_COLUMN, "review_score"
    )
    return create_batch_writer(
        scores_df, warehouse, SELLER_ALERTS, "append", process_batch
    )


def reviewed_orders(
    warehouse: Warehouse, orders: DataFrame, reviews: DataFrame, max_days: int = 30
) -> DataStreamWriter:
    """Join orders to reviews answered within ``max_days`` of purchase, and append the matches.

    Either side may arrive arbitrarily late. A stream-stream join would keep all rows in state
    indefinitely and send all reviews for a hot key to one task. Instead, previously seen rows are
    stored in tables partitioned by month. Each batch reads only the partitions it can match and
    uses a regular batch join, in which Spark can split skewed keys.
    """
    orders = orders.select(
        "order_id", _PURCHASE_TIME_COLUMN, (delay_days() > 0).alias("delivered_late")
    )
    reviews = reviews.select(
        "order_id", "review_id", _ANSWER_TIME_COLUMN, "review_score"
    )

    def join_within_interval(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        deadline = col(_PURCHASE_TIME_COLUMN) + timedelta(days=max_days)
        is_within_interval = col(_ANSWER_TIME_COLUMN).between(
            col(_PURCHASE_TIME_COLUMN), deadline
        )
        matched_df = reviews_df.join(orders_df, "order_id").filter(is_within_interval)
        return matched_df.select(
            "order_id",
            "review_id",
            _PURCHASE_TIME_COLUMN,
            _ANSWER_TIME_COLUMN,
            "review_score",
            "delivered_late",
        )

    def join_new_records(
        new_orders_df: DataFrame, new_reviews_df: DataFrame
    ) -> DataFrame:
        answer_times_df = new_reviews_df.select(_ANSWER_TIME_COLUMN)
        purchase_times_df = new_orders_df.select(_PURCHASE_TIME_COLUMN)
        candidate_orders_df = warehouse.read_around(
            _SEEN_ORDERS, answer_times_df, max_days, 0
        ).union(new_orders_df)
        seen_reviews_df = warehouse.read_around(
            _SEEN_REVIEWS, purchase_times_df, 0, max_days
        )
        return join_within_interval(candidate_orders_df, new_reviews_df).union(
            join_within_interval(new_orders_df, seen_reviews_df)
        )

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        with materialized(df, warehouse.spark) as batch_df:
            new_orders_df = batch_df.filter(isnotnull(_PURCHASE_TIME_COLUMN)).select(
                orders.columns
            )
            new_reviews_df = batch_df.filter(isnotnull(_ANSWER_TIME_COLUMN)).select(
                reviews.columns
            )
            # Commit the matches first, so the state tables never contain the batch being joined.
            warehouse.append_batch(
                REVIEWED_ORDERS, join_new_records(new_orders_df, new_reviews_df), batch
            )
            state_updates = [
                (_SEEN_ORDERS, new_orders_df),
                (_SEEN_REVIEWS, new_reviews_df),
            ]
            append = partial(warehouse.append_batch, batch=batch)
            map_concurrently(
                warehouse.spark, lambda update: append(*update), state_updates
            )

    warehouse.create_like(_SEEN_ORDERS, orders, by_month=_PURCHASE_TIME_COLUMN)
    warehouse.create_like(_SEEN_REVIEWS, reviews, by_month=_ANSWER_TIME_COLUMN)
    warehouse.create_like(REVIEWED_ORDERS, join_within_interval(orders, reviews))
    events_df = orders.unionByName(reviews, allowMissingColumns=True)
    return create_batch_writer(
        events_df, warehouse, REVIEWED_ORDERS, "append", process_batch
    )
