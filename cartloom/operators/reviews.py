"""Review cleaning and analysis. Reviews and orders have a many-to-many relationship."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
)

from cartloom.functions.orders import delay_days, has_sentiment, is_completed, sentiment
from cartloom.functions.text import words
from cartloom.operators.components import connected_components
from cartloom.operators.facts import summarize_reviews
from cartloom.operators.relational import (
    first_per_key,
    lookup_join,
    descending_time_key,
)
from cartloom.operators.staging import stage_reviews
from cartloom.runtime.scratch import materialize


def compute_order_scores(reviews: DataFrame) -> DataFrame:
    """Return the unrounded mean review score of each reviewed order as ``order_score``."""
    return reviews.groupBy("order_id").agg(avg("review_score").alias("order_score"))


def get_latest_reviews(reviews: DataFrame, key: str) -> DataFrame:
    """Deduplicate to the most recently answered review per ``key`` (review id or order id).

    ``n_records`` is the key's row count before deduplication. Ties go to the lowest order id, then
    to the lowest review id.
    """
    sort_key = struct(
        descending_time_key("review_answer_timestamp"), "order_id", "review_id"
    )
    return first_per_key(reviews, [key], sort_key, count("*").alias("n_records"))


def label_review_sentiment(reviews: DataFrame) -> DataFrame:
    """Return each review's latest record with ``sentiment``, if it has a message and valid score."""
    labelled = get_latest_reviews(reviews, "review_id").withColumn(
        "sentiment", sentiment()
    )
    return labelled.dropna(subset=["review_comment_message", "sentiment"]).drop(
        "n_records"
    )


def count_terms_by_sentiment(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Count negative and positive reviews per term and compute a smoothed ``negative_ratio``."""
    # Add an empty sentinel term to every review, so its counts are the totals over all reviews.
    terms = array_union(words(col("review_comment_message")), array(lit("")))
    counts = materialize(
        label_review_sentiment(reviews)
        .filter(~has_sentiment("neutral"))
        .withColumn("term", explode(terms))
        .groupBy("term")
        .agg(
            count_if(has_sentiment("negative")).alias("n_negative"),
            count_if(has_sentiment("positive")).alias("n_positive"),
        )
    )
    totals = counts.filter(col("term") == "")
    negative_rate, positive_rate = (
        (col(name) + 1) / (totals.agg(F.sum(name)).scalar() + 2)
        for name in ("n_negative", "n_positive")
    )
    is_common = col("n_negative") + col("n_positive") >= min_reviews
    return counts.filter(is_common & (col("term") != "")).withColumn(
        "negative_ratio", negative_rate / positive_rate
    )


def summarize_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review metrics for completed orders by days delivered early or late."""
    score = col("review_score_avg")
    return (
        orders.filter(is_completed())
        .join(summarize_reviews(stage_reviews(reviews)), "order_id", "left")
        .groupBy(delay_days().alias("delay_days"))
        .agg(
            count("*").alias("n_orders"),
            count(score).alias("n_reviewed_orders"),
            try_divide(F.sum(score).cast("double"), count(score)).alias(
                "avg_review_score"
            ),
            avg((score <= 2).cast("int")).alias("negative_share"),
            avg(col("has_comment").cast("int")).alias("commented_share"),
        )
    )


def count_reviews_per_seller_day(
    reviews: DataFrame, order_sellers: DataFrame
) -> DataFrame:
    """Count total and negative reviews of each seller's orders per answer ``day``."""
    per_order = reviews.groupBy(
        "order_id", to_date("review_answer_timestamp").alias("day")
    ).agg(
        count("*").alias("n_reviews"),
        count_if(has_sentiment("negative")).alias("n_negative"),
    )
    per_seller = per_order.join(order_sellers, "order_id")
    return per_seller.groupBy("seller_id", "day").agg(*_review_count_sums())


def find_negative_review_windows(
    seller_days: DataFrame, window_days: int, min_negative: int
) -> DataFrame:
    """Return counts for sellers' sliding windows with at least ``min_negative`` negative reviews.

    Days with too few negative reviews in range are pruned before being exploded into windows.
    """
    max_offset = window_days - 1
    centered_window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-max_offset, max_offset)
    )
    return (
        seller_days.groupBy("seller_id", "day")
        .agg(*_review_count_sums())
        .withColumn("negative_nearby", F.sum("n_negative").over(centered_window))
        .filter(col("negative_nearby") >= min_negative)
        .withColumn(
            "window_start", explode(sequence(date_sub("day", max_offset), "day"))
        )
        .groupBy("seller_id", "window_start")
        .agg(*_review_count_sums())
        .filter(col("n_negative") >= min_negative)
    )


def cluster_reviews_and_orders(reviews: DataFrame) -> DataFrame:
    """Cluster rows into connected components linked by shared review ids and order ids.

    Only orders that share a review enter the graph; every other order is a singleton cluster.
    The cluster id is the smallest order id in the cluster.
    """
    edges = reviews.select("review_id", "order_id")
    shared_reviews = (
        edges.groupBy("review_id")
        .agg(F.min("order_id").alias("first_order_id"), count("*").alias("n_links"))
        .filter(col("n_links") > 1)
    )
    edges = lookup_join(edges, shared_reviews, "review_id")
    is_extra_edge = col("order_id") > col("first_order_id")
    node_components = connected_components(
        edges.filter(is_extra_edge), "order_id", "first_order_id"
    )

    # Count each review under its first order only, so the counts are additive within a cluster.
    per_order = edges.groupBy("order_id").agg(
        (count("*") - count_if(is_extra_edge)).alias("n_reviews")
    )
    components = node_components.withColumnRenamed("node", "order_id")
    orders = materialize(per_order.join(components, "order_id", "left"))
    connected_orders = orders.filter(isnotnull("component"))
    clusters = connected_orders.groupBy("component").agg(
        F.min("order_id").alias("cluster_id"),
        count("*").alias("n_orders"),
        F.sum("n_reviews").alias("n_reviews"),
    )
    singletons = orders.filter(isnull("component")).withColumns(
        {"cluster_id": col("order_id"), "n_orders": lit(1)}
    )
    clustered = lookup_join(
        connected_orders.drop("n_reviews"), clusters, "component"
    ).unionByName(singletons)
    return reviews.join(clustered, "order_id").select(
        "review_id", "order_id", "cluster_id", "n_orders", "n_reviews"
    )


def _review_count_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_reviews", "n_negative")]
