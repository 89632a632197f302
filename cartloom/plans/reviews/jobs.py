"""Jobs that clean reviews, relate them to deliveries and train models on their text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartloom.models import review_text, topics
from cartloom.operators import reviews
from cartloom.operators.relational import union_all
from cartloom.schema import ORDERS, REVIEWS
from cartloom.sources.exports import read_export, read_exports
from cartloom.sources.warehouse import Warehouse


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews separately by ``review_id`` and ``order_id`` and union the results."""
    reviews_df = read_export(spark, data_dir, REVIEWS)
    return union_all(
        reviews.get_latest_reviews(reviews_df, key).select(
            lit(key).alias("kept_per"), "*"
        )
        for key in ("review_id", "order_id")
    )


def review_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders and reviews linked by shared IDs to show the extent of duplication."""
    return reviews.cluster_reviews_and_orders(read_export(spark, data_dir, REVIEWS))


def review_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review models' training set: reviews with a message, labeled by sentiment."""
    return reviews.label_review_sentiment(read_export(spark, data_dir, REVIEWS)).select(
        "review_id", "order_id", "review_score", "review_comment_message", "sentiment"
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores and comments by how many days early or late the order arrived."""
    return reviews.summarize_scores_by_delay(
        *read_exports(spark, data_dir, ORDERS, REVIEWS)
    )


def review_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms associated with negative and positive reviews."""
    return reviews.count_terms_by_sentiment(read_export(spark, data_dir, REVIEWS))


def classify_review_sentiment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a sentiment classifier and return predictions for the most recent reviews."""
    reviews_df = read_export(spark, data_dir, REVIEWS)
    return review_text.train_and_test_sentiment(Warehouse(spark, target), reviews_df)


def predict_review_score(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a text-based review score model and apply it to the most recent reviews."""
    reviews_df = read_export(spark, data_dir, REVIEWS)
    return review_text.train_and_test_score(Warehouse(spark, target), reviews_df)


def review_topics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a topic model and return each topic's top terms, share of reviews and mean score."""
    return topics.discover_topics(
        Warehouse(spark, target), read_export(spark, data_dir, REVIEWS)
    )
