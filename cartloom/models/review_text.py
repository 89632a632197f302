"""Predict a review's score and sentiment from its message text.

Both tasks use one naive Bayes model over the five scores. The model is a table of per-term counts,
built in a single scan and applied with a join, so the vocabulary size is unbounded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    md5,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from cartloom.functions.orders import SCORES_BY_SENTIMENT
from cartloom.functions.text import words
from cartloom.models.training import new_model_path, compute_training_cutoff
from cartloom.operators.relational import lookup_join
from cartloom.operators.reviews import label_review_sentiment
from cartloom.runtime.scratch import materialize
from cartloom.sources.run_log import Run, RunLog
from cartloom.sources.warehouse import Warehouse

# Strength of the class imbalance correction for sentiment: at 0 the rare neutral class is mostly
# missed, and at 1 it is overpredicted.
CLASS_BALANCING = 0.5
# Pseudocount added to every term, for a score class of average size.
SMOOTHING = 1.0

_SCORES = range(1, 6)
# Sentinel term appended to every message, so its counts are the total reviews per score.
_ANY_TERM = ""


@dataclass(frozen=True)
class ReviewTextModel:
    """Naive Bayes model. ``counts`` holds each ``term``'s document frequencies as ``n_<score>``."""

    counts: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> ReviewTextModel:
        """Learn from the ``review_comment_message`` and ``review_score`` of one or more rows."""
        tokens = examples.withColumn(
            "term", explode(array_append(_extract_terms(), _ANY_TERM))
        )
        score_counts = (
            count_if(col("review_score") == s).alias(f"n_{s}") for s in _SCORES
        )
        return cls(materialize(tokens.groupBy("term").agg(*score_counts)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReviewTextModel:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.counts.write.parquet(path)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add the expected ``predicted_score``, a ``predicted`` class and its ``confidence``."""
        n_reviews = self.counts.filter(col("term") == _ANY_TERM).first()
        priors = {score: n for score in _SCORES if (n := n_reviews[f"n_{score}"])}
        keyed = reviews.withColumn("_message", md5(array_join(_extract_terms(), " ")))
        scored = lookup_join(
            keyed, self._evidence(keyed, list(priors)), "_message"
        ).withColumns(
            {
                f"_odds_{s}": zeroifnull(f"_odds_{s}") + math.log(n)
                for s, n in priors.items()
            }
        )
        max_log_odds = array_max(array(*(f"_odds_{score}" for score in priors)))
        relative_odds = {
            score: exp(col(f"_odds_{score}") - max_log_odds) for score in priors
        }
        probs = {
            score: odds / sum(relative_odds.values())
            for score, odds in relative_odds.items()
        }

        candidates = []
        for name, class_scores in SCORES_BY_SENTIMENT.items():
            if seen_scores := [score for score in class_scores if score in priors]:
                prob = sum(probs[score] for score in seen_scores)
                adjusted = (
                    prob
                    / sum(priors[score] for score in seen_scores) ** CLASS_BALANCING
                )
                candidates.append(
                    struct(adjusted, lit(name).alias("name"), prob.alias("chance"))
                )
        prediction = array_max(array(*candidates))
        expected_score = sum(prob * score for score, prob in probs.items())
        return scored.select(
            *reviews.columns,
            _clamp(expected_score, 1.0, 5.0).alias("predicted_score"),
            prediction["name"].alias("predicted"),
            _clamp(prediction["chance"], 0.0, 1.0).alias("confidence"),
        )

    def _evidence(self, keyed: DataFrame, scores: list[int]) -> DataFrame:
        """Compute the log-likelihood ratio of each distinct ``_message`` under each score.

        Per-score term frequencies are smoothed towards the overall frequency, so rare terms have
        little influence.
        """
        terms = self.counts.filter(col("term") != _ANY_TERM)
        sizes = terms.agg(
            *(zeroifnull(F.sum(f"n_{score}")) + 1 for score in scores)
        ).first()
        doc_freq = sum(col(f"n_{score}") for score in scores)
        prior = SMOOTHING * len(scores)
        log_ratios = [
            F.sum(
                log((col(f"n_{s}") * (sum(sizes) / size) + prior) / (doc_freq + prior))
            )
            for s, size in zip(scores, sizes, strict=True)
        ]
        messages = keyed.select("_message", _extract_terms().alias("terms")).distinct()
        tokens = messages.withColumn("term", explode("terms")).join(terms, "term")
        totals = tokens.groupBy("_message").agg(*log_ratios)
        return totals.toDF("_message", *(f"_odds_{score}" for score in scores))


def train_and_test_sentiment(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Train on the oldest 80% of reviews, save the model, log its F1, and classify the rest."""
    model_name = "review_sentiment"
    held_out, params = _train_and_predict(warehouse, model_name, reviews)
    is_correct = col("predicted") == col("sentiment")

    def f1(sentiment: str) -> Column:
        is_actual = col("sentiment") == sentiment
        is_predicted = col("predicted") == sentiment
        tp = count_if(is_actual & is_predicted)
        return zeroifnull(
            try_divide(2 * tp, count_if(is_actual) + count_if(is_predicted))
        )

    metrics = held_out.agg(
        count("*").alias("n_held_out"),
        avg(is_correct.cast("int")).alias("accuracy"),
        (sum(map(f1, SCORES_BY_SENTIMENT)) / len(SCORES_BY_SENTIMENT)).alias(
            "macro_f1"
        ),
    )
    RunLog(warehouse).record(Run(model_name, params, metrics.first().asDict()))
    return held_out.select("review_id", "sentiment", "predicted", "confidence")


def train_and_test_score(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Train on the oldest 80% of reviews, save the model, log MAE and RMSE, and score the rest."""
    model_name = "review_score"
    held_out, params = _train_and_predict(warehouse, model_name, reviews)
    error = col("predicted_score") - col("review_score")
    metrics = held_out.agg(
        count("*").alias("n_held_out"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )
    RunLog(warehouse).record(Run(model_name, params, metrics.first().asDict()))
    return held_out.select("review_id", "review_score", "predicted_score")


def _train_and_predict(
    warehouse: Warehouse, model_name: str, reviews: DataFrame
) -> tuple[DataFrame, dict]:
    """Train and save a model, then return its held-out predictions and its parameters."""
    unused_columns = ("order_id", "review_comment_title", "review_answer_timestamp")
    examples = materialize(label_review_sentiment(reviews).drop(*unused_columns))
    cutoff = compute_training_cutoff(examples, "review_creation_date")
    if cutoff is None:
        columns = {
            "predicted_score": lit(0.0),
            "predicted": lit(""),
            "confidence": lit(0.0),
        }
        return examples.withColumns(columns), {"n_training": 0}

    is_training = col("review_creation_date") <= cutoff
    n_training = examples.filter(is_training).count()
    model = ReviewTextModel.train(examples.filter(is_training))
    path = new_model_path(warehouse, model_name)
    model.save(path)
    params = {
        "model_path": path,
        "cutoff": cutoff.isoformat(),
        "n_training": n_training,
        "smoothing": SMOOTHING,
        "class_balancing": CLASS_BALANCING,
    }
    held_out = model.predict(examples.filter(~is_training)).drop(
        "review_comment_message"
    )
    return materialize(held_out), params


def _extract_terms() -> Column:
    return array_distinct(words(coalesce("review_comment_message", lit(""))))


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(lit(high), value))
