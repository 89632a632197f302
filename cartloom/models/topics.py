"""Topic modelling of reviews based on word co-occurrence.

On an unfiltered vocabulary, review topics mostly reflect sentiment. The vocabulary therefore
excludes words whose frequency depends on the score, along with very common and very rare words.
This needs no stop word list and works in any language.

Topics are the leading eigenvectors of the word co-occurrence matrix, rotated to make their loadings
sparse (Rohe and Zeng, 2023). The eigengap determines the number of topics. Neither the vocabulary
size nor the number of topics is capped.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cartloom.functions.orders import has_valid_score
from cartloom.functions.text import words
from cartloom.models.word_space import compute_word_embeddings, matrix_sum, times
from cartloom.operators.relational import empty_frame
from cartloom.operators.reviews import get_latest_reviews
from cartloom.runtime.scratch import materialize
from cartloom.runtime.shipping import runs_in_tasks
from cartloom.sources.run_log import Run, RunLog
from cartloom.sources.warehouse import Warehouse

MODEL_NAME = "review_topics"
TOPIC_WORDS = "review_topic_words"

_SCORES = range(1, 6)
_MIN_DOC_FREQ = 5
_MAX_DOC_FREQ_RATIO = 0.25
# Chi-square per occurrence, in excess of chance, at which a word is excluded as a sentiment word.
_MAX_SCORE_DEPENDENCE = 0.25
_ROTATION_TOLERANCE = 1e-3


def discover_topics(
    warehouse: Warehouse,
    reviews: DataFrame,
    n_topics: int | None = None,
    n_top_words: int = 10,
    min_strength: float = 0.25,
) -> DataFrame:
    """Fit topics and return each one's ``top_words``, review count, review share and mean score.

    Each review with a message is counted once; reviews without a topic word get a null topic.
    If ``n_topics`` is omitted, a topic must reach ``min_strength`` relative to the strongest one.
    Word weights are written to a table for ``assign_dominant_topics``, and the run is logged.
    """
    documents = materialize(
        get_latest_reviews(reviews, "review_id")
        .filter(isnotnull("review_comment_message"))
        .select(
            "review_id",
            when(has_valid_score(), col("review_score")).alias("review_score"),
            array_distinct(words(col("review_comment_message"))).alias("words"),
        )
    )
    tokens = materialize(
        _get_cooccurring_words(documents, _build_vocabulary(documents))
    )
    topic_words = warehouse.replace(
        TOPIC_WORDS, _assign_words_to_topics(tokens, n_topics, min_strength)
    )
    topic_stats = materialize(
        assign_dominant_topics(documents, topic_words)
        .groupBy("topic")
        .agg(count("*").alias("n_reviews"), avg("review_score").alias("avg_score"))
    )
    n_documents = documents.count()
    counts = topic_words.agg(count("*"), count_distinct("topic")).toDF(
        "n_words", "n_topics"
    )
    params = {"n_topics": n_topics, "min_strength": min_strength}
    metrics = {"n_reviews": n_documents} | counts.first().asDict()
    RunLog(warehouse).record(Run(MODEL_NAME, params, metrics))

    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("weight"), "word")
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))
    top_words = (
        topic_words.withColumn("rank", rank)
        .filter(col("rank") <= n_top_words)
        .groupBy("topic")
        .agg(array_join(ranked_words["word"], " ").alias("top_words"))
    )
    return topic_stats.join(top_words, "topic", "left").select(
        "topic",
        coalesce("top_words", lit("")).alias("top_words"),
        "n_reviews",
        (col("n_reviews") / n_documents).alias("review_share"),
        "avg_score",
    )


def assign_dominant_topics(documents: DataFrame, topic_words: DataFrame) -> DataFrame:
    """Replace each document's ``words`` with the ``topic`` that has the highest total weight."""
    document_columns = documents.drop("words").columns
    return (
        documents.withColumn("word", explode_outer("words"))
        .join(topic_words, "word", "left")
        .groupBy(*document_columns, "topic")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*document_columns)
        .agg(max_by("topic", "weight").alias("topic"))
    )


def _build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each ``word`` that is within the document frequency bounds and score-independent."""
    counts = materialize(
        documents.select("review_score", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("n"),
            *(
                count_if(col("review_score") == score).alias(f"n_{score}")
                for score in _SCORES
            ),
        )
    )
    doc_freq = col("n")
    n_scored = sum(col(f"n_{score}") for score in _SCORES)
    shares = counts.agg(
        *(try_divide(F.sum(f"n_{s}"), F.sum(n_scored)) for s in _SCORES)
    ).first()
    chi_square_terms = [
        try_divide((col(f"n_{score}") - n_scored * share) ** 2, n_scored * share)
        for score, share in zip(_SCORES, shares, strict=True)
        if share
    ]
    chi_square = zeroifnull(sum(chi_square_terms, lit(0)))
    is_neutral = (chi_square - (len(_SCORES) - 1)) / doc_freq < _MAX_SCORE_DEPENDENCE
    is_in_freq_range = doc_freq.between(
        _MIN_DOC_FREQ, _MAX_DOC_FREQ_RATIO * documents.count()
    )
    return counts.filter(is_neutral & is_in_freq_range).select("word")


def _get_cooccurring_words(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per ``review`` and vocabulary ``word``, for reviews with at least two."""
    return (
        documents.select(
            col("review_id").alias("review"), explode("words").alias("word")
        )
        .join(vocabulary, "word")
        .groupBy("review")
        .agg(collect_list("word").alias("words"))
        .filter(F.size("words") > 1)
        .select("review", F.size("words").alias("size"), explode("words").alias("word"))
    )


def _assign_words_to_topics(
    tokens: DataFrame, n_topics: int | None, min_strength: float
) -> DataFrame:
    """Assign each word to the ``topic`` in which it has the highest positive ``weight``."""
    if tokens.isEmpty():
        return empty_frame(tokens.sparkSession, "topic int, word string, weight double")
    vectors, n_components = compute_word_embeddings(tokens, n_topics, min_strength)
    vectors = materialize(vectors)
    rotation = _compute_quartimax_rotation(vectors.select("vector"), n_components)
    weight = array_max("loadings")
    topic = (array_position("loadings", weight) - 1).cast("int")
    return (
        vectors.withColumn("loadings", times("vector", rotation))
        .select(topic.alias("topic"), "word", weight.alias("weight"))
        .filter(col("weight") > 0)
    )


@runs_in_tasks
def _compute_quartimax_rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Compute the quartimax rotation, signed so that each topic's large loadings are positive.

    Each iteration increases a bounded objective (the sum of the loadings' fourth powers), so the
    loop converges.
    """
    rotation, objective = np.eye(size), 0.0
    while True:
        gradient = matrix_sum(vectors, lambda v, r=rotation: v.T @ (v @ r) ** 3, size)
        u, singular_values, vt = np.linalg.svd(gradient)
        rotation = u @ vt
        if singular_values.sum() <= objective * (1 + _ROTATION_TOLERANCE / size):
            break
        objective = singular_values.sum()
    skew = matrix_sum(vectors, lambda v: ((v @ rotation) ** 3).sum(axis=0), size)
    return rotation * np.where(skew < 0, -1, 1)
