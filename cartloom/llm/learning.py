"""Shared classifier utilities: bounded training samples, an optimizer and a sparse linear model."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, octet_length

from cartloom.llm.frames import (
    DOCUMENT_KEY,
    key_columns,
    to_valid_utf8,
    store,
    text_or_empty,
    with_arrow_columns,
)

Parameters = dict[str, np.ndarray]


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    target_columns: Sequence[str],
    encode: Callable[[pa.Array], list[bytes]],
    max_documents: int,
    max_bytes: int,
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Collect the encoded texts and binary targets of a pseudo-random sample of labelled documents.

    The sample has at most ``max_documents`` distinct, untruncated texts and ``max_bytes`` in total.
    Its contents and order are independent of partitioning. Labels with a null id or target are
    dropped, and conflicting labels for the same text are averaged.
    """
    valid_labels = labels.dropna(subset=["doc_id", *target_columns]).select(
        col("doc_id").alias("id"),
        array(
            *((col(name).cast("double") > 0).cast("double") for name in target_columns)
        ).alias("y"),
    )
    mean_targets = array(
        *(avg(col("y")[index]) for index in range(len(target_columns)))
    )
    cumulative_window = Window.partitionBy(lit(0)).orderBy("version")
    sampled_labels = store(
        documents.select(*key_columns(), octet_length(text_or_empty()).alias("n_bytes"))
        .filter(col("n_bytes") <= max_bytes)
        .join(valid_labels, "id")
        .groupBy("version", "n_bytes")
        .agg(F.min("id").alias("id"), mean_targets.alias("y"))
        .orderBy("version")
        .limit(max_documents)
        .withColumn("n_bytes", F.sum("n_bytes").over(cumulative_window))
        .filter(col("n_bytes") <= max_bytes)
    )
    texts = documents.select(*key_columns(), "text").join(
        broadcast(sampled_labels), DOCUMENT_KEY
    )
    encoded = with_arrow_columns(
        texts, lambda chunk: [encode(chunk)], "x binary", to_valid_utf8()
    )
    sample = encoded.select("version", "x", "y").dropDuplicates(["version"]).toArrow()
    sample = sample.sort_by("version")
    return sample["x"], np.array(sample["y"].to_pylist()).reshape(
        -1, len(target_columns)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize_adam(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    n_steps: int,
    rate: float,
) -> Parameters:
    """Minimize with Adam, decaying the learning rate linearly to zero."""
    params = dict(initial_params)
    first_moment = dict.fromkeys(initial_params, 0.0)
    second_moment = dict.fromkeys(initial_params, 0.0)
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(params).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            params[name] = params[name] - step_size * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-8
            )
    return params


def fit_logistic(
    features: SparseRows, targets: np.ndarray, l2_penalties: np.ndarray | float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression to targets in [0, 1]; return its weights and bias."""
    features_transposed = features.transposed()

    def compute_gradients(params: Parameters) -> Parameters:
        errors = sigmoid(features.times(params["weights"]) + params["bias"]) - targets
        return {
            "weights": features_transposed.times(errors)
            + l2_penalties * params["weights"],
            "bias": errors.sum(),
        }

    initial_params = {"weights": np.zeros(features.shape[1]), "bias": np.zeros(())}
    model = minimize_adam(initial_params, compute_gradients, n_steps=200, rate=0.3)
    return model["weights"], float(model["bias"])
