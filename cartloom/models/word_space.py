"""Matrix-free computation of the leading eigenvectors of the word co-occurrence matrix.

Word vectors are stored in a DataFrame. The matrix product is computed by aggregating per review and
then per word, so neither the word pairs nor the vocabulary need to fit in memory. Only matrices
with one row per dimension are collected to the driver, and dimensions are added as needed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from cartloom.runtime.scratch import materialize
from cartloom.runtime.shipping import runs_in_tasks

_INITIAL_DIMENSIONS = 16
_SUBSPACE_ITERATIONS = 6
# An eigenvalue is significant if it exceeds the noise level of independent words by this factor.
_NOISE_MARGIN = 1.1


def compute_word_embeddings(
    tokens: DataFrame, n_vectors: int | None, min_strength: float
) -> tuple[DataFrame, int]:
    """Return the embedding ``vector`` of each ``word``, and the number of dimensions.

    ``tokens`` has one row per ``review`` and distinct word; ``size`` is the review's word count and
    must be at least two. If ``n_vectors`` is None, it is chosen by the largest eigengap among the
    eigenvalues above both the noise floor and ``min_strength`` times the second eigenvalue. The
    first eigenvalue only reflects word frequency, so the gap after it is ignored.
    """
    # Down-weight pairs in long reviews. Regularize by the mean degree so rare words don't dominate.
    degrees = materialize(
        tokens.groupBy("word").agg(F.sum(1 - 1 / col("size")).alias("degree"))
    )
    scale = (col("degree") + degrees.agg(avg("degree")).scalar()) ** -0.5
    words = materialize(degrees.select("word", scale.alias("scale")))
    noise_floor = _NOISE_MARGIN * _estimate_noise_eigenvalue(tokens.join(words, "word"))

    n_dims = max(_INITIAL_DIMENSIONS, 2 * (n_vectors or 0))
    while True:
        vectors, eigvals = _run_subspace_iteration(tokens, words, n_dims)
        threshold = max(noise_floor, min_strength * eigvals[1])
        if n_vectors or np.count_nonzero(abs(eigvals) > threshold) <= n_dims * 3 // 4:
            break
        n_dims *= 2

    spectrum = np.append(eigvals[eigvals > threshold][1:], threshold)
    eigengaps = spectrum[:-1] / spectrum[1:]
    n_target = n_vectors or (int(np.argmax(eigengaps)) + 2 if len(eigengaps) else 1)
    n_components = min(n_target, len(eigvals))
    return (
        vectors.select("word", F.slice("vector", 1, n_components).alias("vector")),
        n_components,
    )


@runs_in_tasks
def matrix_sum(
    rows: DataFrame, term: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply ``term`` to each batch of array columns and sum into a matrix with ``size`` columns."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.ravel(
            sum(term(*map(_as_matrix, batch.columns)) for batch in batches)
        )
        yield pa.record_batch(
            {"cell": np.arange(len(cells)), "value": cells.astype(float)}
        )

    cells = (
        rows.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell")[1].to_numpy().reshape(-1, size)


def times(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply each row vector in ``vector_col`` by ``matrix``."""

    def multiply(vectors: pa.Array) -> pa.Array:
        products = _as_matrix(vectors) @ matrix
        offsets = np.arange(len(products) + 1, dtype=np.int32) * products.shape[1]
        return pa.ListArray.from_arrays(offsets, products.ravel())

    return arrow_udf(multiply, "array<double>")(vector_col)


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _estimate_noise_eigenvalue(tokens: DataFrame) -> float:
    """Estimate a random symmetric matrix's largest eigenvalue as 2 * sqrt(max row variance)."""
    weight = col("scale") ** 2
    totals = tokens.groupBy("review").agg(F.sum(weight).alias("total"))
    variance = F.sum(weight * (col("total") - weight) / col("size") ** 2).alias(
        "variance"
    )
    word_variances = tokens.join(totals, "review").groupBy("word").agg(variance)
    return 2 * word_variances.agg(F.max("variance")).first()[0] ** 0.5


def _run_subspace_iteration(
    tokens: DataFrame, words: DataFrame, n_dims: int
) -> tuple[DataFrame, np.ndarray]:
    """Compute eigenvectors and eigenvalues, largest first, from a pseudo-random initialization."""
    axes = sequence(lit(1), lit(n_dims))
    initial_vector = transform(axes, lambda axis: xxhash64("word", axis) / 2.0**63)
    vectors = words.withColumn("vector", initial_vector)
    for _ in range(_SUBSPACE_ITERATIONS):
        products = materialize(
            vectors.join(
                _multiply_by_cooccurrence(tokens, vectors, n_dims), ["word", "scale"]
            )
        )
        moments = matrix_sum(
            products.select("vector", "product"),
            lambda v, p: np.hstack([v, p]).T @ p,
            n_dims,
        )
        projection, gram = np.split(moments, 2)
        gram_eigvals, eigvecs = np.linalg.eigh(gram)
        nonzero = gram_eigvals > 1e-12 * gram_eigvals.max()
        whitening = eigvecs[:, nonzero] / np.sqrt(gram_eigvals[nonzero])
        n_dims = int(nonzero.sum())
        vectors = products.select(
            "word", "scale", times("product", whitening).alias("vector")
        )
    eigvals, eigvecs = np.linalg.eigh(projection)
    return (
        products.withColumn("vector", times("vector", eigvecs[:, ::-1])),
        eigvals[::-1],
    )


def _multiply_by_cooccurrence(
    tokens: DataFrame, vectors: DataFrame, n_dims: int
) -> DataFrame:
    """Compute each word's ``product``: the weighted sum of the vectors of co-occurring words."""

    def build_array(template: str) -> Column:
        return expr(f"array({', '.join(template.format(i=i) for i in range(n_dims))})")

    joined = tokens.join(vectors, "word")
    totals = joined.groupBy("review").agg(
        build_array("sum(scale * vector[{i}])").alias("total")
    )
    product = build_array("scale * sum((total[{i}] - scale * vector[{i}]) / size)")
    return (
        joined.join(totals, "review")
        .groupBy("word", "scale")
        .agg(product.alias("product"))
    )
