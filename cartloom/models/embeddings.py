"""Category embeddings learned from co-purchases.

Vectors are initialized pseudo-randomly. Each iteration moves a category towards the mean of the
other categories in its baskets, and the dimensions are orthonormalized between iterations. This
subspace iteration approximates the spectral embedding of the co-purchase graph. It uses per-basket
sums, so it never materializes within-basket pairs or a category-by-category matrix.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from cartloom.operators.catalog import CATEGORY
from cartloom.runtime.scratch import materialize

# Weight of a category's current vector in each update. Without it, two categories that are only
# bought with each other would oscillate and never converge.
_INERTIA = 1 / 3


def embed_categories(
    items: DataFrame, products: DataFrame, dimensions: int = 8, n_steps: int = 3
) -> DataFrame:
    """Return ``n_orders`` and a unit-norm ``embedding`` for each category with any orders."""
    dim_cols = [f"axis_{index}" for index in range(dimensions)]
    # Aggregate identical baskets. Basket size is bounded by the 16-bit line number.
    basket_categories = materialize(
        items.join(products.filter(isnotnull(CATEGORY)), "product_id")
        .groupBy("order_id")
        .agg(sort_array(collect_set(CATEGORY)).alias("categories"))
        .groupBy("categories")
        .agg(count("*").alias("n_orders"))
        .select(
            xxhash64("categories").alias("basket"),
            size("categories").alias("size"),
            "n_orders",
            explode("categories").alias(CATEGORY),
        )
    )
    co_purchases = basket_categories.filter(col("size") > 1)
    initial = {dim: xxhash64(CATEGORY, lit(dim)) / 2.0**63 for dim in dim_cols}

    vectors = _propagate_embeddings(co_purchases.withColumns(initial), dim_cols)
    for _ in range(n_steps - 1):
        vectors = _propagate_embeddings(
            co_purchases.join(
                _orthonormalize(materialize(vectors), dim_cols), CATEGORY
            ),
            dim_cols,
        )

    norm = sqrt(sum(col(dim) ** 2 for dim in dim_cols))
    learned_or_initial = {
        dim: when(norm > 0, col(dim)).otherwise(initial[dim]) for dim in dim_cols
    }
    embedding = array(*(col(dim) / norm for dim in dim_cols))
    return (
        basket_categories.groupBy(CATEGORY)
        .agg(F.sum("n_orders").alias("n_orders"))
        .join(vectors, CATEGORY, "left")
        .withColumns(learned_or_initial)
        .select(CATEGORY, "n_orders", embedding.alias("embedding"))
    )


def _propagate_embeddings(co_purchases: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Return each category's updated vector, with its multi-category order count as ``weight``."""
    current = {dim: col(dim) for dim in dim_cols}
    basket_sum = {
        dim: F.sum(dim).over(Window.partitionBy("basket")) for dim in dim_cols
    }
    neighbor_weight = (1 - _INERTIA) / (col("size") - 1)
    updated = co_purchases.withColumns(
        {
            dim: _INERTIA * current[dim]
            + neighbor_weight * (basket_sum[dim] - current[dim])
            for dim in dim_cols
        }
    )
    weight = col("n_orders")
    return updated.groupBy(CATEGORY).agg(
        F.sum(weight).alias("weight"),
        *((F.sum(weight * col(dim)) / F.sum(weight)).alias(dim) for dim in dim_cols),
    )


def _orthonormalize(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Whiten the dimensions using their small Gram matrix to prevent dimensional collapse."""
    moments = ", ".join(
        f"zeroifnull(sum(weight * {a} * {b}))" for a in dim_cols for b in dim_cols
    )
    gram = np.reshape(
        vectors.selectExpr(f"array({moments})").first()[0], (len(dim_cols), -1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    whitening = (
        eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
        @ eigenvectors[:, is_nonzero].T
    )
    whitened_exprs = (
        " + ".join(map("{:.17e} * {}".format, weights, dim_cols))
        for weights in whitening
    )
    return vectors.selectExpr(CATEGORY, *whitened_exprs).toDF(CATEGORY, *dim_cols)
