"""Product feature engineering: category translation, imputation and category encoding."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from cartloom.operators.relational import exact_percentiles
from cartloom.operators.reviews import compute_order_scores
from cartloom.runtime.scratch import materialize

CATEGORY = "product_category_name"
UNKNOWN_CATEGORY = "unknown"
COUNT_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product ``category``, using 'unknown' for uncategorized or unmatched products."""
    categories = products.select("product_id", col(CATEGORY).alias("category"))
    return df.join(categories, "product_id", "left").fillna(
        UNKNOWN_CATEGORY, "category"
    )


def translate_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Translate categories to English, falling back to the original name and then 'unknown'.

    ``source`` records which of the three was used.
    """
    english_name = col("product_category_name_english")
    source = (
        when(english_name.isNotNull(), "translated")
        .when(isnotnull(CATEGORY), "original")
        .otherwise("unknown")
    )
    return products.join(categories, CATEGORY, "left").select(
        "product_id",
        CATEGORY,
        coalesce(english_name, CATEGORY, lit(UNKNOWN_CATEGORY)).alias(
            "category_english"
        ),
        source.alias("source"),
    )


def impute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in integer ``columns`` with exact lower medians, counted in ``n_imputed``."""
    values = df.unpivot([], list(columns), "column", "value").dropna()
    histogram = values.groupBy("column", "value").count()
    medians = exact_percentiles(histogram, ["column"], "value", "count", {"median": 50})
    median_map = medians.agg(map_from_entries(collect_list(struct("column", "median"))))
    median = col("_medians")
    n_imputed = sum(
        (isnull(name) & median[name].isNotNull()).cast("int") for name in columns
    )
    return (
        df.withColumn("_medians", median_map.scalar())
        .withColumn("n_imputed", n_imputed)
        .withColumns({name: coalesce(name, median[name]) for name in columns})
        .drop("_medians")
    )


def group_rare_categories(
    products: DataFrame,
    min_share: Fraction = Fraction(5, 1000),
    rare_label: str = "other",
) -> DataFrame:
    """Group categories with less than ``min_share`` of categorized products as ``rare_label``."""
    category_sizes = materialize(
        products.filter(isnotnull(CATEGORY))
        .groupBy(CATEGORY)
        .agg(count("*").alias("category_size"))
    )
    total = category_sizes.agg(F.sum("category_size")).scalar()
    is_rare = col("category_size") * min_share.denominator < total * min_share.numerator
    grouped_category = when(is_rare, rare_label).otherwise(col(CATEGORY))
    category_mapping = category_sizes.withColumn("category_grouped", grouped_category)
    return products.join(category_mapping, CATEGORY, "left").select(
        "product_id", CATEGORY, "category_size", "category_grouped"
    )


def target_encode_by_review_score(
    products: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Encode each product's category as the mean review score of the category's order lines.

    Null is treated as a separate category. Categories with no reviewed lines fall back to the
    global mean.
    """
    sums = [F.sum(name).alias(name) for name in ("order_score", "n_observations")]
    category_totals = materialize(
        items.join(compute_order_scores(reviews), "order_id")
        .withColumn("n_observations", lit(1))
        .groupBy("product_id")
        .agg(*sums)
        .join(products, "product_id")
        .groupBy(col(CATEGORY).alias("category"))
        .agg(*sums)
    )
    global_mean = category_totals.agg(
        F.sum("order_score") / F.sum("n_observations")
    ).scalar()
    category_mean = col("order_score") / col("n_observations")
    return products.join(
        category_totals, equal_null(CATEGORY, "category"), "left"
    ).select(
        "product_id",
        CATEGORY,
        zeroifnull("n_observations").alias("n_observations"),
        coalesce(category_mean, global_mean).alias("category_encoding"),
    )
