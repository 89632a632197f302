"""Relational building blocks that are robust to key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from cartloom.runtime.scratch import materialize


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so no tasks are scheduled for it."""
    return spark.createDataFrame([], ddl).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table that is aggregated by the join key.

    An aggregate joined directly has no known size and keeps its own partitioning, so Spark
    shuffles all of ``df`` and can't split skewed partitions. Once it is materialized, Spark
    broadcasts it if it is under the broadcast threshold, and otherwise splits hot keys across tasks.
    """
    return df.join(materialize(lookup), key, how)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key, plus any ``extra_aggs`` for that key.

    Unlike a ranking window, this partially aggregates to one row per key and task before the shuffle.
    """
    non_key_columns = [column for column in df.columns if column not in key]
    aggregated = df.groupBy(*key).agg(
        min_by(struct(*non_key_columns), order_by).alias("_first"), *extra_aggs
    )
    flattened = aggregated.select("*", "_first.*")
    return flattened.select(*df.columns, *aggregated.columns[len(key) + 1 :])


def descending_time_key(time_column: str) -> Column:
    """Return a sort key that reverses the order of ``time_column``, for mixed-direction sorts."""
    return lit("1970-01-01").cast("timestamp_ntz") - col(time_column)


def exact_percentiles(
    histogram: DataFrame,
    key: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact weighted percentiles per key.

    A percentile is the smallest ``value`` whose cumulative ``weight`` reaches that percent of the
    total. ``histogram`` has one row per key and value, so this suits low-cardinality values such
    as days. ``percents`` maps output columns to percents; ``extra_aggs`` are additional aggregates.
    """
    key_window = Window.partitionBy(*key)
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum(weight).over(key_window.orderBy(value)),
            "_total": F.sum(weight).over(key_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("_reached") * 100 >= col("_total") * percent, col(value)))

    percentiles = [
        percentile(percent).alias(name) for name, percent in percents.items()
    ]
    return cumulative.groupBy(*key).agg(*percentiles, *extra_aggs)
