"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling raw values."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartloom.functions.orders import (
    delivery_days,
    is_canceled,
    is_delivered,
    purchase_day,
)
from cartloom.operators.calendar import date_span
from cartloom.operators.profiling import Tables, unpivot_aggregates
from cartloom.operators.relational import union_all
from cartloom.operators.sales import compute_order_values

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column of any type.

    Hashing the values first also ensures that empty strings are counted.
    """
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_agg(hashed, _HLL_LOG2_REGISTERS)


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_column_stats(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("n_filled"),
            hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )

    return union_all(
        unpivot_aggregates(
            name, df, [build_column_stats(column) for column in df.columns]
        )
        for name, df in tables.items()
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find values in at least ``min_share`` of the rows, with approximate counts, in one pass.

    No value below ``min_share - tolerance`` is reported. A sketch with ``m`` counters has an error
    of at most ``3.5 / m`` of the row count, which is kept under half the tolerance.
    """
    threshold = min_share - tolerance / 2
    k = lit(ceil(1 / (min_share - tolerance)))
    n_counters = lit(ceil(10 / tolerance))
    sketches = df.agg(
        count("*").alias("n_table_rows"),
        *(
            call_function("approx_top_k", col(column), k, n_counters).alias(column)
            for column in columns
        ),
    )
    return (
        sketches.select("n_table_rows", *map(_as_text_counts, columns))
        .unpivot("n_table_rows", list(columns), "column_name", "counts")
        .select("column_name", "n_table_rows", inline("counts"))
        .filter(col("approx_rows") >= col("n_table_rows") * threshold)
        .select("column_name", "value", "n_table_rows", "approx_rows")
    )


def estimate_order_quantiles(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate value and delivery time percentiles of delivered orders per customer state."""
    measures = (
        orders.filter(is_delivered())
        .join(compute_order_values(items), "order_id", "left")
        .join(customers, "customer_id")
        .select(
            "customer_state",
            zeroifnull("gross_value").cast("double").alias("gross_value"),
            delivery_days().cast("double").alias("delivery_days"),
        )
        .unpivot("customer_state", ["gross_value", "delivery_days"], "measure", "value")
    )
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx("value", fractions, _QUANTILE_ACCURACY)
    return (
        measures.filter(isnotnull("value"))
        .groupBy("customer_state", "measure")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("*", explode(map_from_arrays(lit(list(percents)), "quantiles")))
        .select(
            "customer_state",
            "measure",
            col("key").alias("percent"),
            "n_values",
            col("value").alias("approx_value"),
        )
    )


def daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``n_orders`` and a mergeable ``buyers`` sketch for each ``date`` with sales."""
    return (
        orders.filter(~is_canceled())
        .join(customers, "customer_id")
        .groupBy(purchase_day().alias("date"))
        .agg(
            count("*").alias("n_orders"),
            distinct_sketch("customer_unique_id").alias("buyers"),
        )
    )


def estimate_active_buyers(
    daily_sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate daily and rolling ``window_days`` distinct buyers for each date the sketches span."""
    covered_dates = explode(sequence("date", date_add("date", window_days - 1)))
    is_window_end = col("date") == col("window_end")
    per_window = (
        daily_sketches.withColumn("window_end", covered_dates)
        .groupBy("window_end")
        .agg(
            F.sum(when(is_window_end, col("n_orders"))).alias("n_orders"),
            F.sum(when(is_window_end, hll_sketch_estimate("buyers"))).alias(
                "buyers_1d"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias(
                f"buyers_{window_days}d"
            ),
        )
        .withColumnRenamed("window_end", "date")
    )
    dates = date_span(daily_sketches, "date").select(explode("dates").alias("date"))
    return dates.join(per_window, "date", "left").fillna(0)


def _as_text_counts(column: str) -> Column:
    return col(column).cast("array<struct<value:string,approx_rows:bigint>>")
