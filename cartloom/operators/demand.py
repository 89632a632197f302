"""Daily demand forecasting targets and baseline forecasts.

A *series table* has the columns ``series``, ``date`` and ``value``, with every series covering the
same dates without gaps. The size of a per-series window is therefore bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    month,
    row_number,
    size,
    sort_array,
    sqrt,
    transform,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from cartloom.functions.orders import is_delivered, purchase_day
from cartloom.operators.calendar import date_span, iso_weekday
from cartloom.operators.catalog import with_category
from cartloom.runtime.scratch import materialize

DAILY_TARGETS = ("daily_total_revenue", "daily_order_count")


def compute_daily_targets(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the payment total and count of delivered orders per purchase date."""
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return (
        orders.filter(is_delivered())
        .join(payment_totals, "order_id", "left")
        .groupBy(purchase_day().alias("order_date"))
        .agg(
            zeroifnull(F.sum("paid")).alias("daily_total_revenue"),
            count("*").alias("daily_order_count"),
        )
    )


def build_target_series(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the series table of daily revenue and order count."""
    targets = compute_daily_targets(orders, payments).select(
        col("order_date").alias("date"),
        *(col(name).cast("double") for name in DAILY_TARGETS),
    )
    return fill_gaps(targets.unpivot("date", list(DAILY_TARGETS), "series", "value"))


def build_category_series(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the series table of delivered units per product category."""
    lines = with_category(items, products).join(
        orders.filter(is_delivered()), "order_id"
    )
    by_day = lines.groupBy(
        col("category").alias("series"), purchase_day().alias("date")
    )
    return fill_gaps(by_day.agg(count("*").alias("value")))


def fill_gaps(observed: DataFrame) -> DataFrame:
    """Extend each series to the overall date range, filling missing values with 0."""
    observed = materialize(observed)
    date_spine = (
        observed.select("series")
        .distinct()
        .withColumn("dates", date_span(observed, "date").scalar())
        .select("series", explode("dates").alias("date"))
    )
    return date_spine.join(observed, ["series", "date"], "left").fillna(0, "value")


def add_lag_features(
    series: DataFrame, lags: Sequence[int] = (1, 7, 28), spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Add calendar features, plus lags and rolling means computed from prior days only."""
    date_window = Window.partitionBy("series").orderBy("date")
    n_prior_days = row_number().over(date_window) - 1
    return series.select(
        "*",
        *(lag("value", days).over(date_window).alias(f"lag_{days}") for days in lags),
        *(
            when(
                n_prior_days >= days,
                avg("value").over(date_window.rowsBetween(-days, -1)),
            ).alias(f"mean_{days}")
            for days in spans
        ),
        iso_weekday("date").alias("day_of_week_iso"),
        month("date").alias("month"),
    )


def backtest_baselines(series: DataFrame) -> DataFrame:
    """Compute error metrics for two baseline forecasts made each Sunday for the following week.

    ``last_week`` is a seasonal naive forecast that repeats the same weekday, and ``mean_28`` is the
    mean of the 28 days ending that Sunday. Only full weeks with 28 days of history are evaluated.
    """
    week_window = Window.partitionBy("series", trunc("date", "week"))
    mean_at_cutoff = when(col("day_of_week_iso") == 1, col("mean_28"))
    forecasts = (
        add_lag_features(series, lags=[7], spans=[28])
        .select(
            "series",
            "value",
            col("lag_7").cast("double").alias("last_week"),
            F.max(mean_at_cutoff).over(week_window).alias("mean_28"),
            count("*").over(week_window).alias("n_days"),
        )
        .filter(isnotnull("mean_28") & (col("n_days") == 7))
        .unpivot(["series", "value"], ["last_week", "mean_28"], "method", "forecast")
    )
    abs_error = F.abs(col("forecast") - col("value"))
    return forecasts.groupBy("series", "method").agg(
        count("*").alias("n_forecasts"),
        avg(abs_error).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        try_divide(F.sum(abs_error), F.sum("value")).alias("wape"),
    )


def score_anomalies(
    series: DataFrame, n_weeks: int = 8, threshold: float = 5.0
) -> DataFrame:
    """Score each day against the same weekday in the previous ``n_weeks`` weeks.

    ``expected`` is the historical median and ``spread`` the median absolute deviation (MAD), both
    robust to earlier anomalies. ``score`` is ``(value - expected) / max(spread, 1)``. If its
    magnitude exceeds ``threshold``, ``anomaly`` is 'spike' or 'drop'. Days without a full history
    are excluded.
    """

    def array_median(values: Column) -> Column:
        sorted_values = sort_array(values)
        return (sorted_values[(n_weeks - 1) // 2] + sorted_values[n_weeks // 2]) / 2

    weekday_window = Window.partitionBy("series", weekday("date"))
    history_window = weekday_window.orderBy("date").rowsBetween(-n_weeks, -1)
    history = col("history")
    expected = col("expected")
    score = col("score")
    anomaly = (
        when(score > threshold, "spike")
        .when(score < -threshold, "drop")
        .otherwise("none")
    )
    return (
        series.withColumn("history", collect_list("value").over(history_window))
        .filter(size(history) == n_weeks)
        .withColumn("expected", array_median(history))
        .withColumn(
            "spread", array_median(transform(history, lambda x: F.abs(x - expected)))
        )
        .withColumn("score", (col("value") - expected) / greatest("spread", lit(1)))
        .withColumn("anomaly", anomaly)
        .drop("history")
    )
