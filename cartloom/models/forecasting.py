"""Daily forecasts for any number of series: a damped trend with multiplicative weekly seasonality.

The trend is fitted by exponentially weighted least squares. This has a closed-form solution, so
fitting every combination of series, hyperparameters and origin is a single grouped aggregation.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cartloom.operators.calendar import iso_weekday
from cartloom.runtime.scratch import materialize
from cartloom.sources.run_log import Run, RunLog
from cartloom.sources.warehouse import Warehouse

HORIZON_DAYS = 28
MIN_TRAINING_DAYS = 28

# Values more than this many standard deviations from the trailing mean, e.g. during a promotion or
# an outage, are outliers and should not influence the fit.
_OUTLIER_LIMIT = 3.0


@dataclass(frozen=True)
class Hyperparameters:
    """Sample weights halve every ``half_life_days``; ``damping`` is the daily trend decay factor."""

    half_life_days: float = 30.0
    damping: float = 0.9


SEARCH_GRID = tuple(
    Hyperparameters(half_life, damping)
    for half_life, damping in product((14.0, 30.0, 60.0, 120.0), (0.0, 0.9, 0.98))
)

_HYPERPARAMETER_NAMES = [field.name for field in fields(Hyperparameters)]
_MODEL_KEY = ["series", *_HYPERPARAMETER_NAMES, "days_back", "origin"]


def fit(
    series: DataFrame,
    param_grid: Sequence[Hyperparameters] = (Hyperparameters(),),
    days_back: Sequence[int] = (0,),
) -> DataFrame:
    """Fit one model per series, hyperparameter combination and forecast ``origin``.

    Each origin is ``days_back`` days before the end of the series, and later data is excluded from
    training. Origins with insufficient history are skipped.
    """
    variants = [
        _literal_struct(**asdict(params), days_back=days)
        for params in param_grid
        for days in days_back
    ]
    training = (
        series.withColumn("y", _replace_outliers())
        .withColumn("end", F.max("date").over(Window.partitionBy("series")))
        .select("*", inline(array(*variants)))
        .withColumn("origin", date_sub("end", "days_back"))
        .filter(col("date") <= col("origin"))
    )

    t = datediff("date", "origin").cast("double")
    weight = F.pow(0.5, -t / col("half_life_days"))
    per_weekday = training.groupBy(
        *_MODEL_KEY, iso_weekday("date").alias("weekday")
    ).agg(
        count("*").alias("n_days"),
        F.abs(avg("y")).alias("typical"),
        F.sum(when(t > -MIN_TRAINING_DAYS, col("value"))).alias("recent_sum"),
        *(F.sum(weight * t**power).alias(f"t{power}") for power in (0, 1, 2)),
        *(F.sum(weight * t**power * col("y")).alias(f"yt{power}") for power in (0, 1)),
    )

    # Solve the normal equations for y = typical * (level + slope * t), with variance proportional
    # to typical.
    t0, t1, t2 = (F.sum(col("typical") * col(f"t{power}")) for power in (0, 1, 2))
    yt0, yt1 = F.sum("yt0"), F.sum("yt1")
    slope = zeroifnull(try_divide(t0 * yt1 - t1 * yt0, t0 * t2 - t1 * t1))
    models = per_weekday.groupBy(*_MODEL_KEY).agg(
        F.sum("n_days").alias("n_days"),
        map_from_entries(collect_list(struct("weekday", "typical"))).alias(
            "weekday_profile"
        ),
        zeroifnull(try_divide(yt0 - slope * t1, t0)).alias("level"),
        slope.alias("slope"),
        (F.sum("recent_sum") / MIN_TRAINING_DAYS).alias("baseline"),
    )
    return models.filter(col("n_days") >= MIN_TRAINING_DAYS)


def predict(models: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each model's daily ``forecast`` after its origin and a four-week mean ``baseline``."""
    days_ahead = col("ahead")
    damping = col("damping")
    damped_days = damping * (1 - damping**days_ahead) / (1 - damping)
    trend_days = when(damping == 1, days_ahead).otherwise(damped_days)
    seasonal_factor = element_at("weekday_profile", iso_weekday("date"))
    forecast = greatest(
        seasonal_factor * (col("level") + col("slope") * trend_days), lit(0.0)
    )
    return (
        models.withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("date", date_add("origin", "ahead"))
        .select(*_MODEL_KEY, "date", forecast.alias("forecast"), "baseline")
    )


def forecast_and_test(
    warehouse: Warehouse,
    table_name: str,
    series: DataFrame,
    metrics_for: Sequence[str] = (),
) -> DataFrame:
    """Write four-week 'holdout' and 'future' forecasts to ``table_name`` and return them.

    The holdout is the last four weeks of each series, forecast from the preceding days. Its error
    metrics are written to the run log: one run per series in ``metrics_for``, and one combined run
    for any other series. Series too short to backtest are skipped.
    """
    models = fit(series, days_back=(HORIZON_DAYS, 0))
    has_enough_history = (
        col("n_days") + col("days_back") >= MIN_TRAINING_DAYS + HORIZON_DAYS
    )
    forecasts = _join_actuals(
        predict(models.filter(has_enough_history)), series
    ).select(
        "series",
        col("date").alias("forecast_date"),
        when(col("days_back") > 0, "holdout").otherwise("future").alias("phase"),
        "actual",
        "forecast",
        "baseline",
    )
    stored = warehouse.replace(table_name, forecasts, ["series", "forecast_date"])

    run_name = when(col("series").isin(*metrics_for), col("series")).otherwise(
        table_name
    )
    scores = stored.groupBy(run_name).agg(struct(*_error_metrics())).collect()
    metrics = {model_name: errors.asDict() for model_name, errors in scores} or {
        table_name: {}
    }
    params = {**asdict(Hyperparameters()), "horizon_days": HORIZON_DAYS}
    RunLog(warehouse).record(
        *(Run(model, params, metrics[model]) for model in sorted(metrics))
    )
    return stored


def tune(
    warehouse: Warehouse,
    table_name: str,
    series: DataFrame,
    param_grid: Sequence[Hyperparameters] = SEARCH_GRID,
    n_folds: int = 6,
) -> DataFrame:
    """Backtest ``param_grid`` on the last ``n_folds`` four-week periods and return the trials.

    Every trial is written to the run log. Each series is fitted on its full history with its
    lowest-MAE hyperparameters, and those models are saved to ``table_name`` for ``predict``.
    """
    fold_offsets = [HORIZON_DAYS * fold for fold in range(1, n_folds + 1)]
    models = materialize(fit(series, param_grid, [0, *fold_offsets]))
    rank_window = Window.partitionBy("series").orderBy("mae", *_HYPERPARAMETER_NAMES)
    trials = materialize(
        _join_actuals(predict(models.filter(col("days_back") > 0)), series)
        .groupBy("series", *_HYPERPARAMETER_NAMES)
        .agg(*_error_metrics())
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
    metric_cols = trials.drop("series", *_HYPERPARAMETER_NAMES, "is_best").columns
    RunLog(warehouse).record(
        *(
            Run(
                trial.series,
                {p: trial[p] for p in _HYPERPARAMETER_NAMES},
                {m: trial[m] for m in metric_cols},
            )
            for trial in sorted(trials.collect())
        )
    )
    full_history_models = models.filter(col("days_back") == 0)
    best_models = full_history_models.join(
        trials.filter("is_best"), ["series", *_HYPERPARAMETER_NAMES], "left_semi"
    )
    warehouse.replace(table_name, best_models, ["series"])
    return trials


def _replace_outliers() -> Column:
    """Return the series values with outliers replaced by the trailing mean.

    Values are left unchanged where the standard deviation is at least the mean, because any sale
    in such an intermittent series would look like an outlier.
    """
    trailing_window = (
        Window.partitionBy("series").orderBy("date").rowsBetween(-MIN_TRAINING_DAYS, -1)
    )
    mean = avg("value").over(trailing_window)
    stddev = F.stddev("value").over(trailing_window)
    is_stable = (count("*").over(trailing_window) >= 7) & (stddev < mean)
    is_outlier = is_stable & (F.abs(col("value") - mean) > _OUTLIER_LIMIT * stddev)
    return when(is_outlier, mean).otherwise(col("value"))


def _literal_struct(**values: float) -> Column:
    return struct(*(lit(value).alias(name) for name, value in values.items()))


def _join_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    return forecasts.join(
        series.withColumnRenamed("value", "actual"), ["series", "date"], "left"
    )


def _error_metrics() -> list[Column]:
    error = col("forecast") - col("actual")
    return [
        count(error).alias("n_forecasts"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(col("baseline") - col("actual"))).alias("baseline_mae"),
    ]
