"""Jobs that build and forecast daily demand time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartloom.models import forecasting, repeat_purchase
from cartloom.operators import demand
from cartloom.schema import CUSTOMERS, ITEMS, MODEL_RUNS, ORDERS, PAYMENTS, PRODUCTS
from cartloom.sources.exports import read_export, read_exports
from cartloom.sources.run_log import RunLog
from cartloom.sources.warehouse import Warehouse


def daily_forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payment revenue and order count for delivered orders."""
    return demand.compute_daily_targets(
        *read_exports(spark, data_dir, ORDERS, PAYMENTS)
    )


def daily_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both daily targets as gap-filled series, with lag features from prior days only."""
    features = demand.add_lag_features(_load_target_series(spark, data_dir))
    return features.withColumnsRenamed({"series": "target", "date": "order_date"})


def backtest_forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest errors of two weekly baselines per category, to benchmark trained models."""
    errors = demand.backtest_baselines(_load_category_series(spark, data_dir))
    return errors.withColumnRenamed("series", "category")


def detect_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each category's daily units against its weekday baseline and flag spikes and drops."""
    scored = demand.score_anomalies(_load_category_series(spark, data_dir))
    return scored.withColumnsRenamed(
        {"series": "category", "date": "order_date", "value": "units"}
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a 90-day repeat purchase model and evaluate it on the last 90 days."""
    daily_purchases = repeat_purchase.aggregate_daily_purchases(
        *read_exports(spark, data_dir, CUSTOMERS, ORDERS, ITEMS)
    )
    return repeat_purchase.train_and_test(Warehouse(spark, target), daily_purchases)


def forecast_daily_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast daily revenue and order count four weeks ahead, with a four-week holdout test."""
    forecasts = forecasting.forecast_and_test(
        Warehouse(spark, target),
        "daily_demand_forecasts",
        _load_target_series(spark, data_dir),
        metrics_for=demand.DAILY_TARGETS,
    )
    return forecasts.withColumnRenamed("series", "target").drop("baseline")


def forecast_category_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast daily units per category and return the results for the four-week holdout."""
    forecasts = forecasting.forecast_and_test(
        Warehouse(spark, target),
        "category_demand_forecasts",
        _load_category_series(spark, data_dir),
    )
    return forecasts.filter(col("phase") == "holdout").select(
        col("series").alias("category"), "forecast_date", "actual", "forecast"
    )


def tune_forecast_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Tune forecast hyperparameters on rolling splits, log every trial and save the best model."""
    warehouse = Warehouse(spark, target)
    RunLog(warehouse).adopt_if_empty(read_export(spark, data_dir, MODEL_RUNS))
    trials = forecasting.tune(
        warehouse, "daily_demand_models", _load_target_series(spark, data_dir)
    )
    return trials.withColumnRenamed("series", "target")


def _load_target_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.build_target_series(*read_exports(spark, data_dir, ORDERS, PAYMENTS))


def _load_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.build_category_series(
        *read_exports(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    )
