"""Predict an order's delivery time in days from features available at purchase time.

A linear regression on log delivery days estimates the median from distance, weight and the
estimated delivery date. Per-seller residual effects are stored in a separate table because the
number of sellers is unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from cartloom.functions.orders import (
    delivery_day,
    delivery_days,
    is_completed,
    purchase_day,
)
from cartloom.models.training import new_model_path, compute_training_cutoff
from cartloom.operators.places import (
    filter_finite_points,
    with_distance,
    build_zip_locations,
)
from cartloom.runtime.scratch import materialize
from cartloom.sources.run_log import Run, RunLog
from cartloom.sources.warehouse import Warehouse

MODEL_NAME = "delivery_time"
REGULARIZATION = 0.001

# Shrinkage prior: a seller's mean residual gets 50% weight at this many delivered orders.
SELLER_PRIOR_ORDERS = 10

# Upper bound that keeps the exponential from overflowing a double.
_MAX_LOG_DAYS = 709.0


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return ``orders`` with line item aggregates and the ``seller_id`` of the farthest seller."""
    line_items = (
        items.join(sellers, "seller_id", "left")
        .join(products, "product_id", "left")
        .join(orders.join(customers, "customer_id", "left"), "order_id", "right")
    )
    locations = build_zip_locations(filter_finite_points(geolocation))
    return (
        with_distance(
            line_items, locations, "seller_zip_code_prefix", "customer_zip_code_prefix"
        )
        .groupBy(orders.columns)
        .agg(
            count("seller_id").alias("n_items"),
            F.sum("product_weight_g").alias("weight_g"),
            F.max("freight_value").cast("double").alias("freight"),
            bool_or(col("seller_state") != col("customer_state")).alias(
                "crosses_states"
            ),
            F.max("distance_km").alias("distance_km"),
            F.max(struct("distance_km", "seller_id"))["seller_id"].alias("seller_id"),
        )
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    regression: LinearRegressionModel
    seller_effects: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> DeliveryTimeModel:
        """Fit on ``build_order_features`` rows for delivered orders. Requires at least one row."""
        label = log1p(greatest(delivery_days(), lit(0)))
        labelled = _with_feature_vector(examples).withColumn("label", label)
        regression = LinearRegression(solver="normal", regParam=REGULARIZATION).fit(
            labelled
        )
        residual = col("label") - col("prediction")
        seller_effects = (
            regression.transform(labelled)
            .groupBy("seller_id")
            .agg(
                (F.sum(residual) / (count("*") + SELLER_PRIOR_ORDERS)).alias(
                    "seller_effect"
                )
            )
        )
        return cls(regression, materialize(seller_effects))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeliveryTimeModel:
        regression = LinearRegressionModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/seller_effects"))

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.seller_effects.write.parquet(f"{path}/seller_effects")

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to the output of ``build_order_features``."""
        log_days = col("prediction") + zeroifnull("seller_effect")
        days = expm1(greatest(lit(0.0), least(lit(_MAX_LOG_DAYS), log_days)))
        return (
            self.regression.transform(_with_feature_vector(features))
            .join(self.seller_effects, "seller_id", "left")
            .select(*features.columns, days.alias("predicted_days"))
        )


def train_and_test(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Train on orders delivered by the 80th-percentile purchase date and predict later purchases.

    Saves the model and logs its error metrics. If no orders were delivered by the cutoff,
    predictions fall back to the number of days until the estimated delivery date.
    """
    examples = materialize(
        features.filter(is_completed()).withColumn("order_date", purchase_day())
    )
    cutoff = compute_training_cutoff(examples, "order_date")
    training = examples.filter((purchase_day() <= cutoff) & (delivery_day() <= cutoff))
    holdout = examples.filter(purchase_day() > cutoff)
    params = {
        "cutoff": cutoff and cutoff.isoformat(),
        "n_training": training.count(),
        "regularization": REGULARIZATION,
        "seller_prior_orders": SELLER_PRIOR_ORDERS,
    }
    if params["n_training"]:
        model = DeliveryTimeModel.train(training)
        params["model_path"] = new_model_path(warehouse, MODEL_NAME)
        model.save(params["model_path"])
        holdout = model.predict(holdout)
    else:
        holdout = holdout.withColumn(
            "predicted_days", greatest(_estimated_delivery_days(), lit(0.0))
        )

    predictions = materialize(
        holdout.select(
            "order_id", delivery_days().alias("actual_days"), "predicted_days"
        )
    )
    error = col("predicted_days") - col("actual_days")
    metrics = predictions.agg(
        count("*").alias("n_held_out"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )
    RunLog(warehouse).record(Run(MODEL_NAME, params, metrics.first().asDict()))
    return predictions


def _estimated_delivery_days() -> Column:
    return datediff("order_estimated_delivery_date", purchase_day())


def _with_feature_vector(features: DataFrame) -> DataFrame:
    """Add the ``features`` vector, imputing missing or invalid values with 0 and flagging them."""
    measures = {
        name: col(name) for name in ("distance_km", "weight_g", "freight", "n_items")
    }
    inputs = {"_crosses_states": col("crosses_states").eqNullSafe(True)}
    for name, measure in {
        **measures,
        "promised_days": _estimated_delivery_days(),
    }.items():
        valid_value = when((measure >= 0) & (measure < float("inf")), measure)
        inputs[f"_log_{name}"] = zeroifnull(log1p(valid_value))
        inputs[f"_lacks_{name}"] = valid_value.isNull()
    inputs["_distance_km"] = zeroifnull("distance_km")
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return assembler.transform(features.withColumns(inputs))
