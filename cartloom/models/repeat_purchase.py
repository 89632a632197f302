"""Predict a customer's repeat purchase probability from their purchase history.

Training features are computed as of one horizon before the cutoff, and the label is whether the
customer purchased again by the cutoff. No data after the cutoff leaks into training.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from cartloom.functions.orders import is_canceled, purchase_day
from cartloom.models.training import new_model_path
from cartloom.runtime.scratch import materialize
from cartloom.sources.run_log import Run, RunLog
from cartloom.sources.warehouse import Warehouse

MODEL_NAME = "repeat_purchase"
REGULARIZATION = 1e-4

_CUSTOMER_KEY = "customer_unique_id"
# Half-lives for the exponentially decayed recency and order count features.
_HALF_LIFE_DAYS = (15, 45, 135)


def aggregate_daily_purchases(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the order count and spend per customer and ``day``, excluding canceled orders."""
    line_total = col("price") + col("freight_value")
    order_totals = items.groupBy("order_id").agg(F.sum(line_total).alias("spend"))
    return (
        orders.filter(~is_canceled())
        .join(order_totals, "order_id", "left")
        .join(customers, "customer_id")
        .groupBy(_CUSTOMER_KEY, purchase_day().alias("day"))
        .agg(count("*").alias("n_orders"), zeroifnull(F.sum("spend")).alias("spend"))
    )


def build_customer_features(
    daily_purchases: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer ``features`` as of ``cutoff``, with a ``bought_again`` label for the horizon."""
    age = datediff(lit(cutoff), "day")
    past_orders = when(age >= 0, col("n_orders"))
    n_orders = F.sum(past_orders)
    recency = F.min(when(age >= 0, age))
    features = array(
        log(n_orders),
        (n_orders > 1).cast("double"),
        log1p(recency),
        log1p(F.max(age) - recency),
        log1p(greatest(F.sum(when(age >= 0, col("spend"))) / n_orders, lit(0))),
        *(0.5 ** (recency / half_life) for half_life in _HALF_LIFE_DAYS),
        *(
            log1p(F.sum(past_orders * 0.5 ** (age / half_life)))
            for half_life in _HALF_LIFE_DAYS
        ),
    )
    customer_features = daily_purchases.groupBy(_CUSTOMER_KEY).agg(
        n_orders.alias("n_orders"),
        recency.alias("recency_days"),
        bool_or(age.between(-horizon_days, -1)).alias("bought_again"),
        features.alias("features"),
    )
    return customer_features.filter(col("n_orders") > 0).withColumn(
        "features", array_to_vector("features")
    )


def predict(model: LogisticRegressionModel, customer_features: DataFrame) -> DataFrame:
    """Add the repeat purchase ``probability`` to the output of ``build_customer_features``."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(customer_features).select(
        *customer_features.columns, probability
    )


def train_and_test(
    warehouse: Warehouse, daily_purchases: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Train and save the model, predict the last ``horizon_days`` and log the holdout metrics.

    ``daily_purchases`` is the output of ``aggregate_daily_purchases``. If the training data lacks
    either class, every customer gets the smoothed repeat purchase rate and no model is saved.
    """
    daily_purchases = materialize(daily_purchases)
    horizon = timedelta(horizon_days)
    cutoff = (daily_purchases.agg(F.max("day")).first()[0] or date.max) - horizon
    label = col("bought_again").cast("double")
    training_features = build_customer_features(
        daily_purchases, cutoff - horizon, horizon_days
    )
    examples = materialize(training_features.withColumn("label", label))
    n_examples, n_positive = examples.agg(count("*"), count_if("bought_again")).first()
    params = {
        "cutoff": cutoff.isoformat(),
        "horizon_days": horizon_days,
        "n_training": n_examples,
    }

    customer_features = build_customer_features(daily_purchases, cutoff, horizon_days)
    if 0 < n_positive < n_examples:
        model = LogisticRegression(regParam=REGULARIZATION, maxIter=40).fit(examples)
        params["model_path"] = new_model_path(warehouse, MODEL_NAME)
        model.save(params["model_path"])
        # Reload the model: a freshly fitted one references its SparkSession, which can't be
        # serialized to tasks once the session has observed metrics.
        customer_features = predict(
            LogisticRegressionModel.load(params["model_path"]), customer_features
        )
    else:
        customer_features = customer_features.withColumn(
            "probability", lit((n_positive + 1) / (n_examples + 2))
        )

    holdout = materialize(customer_features.drop("features"))
    mse = avg((col("probability") - label) ** 2).alias("mean_squared_error")
    metrics = holdout.agg(count("*").alias("n_held_out"), mse).first().asDict()
    if metrics["n_held_out"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["roc_auc"] = evaluator.evaluate(holdout.withColumn("label", label))
    RunLog(warehouse).record(Run(MODEL_NAME, params, metrics))
    return holdout
