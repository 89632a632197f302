"""Jobs that maintain and query the model run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartloom.operators.experiments import select_best_runs, with_numbers
from cartloom.schema import MODEL_RUNS, ORDERS
from cartloom.sources.exports import read_export
from cartloom.sources.run_log import Run, RunLog
from cartloom.sources.warehouse import Warehouse


def model_run_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Log the current order count as a new run and return all runs with key params and metrics.

    An empty log is first seeded with the exported runs whose JSON fields are valid.
    """
    run_log = RunLog(Warehouse(spark, target))
    run_log.adopt_if_empty(read_export(spark, data_dir, MODEL_RUNS))
    n_orders = read_export(spark, data_dir, ORDERS).count()
    (new_run_id,) = run_log.record(Run("order_count", metrics={"n_orders": n_orders}))
    return (
        run_log.read()
        .transform(with_numbers, "params", ["max_depth", "learning_rate"])
        .transform(with_numbers, "metrics", ["mae", "n_orders"])
        .withColumn("is_new", col("run_id") == new_run_id)
        .drop("run_timestamp", "params", "metrics")
    )


def best_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged run for each model and reported metric."""
    return select_best_runs(read_export(spark, data_dir, MODEL_RUNS))
