"""Parse and summarize the JSON documents of logged model runs."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, struct, when

from cartloom.functions.json_documents import is_json, extract_numeric_fields


def with_numbers(runs: DataFrame, document: str, members: Sequence[str]) -> DataFrame:
    """Extract ``members`` of the JSON column ``document`` as columns, null where not numeric."""
    return (
        runs.withColumn("_numbers", extract_numeric_fields(col(document)))
        .withColumns({member: col("_numbers")[member] for member in members})
        .drop("_numbers")
    )


def select_best_runs(
    runs: DataFrame, lower_is_better: Collection[str] = ("mae", "rmse")
) -> DataFrame:
    """Return the mean and best run per model and numeric metric, breaking ties by lowest run ID."""
    metrics = when(is_json(col("metrics")), extract_numeric_fields(col("metrics")))
    loss = when(col("metric").isin(*lower_is_better), col("value")).otherwise(
        -col("value")
    )
    return (
        runs.select(
            "model_name", "run_id", "params", explode(metrics).alias("metric", "value")
        )
        .groupBy("model_name", "metric")
        .agg(
            count("*").alias("n_runs"),
            avg("value").alias("mean_value"),
            F.min(struct(loss, "run_id", "value", "params")).alias("best"),
        )
        .select(
            "model_name",
            "metric",
            "n_runs",
            "mean_value",
            col("best.value").alias("best_value"),
            col("best.run_id").alias("best_run_id"),
            col("best.params").alias("best_params"),
        )
    )
