"""Shared training helpers: time-based train/test splits and model output paths."""

from datetime import date
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame

from cartloom.sources.warehouse import Warehouse


def compute_training_cutoff(
    examples: DataFrame, date_col: str, percent: int = 80
) -> date | None:
    """Return the earliest inclusive cutoff covering ``percent`` of the rows, or None if empty."""
    daily_counts = sorted(examples.groupBy(date_col).count().collect())
    cumulative_counts = list(accumulate(row["count"] for row in daily_counts))
    for row, n_examples in zip(daily_counts, cumulative_counts, strict=True):
        if n_examples * 100 >= cumulative_counts[-1] * percent:
            return row[date_col]
    return None


def new_model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return a unique model path. Earlier models are kept because the run log references them."""
    return f"{warehouse.root}/models/{model_name}/{uuid4().hex}"
