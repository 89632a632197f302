"""The append-only log of model runs, with parameters and metrics as JSON documents."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    localtimestamp,
    struct,
)

from cartloom.functions.json_documents import is_json
from cartloom.operators.integrity import validate_primary_key
from cartloom.runtime.scratch import materialize
from cartloom.schema import MODEL_RUNS, TIME
from cartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A model run to log. ``time`` defaults to the current time in the session time zone."""

    model_name: str
    params: Mapping | None = None
    metrics: Mapping | None = None
    time: datetime | None = None


class RunLog:
    """A warehouse's ``model_runs`` table, created if it doesn't exist."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        warehouse.create(MODEL_RUNS.name, MODEL_RUNS.ddl)

    def read(self) -> DataFrame:
        return self._warehouse.read(MODEL_RUNS.name)

    def adopt(self, runs: DataFrame) -> int:
        """Import runs with their original IDs and return the number rejected for invalid JSON."""
        is_valid = _is_null_or_json("params") & _is_null_or_json("metrics")
        flagged_runs = materialize(runs.withColumn("is_valid", is_valid))
        valid_runs = flagged_runs.filter("is_valid").drop("is_valid")
        validate_primary_key(
            self.read().unionByName(valid_runs), MODEL_RUNS.key, MODEL_RUNS.name
        )
        self._warehouse.append(MODEL_RUNS.name, valid_runs)
        if n_rejected := flagged_runs.filter(~col("is_valid")).count():
            log.warning(
                "refused %d runs whose params or metrics aren't valid JSON", n_rejected
            )
        return n_rejected

    def adopt_if_empty(self, runs: DataFrame) -> None:
        if self.read().isEmpty():
            self.adopt(runs)

    def record(self, *runs: Run) -> list[int]:
        """Append ``runs`` with sequential IDs after the current maximum, and return the new IDs."""
        max_id = self.read().agg(F.max("run_id")).first()[0] or 0
        run_ids = list(range(max_id + 1, max_id + 1 + len(runs)))
        if runs:
            run_structs = array(*map(_build_run_struct, run_ids, runs))
            runs_df = self._warehouse.spark.range(1, numPartitions=1).select(
                inline(run_structs)
            )
            self._warehouse.append(MODEL_RUNS.name, runs_df)
        return run_ids


def _is_null_or_json(column: str) -> Column:
    return isnull(column) | is_json(col(column))


def _build_run_struct(run_id: int, run: Run) -> Column:
    def to_json_literal(mapping: Mapping | None) -> Column:
        return lit(None if mapping is None else json.dumps(mapping, allow_nan=False))

    timestamp = lit(run.time.isoformat()).cast(TIME) if run.time else localtimestamp()
    return struct(
        lit(run_id).cast("bigint").alias("run_id"),
        lit(run.model_name).alias("model_name"),
        timestamp.alias("run_timestamp"),
        to_json_literal(run.params).cast("string").alias("params"),
        to_json_literal(run.metrics).cast("string").alias("metrics"),
    )
