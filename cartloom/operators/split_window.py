"""Running sums and lag over window partitions that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    last,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cartloom.runtime.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class SplitWindow:
    """A skew-tolerant alternative to ``Window.partitionBy(key).orderBy(order)``.

    A regular window sends all rows of a key to one task. Here, rows are range-partitioned into
    evenly sized slices, so a key can span several tasks. Window functions run per slice and are
    then combined with the values carried over from preceding slices.
    ``key`` must not be null, and ``order`` must be unique within a key.
    """

    key: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` for the other methods. Materializing pins the slice boundaries."""
        partitioned = df.repartitionByRange(*self.key, *self.order)
        return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))

    def running_sums(
        self, sliced: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add a per-key running sum, including the current row, for each entry in ``values``."""
        with_carryover = self._carried(
            sliced,
            {name: F.sum(value) for name, value in values.items()},
            over_earlier_slices=F.sum,
        )
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(value).over(running_window) + zeroifnull(col("_carried")[name])
            for name, value in values.items()
        }
        return with_carryover.withColumns(sums).drop("_carried")

    def previous(self, sliced: DataFrame, column: str, name: str) -> DataFrame:
        """Add a ``name`` column holding the value of ``column`` in the key's previous row."""
        with_carryover = self._carried(
            sliced,
            {name: max_by(column, struct(*self.order))},
            over_earlier_slices=last,
        )
        is_first_in_slice = row_number().over(self._in_slice()) == 1
        value = when(is_first_in_slice, col("_carried")[name]).otherwise(
            lag(column).over(self._in_slice())
        )
        return with_carryover.withColumn(name, value).drop("_carried")

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, _SLICE).orderBy(*self.order)

    def _carried(
        self,
        sliced: DataFrame,
        slice_aggs: Mapping[str, Column],
        over_earlier_slices: Callable[[str], Column],
    ) -> DataFrame:
        preceding_slices = (
            Window.partitionBy(*self.key)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = struct(
            *(
                over_earlier_slices(n).over(preceding_slices).alias(n)
                for n in slice_aggs
            )
        )
        slice_carryovers = (
            sliced.groupBy(*self.key, _SLICE)
            .agg(*(value.alias(name) for name, value in slice_aggs.items()))
            .withColumns(
                {"_carried": carryover, "_n_earlier": count("*").over(preceding_slices)}
            )
            .filter(col("_n_earlier") > 0)
            .select(*self.key, _SLICE, "_carried")
        )
        # Safe to broadcast: at most one key spans each boundary, so there are fewer rows than slices.
        return sliced.join(broadcast(slice_carryovers), [*self.key, _SLICE], "left")
