"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cartloom.runtime.shipping import runs_in_tasks


def drop_repeats(stream: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream with no time limit. Pass a ``key`` to reduce the state size.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to the task holding its state.
    Each task therefore deduplicates locally first, to limit skew from heavily duplicated rows.
    """
    return stream.mapInArrow(_deduplicate_within_batches, stream.schema).dropDuplicates(
        key
    )


@runs_in_tasks
def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
