"""Detect CSV record boundaries in one parallel scan, with support for multiline quoted fields.

Spark reads a file in *blocks* (input splits), and a task can't know whether its block starts inside
quotes. Each line is therefore evaluated for both initial quote states, and a per-block summary
table resolves the actual state. The same code path handles all file sizes, and only the lines of
multiline records are shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    rtrim,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartloom.functions.csv_fields import ends_inside_quotes
from cartloom.runtime.scratch import materialize
from cartloom.runtime.shipping import runs_in_tasks

# Possible quote states at the start of a block.
_QUOTE_STATES = ("outside", "inside")
# Sentinel start position for a record that begins in an earlier block.
_CONTINUED_RECORD = -1
_BROADCAST_BYTES = 64 << 20
_BYTES_PER_BLOCK = 64


class CsvLines:
    """Materialized lines of CSV files, with access to their records and headers.

    ``text`` must be read with LF as the line separator and have the columns ``value``, ``path``,
    ``block_start``, ``entity`` and ``file`` (a file ID). ``with_file_name`` adds the original
    ``file_name`` for each file ID.
    """

    def __init__(
        self, text: DataFrame, with_file_name: Callable[[DataFrame], DataFrame]
    ):
        self._lines = materialize(_annotate_lines(text), partition_by="entity")
        blocks = with_file_name(_resolve_block_states(self._lines))
        observation = Observation()
        n_bytes = (
            octet_length(concat_ws("", "file_name", "header_line")) + _BYTES_PER_BLOCK
        )
        total_bytes = zeroifnull(F.sum(n_bytes)).alias("bytes")
        self._blocks = materialize(blocks.observe(observation, total_bytes))
        self._blocks_are_few = observation.get["bytes"] <= _BROADCAST_BYTES

        sorted_lines = sort_array(
            collect_list(struct("block_start", "position", "line"))
        )
        self._rejoined = materialize(
            self._placed_lines()
            .filter(isnotnull("record"))
            .groupBy("entity", "file_name", "header_line", "header_position", "record")
            .agg(
                F.min("block_start").alias("block_start"),
                array_join(sorted_lines["line"], "").alias("line"),
            )
            .withColumnRenamed("record", "position"),
            partition_by="entity",
        )

    def headers(self) -> DataFrame:
        """Return the ``header_line`` per ``entity`` and ``file_name``, excluding empty files."""
        header_line = F.min("header_line").alias("header_line")
        return self._blocks.groupBy("entity", "file_name").agg(header_line)

    def records(self) -> DataFrame:
        """Return each ``record_text`` with its file, header, ``block_start`` and ``position``."""
        single_line_records = self._placed_lines().filter(
            isnull("record") & ~col("blank")
        )
        return (
            self._rejoined.union(single_line_records.select(self._rejoined.columns))
            .filter(col("position") != col("header_position"))
            .withColumn("record_text", _strip_line_ending(col("line")))
            .drop("line", "header_position")
        )

    def _placed_lines(self) -> DataFrame:
        """Return lines with ``record`` set to their multiline record's start position, or null."""
        blocks = self._blocks.drop("entity", "file")
        record_start = _select_by_quote_state("record")
        return self._lines.join(
            broadcast(blocks) if self._blocks_are_few else blocks, "block"
        ).withColumn(
            "record",
            when(record_start == _CONTINUED_RECORD, col("open_record")).otherwise(
                record_start
            ),
        )


def _strip_line_ending(line: Column) -> Column:
    return rtrim(line, lit("\r\n"))


def _select_by_quote_state(prefix: str) -> Column:
    outside, inside = (col(f"{prefix}_{state}") for state in _QUOTE_STATES)
    return when(col("starts_inside"), inside).otherwise(outside)


def _annotate_lines(text: DataFrame) -> DataFrame:
    """Return terminated lines with ``record_*`` and ``open_*`` columns per initial quote state."""
    terminated = concat("value", lit("\n"))
    line = col("line")
    has_bare_cr = terminated.contains("\r") & terminated.rlike("\r[^\n]")
    lines = when(has_bare_cr, split(terminated, "(?<=\r)(?!\n)")).otherwise(
        array(terminated)
    )
    transitions = text.withColumn("line", explode(lines)).select(
        "entity",
        "file",
        xxhash64("path").alias("path_id"),
        "block_start",
        "line",
        monotonically_increasing_id().alias("position"),
        (rtrim(line, lit(" \r\n")) == "").alias("blank"),
        ends_inside_quotes(line).alias("ends_inside_from_outside"),
        ends_inside_quotes(line, from_inside=True).alias("ends_inside_from_inside"),
    )
    state_ddl = ", ".join(
        f"open_{state} boolean, record_{state} bigint" for state in _QUOTE_STATES
    )
    base_ddl = f"{transitions.schema.toNullable().toDDL()}, block bigint, leads boolean, trails boolean"
    return (
        transitions.mapInArrow(_track_quote_state, f"{base_ddl}, {state_ddl}")
        .withColumn("leading_line", when(col("leads"), struct("position", "line")))
        .drop("leads", *(f"ends_inside_from_{state}" for state in _QUOTE_STATES))
    )


@runs_in_tasks
def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track the quote state and record start of each line, for both initial states of its block.

    ``block`` is the position of the block's first line. ``leads`` flags the block's first non-blank
    line, and ``trails`` flags its last line in each batch.
    """
    block_key = None
    for batch in batches:
        block_keys = np.column_stack([batch["path_id"], batch["block_start"]])
        boundaries = np.flatnonzero((block_keys[1:] != block_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            lines = batch[start:end]
            positions = np.array(lines["position"])
            if tuple(block_keys[start]) != block_key:
                block_key = tuple(block_keys[start])
                block_id = positions[0]
                n_non_blank = [0]
                parser_states = {
                    "outside": (False, _CONTINUED_RECORD),
                    "inside": (True, _CONTINUED_RECORD),
                }
            non_blank = ~np.array(lines["blank"])
            n_non_blank = n_non_blank[-1] + np.cumsum(non_blank)
            new_columns = {
                "block": np.full(len(lines), block_id),
                "leads": non_blank & (n_non_blank == 1),
                "trails": positions == positions[-1],
            }
            transitions = [
                np.array(lines[f"ends_inside_from_{state}"]) for state in _QUOTE_STATES
            ]
            for state, (is_open, record_start) in parser_states.items():
                in_quotes = _compute_quote_states(is_open, *transitions)
                record_starts = np.maximum.accumulate(
                    np.where(in_quotes[:-1], record_start, positions)
                )
                new_columns[f"open_{state}"] = in_quotes[1:]
                new_columns[f"record_{state}"] = pa.array(
                    record_starts, mask=~(in_quotes[:-1] | in_quotes[1:])
                )
                parser_states[state] = in_quotes[-1], record_starts[-1]
            yield pa.record_batch(
                dict(zip(lines.column_names, lines.columns, strict=True)) | new_columns
            )


def _compute_quote_states(
    initial_state: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before each line and after the last line.

    Each line preserves the state, toggles it, or resets it to a fixed value. The state at any point
    is therefore the most recent reset value XOR the parity of the toggles since that reset.
    """
    parity = np.logical_xor.accumulate(np.append(False, from_outside & ~from_inside))
    is_reset = np.append(True, from_outside == from_inside)
    last_reset_index = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    return (np.append(initial_state, from_outside) ^ parity)[last_reset_index] ^ parity


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Return each block's file header, ``starts_inside`` quote state and ``open_record`` position.

    State transitions compose across a file's blocks as they do across lines in
    ``_compute_quote_states``.
    """
    state_columns = [
        f"{prefix}_{state}" for prefix in ("open", "record") for state in _QUOTE_STATES
    ]
    file_window = Window.partitionBy("path_id", "file").orderBy("block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside, from_inside, parity = map(
        col, ["open_outside", "open_inside", "flipped"]
    )
    reset_value = when(from_outside == from_inside, from_outside != parity)
    last_reset_value = last(reset_value, True).over(preceding_window)
    header = first("leading_line", True).over(file_window)
    last_record_start = nullif(_select_by_quote_state("record"), lit(_CONTINUED_RECORD))
    return (
        lines.filter(col("trails") | isnotnull("leading_line"))
        .groupBy("entity", "file", "path_id", "block_start", "block")
        .agg(
            first("leading_line", True).alias("leading_line"),
            *(max_by(column, "position").alias(column) for column in state_columns),
        )
        .withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
        )
        .withColumn("starts_inside", coalesce(last_reset_value, lit(False)) != parity)
        .select(
            "entity",
            "file",
            "block",
            "starts_inside",
            last(last_record_start, True).over(preceding_window).alias("open_record"),
            header["position"].alias("header_position"),
            _strip_line_ending(header["line"]).alias("header_line"),
        )
    )
