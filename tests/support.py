"""Helpers for building small exports and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cartloom import schema

ALL_TABLES = (
    *schema.SOURCE_TABLES,
    schema.ORDER_UPDATES,
    schema.MODEL_RUNS,
    schema.CSV_RECORDS,
)

# Maps each schema type to its Arrow type and the default used when a test omits a required column.
_ARROW_TYPES_AND_DEFAULTS = {
    schema.TEXT: (pa.string(), "x"),
    schema.STATE: (pa.string(), "XX"),
    schema.SMALLINT: (pa.int16(), 1),
    schema.INT: (pa.int32(), 1),
    schema.BIGINT: (pa.int64(), 1),
    schema.DOUBLE: (pa.float64(), 0.0),
    schema.MONEY: (pa.decimal128(10, 2), "0"),
    schema.DATE: (pa.date32(), "2024-01-01"),
    schema.TIME: (pa.timestamp("us"), "2024-01-01"),
}
_STRING_PARSERS = {
    schema.MONEY: Decimal,
    schema.DATE: date.fromisoformat,
    schema.TIME: datetime.fromisoformat,
}


def get_shared_data_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(table: schema.Table, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows; decimals, dates and timestamps may be strings."""
    assert all(set(row) <= set(table.columns) for row in rows)
    columns = {}
    for field in table.fields:
        arrow_type, default = _ARROW_TYPES_AND_DEFAULTS[field.kind]
        values = [
            row.get(field.name, default if field.required else None) for row in rows
        ]
        parse = _STRING_PARSERS.get(field.kind, str)
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[field.name] = pa.array(parsed, arrow_type)
    return pa.table(columns)


def create_dataframe(
    spark: SparkSession, table: schema.Table, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def rows_to_dicts(columns: str, *rows: Sequence) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_exports(output_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write a Parquet export for every table, leaving tables not named in ``rows`` empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = create_arrow_table(table, rows.pop(table.name, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(output_dir)


def read_rows(data_dir: str, table: schema.Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_reference_query(
    sql: str, data_dir: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Query the exports with DuckDB and return the rows, checking ``columns`` if provided."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(sql)
        assert columns is None or result.columns == list(columns), result.columns
        return result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write, on any thread, in a ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        v.normalize() if type(v) is Decimal else v for v in row if type(v) is not float
    ]
    return repr(exact_values), repr(
        [round(value, 6) + 0.0 for value in row if isinstance(value, float)]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
