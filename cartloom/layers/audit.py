"""Reconcile row counts and monetary totals from the source files through every layer.

Each total is recomputed from the files or the stored table, never taken from a load report. The
audit is read-only.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    zeroifnull,
)

from cartloom.layers.marts import FACT_ORDERS
from cartloom.layers.staging import STAGING_TABLES
from cartloom.operators.csv_typing import cast_records
from cartloom.operators.relational import union_all
from cartloom.schema import (
    GEOLOCATION,
    ITEMS,
    MONEY,
    ORDERS,
    PAYMENTS,
    SOURCE_TABLES,
    Table,
)
from cartloom.sources.csv_records import CsvSource
from cartloom.sources.warehouse import Warehouse

_LAYERS = ["source", "raw", "staging", "marts"]


def audit_layers(warehouse: Warehouse, source: CsvSource) -> DataFrame:
    """Compare each layer (``found``) with the previous one (``expected``) per entity and measure.

    Source totals include rejected files, so a load that dropped records fails the audit.
    """
    layer_window = Window.partitionBy("entity", "measure").orderBy(
        array_position(lit(_LAYERS), col("layer"))
    )
    return (
        union_all(_compute_layer_totals(warehouse, source))
        .withColumn("expected", lag("found").over(layer_window))
        .select("layer", "entity", "measure", "expected", "found")
        .filter(col("layer") != "source")
        .withColumn("passed", col("found") == col("expected"))
    )


def _compute_layer_totals(
    warehouse: Warehouse, source: CsvSource
) -> Iterator[DataFrame]:
    for table, records_df in source.by_table(SOURCE_TABLES).items():
        yield _aggregate_measures(
            "source",
            cast_records(records_df, table),
            _build_table_measures(table, count("*")),
        )
        yield _aggregate_measures(
            "raw", warehouse.read(table.name), _build_table_measures(table, count("*"))
        )
    for name, (_, (table, *_)) in STAGING_TABLES.items():
        n_rows = F.sum("n_points") if table is GEOLOCATION else count("*")
        yield _aggregate_measures(
            "staging", warehouse.read(name), _build_table_measures(table, n_rows)
        )
    fact_measures = [
        (ORDERS, "rows", count("*")),
        (ITEMS, "rows", F.sum("n_items")),
        (ITEMS, "amount", F.sum("order_gross_value")),
        (PAYMENTS, "amount", F.sum("payment_value_total")),
    ]
    yield _aggregate_measures("marts", warehouse.read(FACT_ORDERS), fact_measures)


def _build_table_measures(
    table: Table, n_rows: Column
) -> list[tuple[Table, str, Column]]:
    amounts = [
        zeroifnull(F.sum(field.name)) for field in table.fields if field.kind == MONEY
    ]
    return [(table, "rows", n_rows)] + (
        [(table, "amount", sum(amounts))] if amounts else []
    )


def _aggregate_measures(
    layer: str, df: DataFrame, measures: list[tuple[Table, str, Column]]
) -> DataFrame:
    measure_structs = [
        struct(
            lit(layer).alias("layer"),
            lit(table.name).alias("entity"),
            lit(measure).alias("measure"),
            zeroifnull(total).cast("decimal(31,2)").alias("found"),
        )
        for table, measure, total in measures
    ]
    return df.agg(array(*measure_structs).alias("results")).select(inline("results"))
