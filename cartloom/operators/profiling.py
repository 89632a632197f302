"""Exact profiling of arbitrary tables, keyed by name. Each profile scans a table once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cartloom.operators.relational import lookup_join, union_all
from cartloom.operators.split_window import SplitWindow

Tables = Mapping[str, DataFrame]

_COLUMN_KEY = ["table_name", "column_name"]


def compute_table_shapes(tables: Tables) -> DataFrame:
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
        )
        for name, df in tables.items()
    )


def column_profile(tables: Tables) -> DataFrame:
    """Return each column's data type, null count and exact distinct count."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
                count("*").alias("n_rows"),
                count(column).alias("n_filled"),
                count_distinct(column).alias("n_distinct"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return unpivot_aggregates(name, df, column_stats)

    n_null = col("n_rows") - col("n_filled")
    return union_all(profile_table(name, df) for name, df in tables.items()).select(
        *_COLUMN_KEY,
        "position",
        "data_type",
        "n_rows",
        n_null.alias("n_null"),
        try_divide(n_null * 100, "n_rows").alias("null_pct"),
        "n_distinct",
    )


def profile_candidate_keys(
    tables: Tables, candidates: Mapping[str, Sequence[Sequence[str]]]
) -> DataFrame:
    """Return each candidate key's distinct count, maximum rows per value and uniqueness."""

    def profile_table(name: str) -> DataFrame:
        keys = candidates[name]
        columns = list(dict.fromkeys(column for key in keys for column in key))
        grouped_by = [when(grouping(column) == 0, column) for column in columns]
        counts = (
            tables[name]
            .groupingSets([list(key) for key in keys], *columns)
            .agg(concat_ws("+", *grouped_by).alias("grouped_by"), count("*").alias("n"))
        )
        key_stats = []
        for key in keys:
            n = when(
                col("grouped_by") == "+".join(sorted(key, key=columns.index)), col("n")
            )
            key_stats.append(
                struct(
                    lit("+".join(key)).alias("candidate"),
                    zeroifnull(F.sum(n)).alias("n_rows"),
                    count(n).alias("n_distinct"),
                    zeroifnull(F.max(n)).alias("max_rows_per_value"),
                )
            )
        return unpivot_aggregates(name, counts, key_stats)

    profiles = union_all(map(profile_table, candidates))
    return profiles.withColumn("is_unique", col("n_distinct") == col("n_rows"))


def compute_value_counts(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows per ``value``, cast to string, in the selected columns of each table."""
    return union_all(
        tables[name]
        .select(*(col(column).cast("string") for column in selected_columns))
        .unpivot([], list(selected_columns), "column_name", "value")
        .groupBy(lit(name).alias("table_name"), "column_name", "value")
        .agg(count("*").alias("n_rows"))
        for name, selected_columns in columns.items()
    )


def value_counts(tables: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return full frequency tables, with each value's ``share`` and ``position`` by frequency."""
    by_frequency = SplitWindow(_COLUMN_KEY, ["rarity", "value"])
    counts = by_frequency.slice(
        compute_value_counts(tables, columns).withColumn("rarity", -col("n_rows"))
    )
    totals = counts.groupBy(*_COLUMN_KEY).agg(F.sum("n_rows").alias("n_table_rows"))
    ranked = by_frequency.running_sums(counts, {"position": lit(1)})
    return lookup_join(ranked, totals, _COLUMN_KEY).select(
        *_COLUMN_KEY,
        "value",
        "n_rows",
        (col("n_rows") / col("n_table_rows")).alias("share"),
        col("position").cast("int"),
    )


def top_values(
    tables: Tables, columns: Mapping[str, Sequence[str]], k: int = 5
) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values.

    Each task shuffles only its local top ``k`` for the final ranking.
    """
    by_frequency = Window.partitionBy(*_COLUMN_KEY).orderBy(desc("n_rows"), "value")
    return (
        compute_value_counts(tables, columns)
        .filter(isnotnull("value"))
        .select(
            *_COLUMN_KEY,
            row_number().over(by_frequency).alias("position"),
            "value",
            "n_rows",
        )
        .filter(col("position") <= k)
    )


def find_duplicates(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate combinations of ``columns``, with ``n_copies`` and any ``extra_aggs``."""
    counts = df.groupBy(*columns).agg(*extra_aggs, count("*").alias("n_copies"))
    return counts.filter(col("n_copies") > 1)


def compute_domain_coverage(
    comparisons: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Compare the value counts of each named pair of single-column DataFrames."""

    def count_values(df: DataFrame, name: str) -> DataFrame:
        return df.toDF("value").dropna().groupBy("value").agg(count("*").alias(name))

    side = (
        when(isnull("n_right"), "left_only")
        .when(isnull("n_left"), "right_only")
        .otherwise("both")
    )
    return union_all(
        count_values(left, "n_left")
        .join(count_values(right, "n_right"), "value", "full")
        .select(
            lit(name).alias("comparison"),
            col("value").cast("string"),
            zeroifnull("n_left").alias("n_left"),
            zeroifnull("n_right").alias("n_right"),
            side.alias("side"),
        )
        for name, (left, right) in comparisons.items()
    )


def unpivot_aggregates(
    table_name: str, df: DataFrame, agg_structs: Sequence[Column]
) -> DataFrame:
    """Evaluate structs of aggregates over ``df`` in one pass and return one row per struct."""
    aggregated = df.agg(array(*agg_structs).alias("entries"))
    return aggregated.select(lit(table_name).alias("table_name"), inline("entries"))
