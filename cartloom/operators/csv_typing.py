"""From split CSV records to typed rows, and reports on the records that don't make it.

Fields bind to columns by header name, row by row, so none of this needs a shuffle or a look at
the files beforehand.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    find_in_set,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    octet_length,
    posexplode_outer,
    replace,
    split,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from cartloom.functions.csv_fields import null_if_token, parse_value
from cartloom.operators.relational import union_all
from cartloom.runtime.scratch import materialize
from cartloom.schema import SOURCE_TABLES, TEXT, Table

# The faults of a single record. The first that applies is the one reported.
MALFORMED = "malformed"
INVALID = "invalid"
MISSING = "missing"
ERROR_TYPES = (MALFORMED, INVALID, MISSING)


def cast_records(records: DataFrame, table: Table) -> DataFrame:
    """Split records of ``table`` with its typed columns, a ``fault`` and a ``fault_column``.

    A record is malformed if it has more fields than its header or the header has an unknown or
    repeated name, invalid if a field doesn't fit its type, and missing if a required one is null.
    """
    carried = [
        name for name in records.columns if name not in ("header", "fields", "n_fields")
    ]
    for columns in _build_cast_projections(table):
        records = records.withColumns(columns)
    return records.select(*carried, *table.columns, "fault", "fault_column")


def find_invalid_fields(records: DataFrame) -> DataFrame:
    """Every field, of any entity, that its column's type can't store."""
    names_by_kind = {}
    for table in SOURCE_TABLES:
        for field in table.fields:
            names_by_kind.setdefault(field.kind, []).append(field.name)
    text = col("raw_value")
    is_unreadable = coalesce(
        *(
            when(col("column_name").isin(names), parse_value(text, kind).isNull())
            for kind, names in names_by_kind.items()
            if kind != TEXT
        )
    )
    return (
        _explode_fields(records)
        .filter(is_unreadable & null_if_token(text).isNotNull())
        .select("record_id", "entity", "file_name", "column_name", "raw_value")
    )


def count_missing_required(records: DataFrame) -> DataFrame:
    """Per entity and required column: how many well-formed records and files lack a value."""
    per_file = (
        _explode_fields(records)
        .groupBy("entity", "file_name", "column_name")
        .agg(
            count_if(col("position") == 0).alias("n_records"),
            count(null_if_token(col("raw_value"))).alias("n_filled"),
        )
        .groupBy("entity", "file_name")
        .agg(
            F.sum("n_records").alias("n_records"),
            map_from_entries(collect_list(struct("column_name", "n_filled"))).alias(
                "filled"
            ),
        )
    )
    # An entity without records is reported all the same.
    entities = explode(lit([table.name for table in SOURCE_TABLES]))
    no_file = records.sparkSession.range(1).select(
        entities.alias("entity"), lit(0).alias("n_records")
    )
    n_null = col("n_records") - zeroifnull(try_element_at("filled", "column_name"))
    return (
        per_file.unionByName(no_file, allowMissingColumns=True)
        .withColumn(
            "column_name",
            explode(_dispatch_by_entity(lambda t: lit(t.required_columns))),
        )
        .groupBy("entity", "column_name")
        .agg(
            F.sum("n_records").alias("n_checked"),
            F.sum(n_null).alias("n_null"),
            count_if(n_null > 0).alias("n_files"),
        )
    )


def find_key_conflicts(
    records: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """The incoming keys that occur more than once in the records and the ``stored`` tables.

    Keys compare as typed values and are reported as text. A record counts if it has a key,
    whatever its other fields hold.
    """
    keyed = [table for table in SOURCE_TABLES if table.key]
    parts = ("key_first", "key_second")

    def key_field(table: Table, index: int) -> Column:
        if index >= len(table.key):
            return lit(None)
        return get("fields", _header_position(table.key[index]) - 1)

    def key_text(table: Table, index: int) -> Column:
        if index >= len(table.key):
            return lit("")
        kind = next(
            field.kind for field in table.fields if field.name == table.key[index]
        )
        return parse_value(col(parts[index]), kind).cast("string")

    incoming = records.filter(col("entity").isin([table.name for table in keyed]))
    for index, part in enumerate(parts):
        incoming = (
            incoming.withColumn(part, _dispatch_by_entity(key_field, index))
            .withColumn(part, null_if_token(col(part)))
            .withColumn(part, _dispatch_by_entity(key_text, index))
        )
    has_key = ~_is_malformed_for_entity() & isnotnull(parts[0]) & isnotnull(parts[1])
    key = ["entity", *parts]
    counted = incoming.groupBy(key).agg(count_if(has_key).alias("n_incoming"))
    # Once their size is known, few incoming keys are sent to the stored ones, which stay in place.
    new_keys = materialize(counted.filter(col("n_incoming") > 0))

    def stored_keys(table: Table) -> DataFrame:
        values = [
            lit(table.name),
            *(col(name).cast("string") for name in table.key),
            lit(""),
        ]
        return stored[table.name].select(values[: len(key)]).toDF(*key)

    taken = union_all(map(stored_keys, keyed)).join(new_keys, key, "left_semi")
    return (
        new_keys.unionByName(taken, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.sum("n_incoming").alias("n_incoming"),
            count_if(isnull("n_incoming")).alias("n_stored"),
        )
        .filter(col("n_incoming") + col("n_stored") > 1)
    )


@cache
def _build_cast_projections(table: Table) -> list[dict[str, Column]]:
    """The projections of ``typed_records``, each building on the one before."""
    at = {name: col(f"_at_{name}") for name in table.columns}
    text = {name: col(f"_text_{name}") for name in table.columns}
    is_malformed = col("_malformed")
    invalid = (
        when(isnull(name) & text[name].isNotNull(), name) for name in table.columns
    )
    missing = (when(isnull(name), name) for name in table.required_columns)
    fault = (
        when(is_malformed, MALFORMED)
        .when(isnotnull("_invalid"), INVALID)
        .when(isnotnull("_missing"), MISSING)
    )
    return [
        {f"_at_{name}": _header_position(name) for name in table.columns},
        {"_malformed": _is_malformed(_count_present_columns(at.values()))},
        {"fields": when(~is_malformed, col("fields"))},
        {f"_text_{name}": get("fields", at[name] - 1) for name in table.columns},
        {f"_text_{name}": null_if_token(text[name]) for name in table.columns},
        {
            field.name: parse_value(text[field.name], field.kind)
            for field in table.fields
        },
        {"_invalid": coalesce(*invalid), "_missing": coalesce(*missing)},
        {
            "fault": fault,
            "fault_column": when(~is_malformed, coalesce("_invalid", "_missing")),
        },
    ]


def _explode_fields(records: DataFrame) -> DataFrame:
    """One row per header name of each well-formed record, so that one scan serves all entities."""
    pairs = arrays_zip(split("header", ",").alias("name"), col("fields").alias("text"))
    well_formed = when(~_is_malformed_for_entity(), pairs)
    return (
        records.withColumn("pairs", well_formed)
        .select("record_id", "entity", "file_name", posexplode_outer("pairs"))
        .filter(isnotnull("pos"))
        .select(
            "record_id",
            "entity",
            "file_name",
            col("pos").alias("position"),
            col("col.name").alias("column_name"),
            col("col.text").alias("raw_value"),
        )
    )


def _header_position(name: str) -> Column:
    """The place of a column in the record's header, from 1; 0 if the header lacks it."""
    return find_in_set(lit(name), "header")


def _count_present_columns(positions: Iterable[Column]) -> Column:
    return sum(least(position, lit(1)) for position in positions)


def _is_malformed(n_known: Column) -> Column:
    """A header with an unknown or repeated name has more names than distinct known ones."""
    n_names = octet_length("header") - octet_length(replace("header", lit(","))) + 1
    return greatest(n_names, "n_fields") > n_known


@cache
def _is_malformed_for_entity() -> Column:
    return _is_malformed(
        _dispatch_by_entity(
            lambda table: _count_present_columns(map(_header_position, table.columns))
        )
    )


def _dispatch_by_entity(expression: Callable[..., Column], *arguments) -> Column:
    """``expression(table, *arguments)`` for the table that the record's ``entity`` names."""
    entity = col("entity")
    return coalesce(
        *(
            when(entity == table.name, expression(table, *arguments))
            for table in SOURCE_TABLES
        )
    )
