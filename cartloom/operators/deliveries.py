"""Validate the file names and headers of a CSV delivery before loading it."""

from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from cartloom.functions.csv_fields import normalize_header, split_fields
from cartloom.schema import SOURCE_TABLES

MISSING_FILE = "missing_file"
UNASSIGNED = "unassigned"
BAD_HEADER = "bad_header"
OK = "ok"


def check_delivery(files: DataFrame) -> DataFrame:
    """Validate each of a source's ``files()`` and report its status in ``verdict``.

    A table with no files gets one row with an empty file name. ``missing_columns`` lists the table
    columns absent from the header, and ``surplus_columns`` lists unknown or duplicate header names.
    A header fails validation if it has a surplus column or lacks a required one.
    """
    entities = explode(lit([table.name for table in SOURCE_TABLES])).alias("entity")
    tables = files.sparkSession.range(1).select(entities)
    expected = _entity_attribute("columns")
    required = _entity_attribute("required_columns")
    header_names = col("names")
    duplicates = F.filter(
        header_names, lambda name, index: name == get(header_names, index - 1)
    )
    surplus = array_union(array_except(header_names, expected), duplicates)
    status = (
        when(isnull("file_name"), MISSING_FILE)
        .when(expected.isNull(), UNASSIGNED)
        .when(
            size(surplus) + size(array_except(required, header_names)) > 0, BAD_HEADER
        )
        .otherwise(OK)
    )
    return (
        files.join(tables, "entity", "full")
        .withColumn(
            "names", sort_array(split_fields(normalize_header(col("header_line"))))
        )
        .select(
            "entity",
            coalesce("file_name", lit("")).alias("file_name"),
            zeroifnull("n_records").alias("n_records"),
            _sorted_or_empty(array_except(expected, header_names)).alias(
                "missing_columns"
            ),
            _sorted_or_empty(surplus).alias("surplus_columns"),
            status.alias("verdict"),
        )
    )


def _entity_attribute(attribute: str) -> Column:
    pairs = map(attrgetter("name", attribute), SOURCE_TABLES)
    return coalesce(*(when(col("entity") == name, lit(value)) for name, value in pairs))


def _sorted_or_empty(names: Column) -> Column:
    return coalesce(sort_array(names), array())
