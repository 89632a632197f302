"""Strict JSON validation and parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    map_filter,
    schema_of_variant,
    try_parse_json,
)


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    wrapped in an array and again in an object, since no trailing content can close both.
    """
    parsed_array = try_parse_json(concat(lit("["), text, lit("]")))
    parsed_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return parsed_array.isNotNull() & parsed_object.isNotNull()


def extract_numeric_fields(text: Column) -> Column:
    """Extract the top-level numeric fields of a JSON object as a map from name to double.

    Numeric strings are excluded. Returns null if the input is not a JSON object.
    """
    fields = try_parse_json(text).try_cast("map<string,variant>")
    numeric_fields = map_filter(
        fields,
        lambda _, value: schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
    )
    return numeric_fields.cast("map<string,double>")
