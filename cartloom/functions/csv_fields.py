"""Parse fields, headers, nulls and typed values in the source files' CSV dialect.

Fields are comma-delimited. A double-quoted field can contain commas, line breaks and quotes
escaped as ``""``. Backslash is not an escape character, and text is never trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    transform,
    when,
)

from cartloom import schema

# The default pandas NA values. They are treated as null whether or not they are quoted.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers prevent backtracking, which could overflow the stack on long fields.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'(?<![^,])"{_QUOTED_TEXT_PATTERN}"'
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def ends_inside_quotes(line: Column, from_inside: bool = False) -> Column:
    """Return whether ``line`` ends inside an unclosed quoted field.

    The line starts a record, or continues a quoted field if ``from_inside`` is set. Only a quote
    at the start of a field opens a quoted field; anywhere else it is a literal character.
    """
    field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,'
    record_prefix = concat(lit('"'), line) if from_inside else line
    has_open_quote = record_prefix.rlike(
        rf'\A(?:{field_pattern})*+"{_QUOTED_TEXT_PATTERN}\z'
    )
    return when(line.contains('"'), has_open_quote).otherwise(from_inside)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields.

    ``from_csv`` is unsuitable because it pads or truncates every record to a fixed field count,
    which hides records that have more fields than their header.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_QUOTED_FIELD_PATTERN}[^,]*|[^,]*)")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def normalize_header(header_line: Column) -> Column:
    """Strip the byte-order mark and the quotes around column names from a header line."""
    is_normalized = ~header_line.contains('"') & ~header_line.startswith(
        BYTE_ORDER_MARK
    )
    without_bom = regexp_replace(header_line, f"^{BYTE_ORDER_MARK}", "")
    unquoted = regexp_replace(without_bom, r'(?<![^,])"(\w+)"(?![^,])', "$1")
    return when(is_normalized, header_line).otherwise(unquoted)


def as_line(record: Column) -> Column:
    """Serialize a record or header so that its fields round-trip through a CSV file.

    Well-formed text is unchanged. If a record would be skipped, split or merged with adjacent
    records on read (for example, because of an unclosed quote), all its fields are quoted.
    """
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\x00-\x1f]*+)'
    is_well_formed = record.rlike(
        rf"^(?!{BYTE_ORDER_MARK}|\z){field_pattern}(?:,{field_pattern})*+\z"
    )
    escaped = transform(split_fields(record), lambda f: replace(f, lit('"'), lit('""')))
    quoted = concat(lit('"'), array_join(escaped, '","'), lit('"'))
    return when(is_well_formed, record).otherwise(quoted)


def null_if_token(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid or out of range."""
    if data_type == schema.TEXT:
        return text
    if data_type == schema.STATE:
        return when(length(rtrim(text)) <= 2, substring(text, 1, 2))
    if data_type in (schema.TIME, schema.DATE):
        return when(
            text.rlike(_TIMESTAMP_PATTERN), text.try_cast(schema.TIME).cast(data_type)
        )

    # Validate with a regex because Spark's casts also accept values such as "Infinity" and "1d".
    is_number = text.rlike(_NUMBER_PATTERN)
    double_value = text.try_cast(schema.DOUBLE)
    if data_type == schema.DOUBLE:
        return when(is_number & (F.abs(double_value) < float("inf")), double_value)

    # Decimal casts round half away from zero, but can't handle an exponent like 1e-999999999.
    decimal_type = data_type if data_type == schema.MONEY else "decimal(19,0)"
    decimal_value = when(double_value == 0, lit(0).cast(decimal_type)).otherwise(
        text.try_cast(decimal_type)
    )
    return when(is_number, decimal_value.try_cast(data_type))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
