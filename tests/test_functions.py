"""Tests for column expressions. The edge-case and corrupted strings here are synthetic."""

import csv
import io
import json
import math
import re
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cartloom import schema
from cartloom.functions import csv_fields
from cartloom.functions.geo import EARTH_RADIUS_KM, great_circle_km
from cartloom.functions.json_documents import is_json
from cartloom.functions.text import (
    ASCII_TRANSLITERATIONS,
    normalize_text,
    unaccent,
    words,
)
from tests import csv_model
from tests.awkward_data import JSON_DOCUMENTS, FIELD_VALUES_BY_TYPE

batches = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply_column_function(spark, function, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [row[0] for row in df.select(function(col("text"))).collect()]


def test_normalizes_city_names_idempotently(spark):
    cases = {
        "  SÃO   Paulo ": "sao paulo",
        "Sa\u0303o Paulo": "sao paulo",
        "Herval d'Oeste": "herval d oeste",
        "Embu-Guaçu / SP": "embu guacu sp",
        "Vila 31 de Março": "vila 31 de marco",
        "Straße ÆØ Œuf Łódź": "strasse aeo oeuf lodz",
        "***": "",
        None: None,
    }
    assert apply_column_function(spark, normalize_text, cases) == list(cases.values())
    assert apply_column_function(spark, normalize_text, cases.values()) == list(
        cases.values()
    )
    assert apply_column_function(spark, words, ["Não, NÃO!", " "]) == [
        ["nao", "nao"],
        [],
    ]
    assert apply_column_function(spark, unaccent, ["São JOÃO, Øß 🙂"]) == [
        "Sao JOAO, Oss 🙂"
    ]


def test_normalization_matches_unicode_nfd_for_all_decomposable_characters(spark):
    def normalize_reference(text):
        decomposed = unicodedata.normalize("NFD", text.lower())
        letters = (
            ASCII_TRANSLITERATIONS.get(c, c)
            for c in decomposed
            if unicodedata.category(c)[0] != "M"
        )
        return re.sub("[^a-z0-9]+", " ", "".join(letters)).strip()

    characters = (chr(code_point) for code_point in range(sys.maxunicode))
    texts = [
        f"a{c}b" for c in characters if unicodedata.decomposition(c) or c < "\u0370"
    ]
    assert apply_column_function(spark, normalize_text, texts) == list(
        map(normalize_reference, texts)
    )


@batches
@given(
    st.lists(
        st.lists(st.text(' ,"\\\n\r\x00#é🙂a'), min_size=1, max_size=5), min_size=40
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = list(map(to_csv_line, records))
    assert apply_column_function(spark, csv_fields.split_fields, lines) == records
    first_lines = [text.partition("\n")[0] for text in lines]
    open_quote_flags = apply_column_function(
        spark, csv_fields.ends_inside_quotes, first_lines
    )
    assert open_quote_flags == ["\n" in text for text in lines]


def test_very_long_fields_are_not_truncated(spark):
    line = 'a,"' + '"",\n' * 200_000 + '",b'
    assert apply_column_function(spark, csv_fields.split_fields, [line]) == [
        ["a", '",\n' * 200_000, "b"]
    ]
    assert apply_column_function(spark, csv_fields.as_line, [line]) == [line]


def test_malformed_quoting_does_not_affect_other_lines(spark):
    malformed_lines = ['a,"open', '5" disk,b', "a\nb", "\t", '"a"b,c', '"', ""]
    sanitized_lines = apply_column_function(spark, csv_fields.as_line, malformed_lines)
    parsed_records = list(csv.reader(io.StringIO("\n".join(sanitized_lines))))
    assert parsed_records == apply_column_function(
        spark, csv_fields.split_fields, malformed_lines
    )


@pytest.mark.parametrize("kind", FIELD_VALUES_BY_TYPE)
def test_parse_value_matches_reference_for_each_type(spark, kind):
    texts = [
        text
        for valid, invalid in FIELD_VALUES_BY_TYPE.values()
        for text in valid + invalid
    ]
    texts += [
        "1e-999999999",
        "1e999999999",
        "0." + "0" * 60 + "1",
        "0" * 60 + "7",
        "1" * 60,
    ]
    texts += [
        "2." + "4" + "9" * 50,
        "-0.004",
        "-2147483648.4",
        "Infinity",
        "1f",
        "--1",
        "1e",
        ".",
    ]
    parsed = apply_column_function(
        spark, lambda text: csv_fields.parse_value(text, kind), texts
    )
    assert parsed == [csv_model.parse_field(text, kind) for text in texts]


@batches
@given(
    st.lists(
        st.from_regex(r"\A[+-]?[0-9]{0,9}\.?[0459]{0,4}(e-?[0-9])?\Z"), min_size=40
    )
)
def test_numbers_round_half_away_from_zero(spark, texts):
    for kind in (schema.MONEY, schema.SMALLINT):
        parsed = apply_column_function(
            spark, lambda text, kind=kind: csv_fields.parse_value(text, kind), texts
        )
        assert parsed == [csv_model.parse_field(text, kind) for text in texts]


def test_is_json_rejects_trailing_content(spark):
    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    texts = [
        *JSON_DOCUMENTS[1:],
        "{}]",
        "1,2",
        '1,"b":2',
        "{} {}",
        "{'a': 1}",
        "01",
        '"a"',
        " ",
    ]
    assert apply_column_function(spark, is_json, texts) == list(map(is_valid, texts))


@pytest.mark.parametrize(
    ("coordinates", "degrees"),
    [
        ((10, 20, 10, 20), 0),
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((33, 7, -33, -173), 180),
    ],
)
def test_great_circle_distance(spark, coordinates, degrees):
    distance_km = (
        spark.range(1).select(great_circle_km(*map(lit, coordinates))).first()[0]
    )
    assert distance_km == pytest.approx(
        math.radians(degrees) * EARTH_RADIUS_KM, rel=1e-7, abs=0
    )
