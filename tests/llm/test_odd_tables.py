"""Test every operator on nulls, duplicate rows, column name collisions and empty tables."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

from cartloom.llm.contamination import find_contamination
from cartloom.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from cartloom.llm.near_duplicates import group_near_duplicates
from cartloom.llm.personal_data import find_personal_data, train_span_model
from cartloom.llm.quality_model import score_quality, train_quality_model
from cartloom.llm.quality_rules import apply_quality_rules
from cartloom.llm.repeated_lines import remove_repeated_lines
from cartloom.llm.repeated_substrings import remove_repeated_substrings
from cartloom.llm.toxicity import score_toxicity, train_toxicity_chain
from cartloom.runtime.threads import map_concurrently
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

LONG_TEXT = generate_text(random.Random(1), 60_000)
REPEATED_TEXT = generate_text(random.Random(2), 50)
EDGE_CASE_ROWS = [
    *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (-1, LONG_TEXT, "a"),
    (None, None, None),
    (None, "no id", "a"),
    (20, REPEATED_TEXT, "a"),
    (20, REPEATED_TEXT, "a"),
    (20, "same id", "a"),
]
# Column names that the operators use internally, plus one that needs quoting.
EXTRA_COLUMNS = [
    "id",
    "_id",
    "version",
    "_version",
    "_rank",
    "digest",
    "key",
    "line",
    "count",
    "a.`b",
]


def build_labels(corpus):
    return corpus.selectExpr(
        "doc_id", "nullif(abs(doc_id) % 3, 2) AS quality", "1 AS toxic"
    )


def classify_quality(corpus):
    return score_quality(
        corpus, train_quality_model(corpus, build_labels(corpus), max_bytes=9999)
    )


def classify_toxicity(corpus):
    chain = train_toxicity_chain(corpus, build_labels(corpus), ["quality", "toxic"])
    return score_toxicity(corpus, chain)


def find_spans(corpus):
    return find_personal_data(corpus, train_span_model(corpus))


def find_own_texts(corpus):
    return find_contamination(corpus, corpus.selectExpr("doc_id AS item_id", "text"))


def mix(corpus):
    plan = plan_mix(
        corpus,
        assign_schedules_round_robin(corpus, [[1, 1]]),
        budget_ratio=1,
        max_epochs=1,
    )
    return build_training_order(corpus, plan)


# Maps each operator to an output column and a predicate it must satisfy for null or empty text.
OPERATORS = {
    remove_repeated_substrings: ("removed_spans", lambda spans: spans == []),
    remove_repeated_lines: ("removed_lines", lambda lines: lines == []),
    group_near_duplicates: ("n_shingles", lambda n: n == 0),
    classify_quality: ("score", lambda score: 0 <= score <= 1),
    find_spans: ("spans", lambda spans: spans == []),
    find_own_texts: ("matches", lambda matches: matches == []),
    classify_toxicity: ("toxic_score", lambda score: 0 <= score <= 1),
    mix: ("size", None),
    apply_quality_rules: ("kept", lambda is_kept: is_kept is False),
}


def apply_to(spark, rows, operator):
    column_names = [*EXTRA_COLUMNS, OPERATORS[operator][0].upper()]
    result_df = operator(
        documents(spark, rows).select(
            "*", *(lit("own").alias(name) for name in column_names)
        )
    )
    return result_df.dtypes, result_df.collect()


@pytest.fixture(scope="module")
def on_odd_rows(spark):
    return map_concurrently(spark, partial(apply_to, spark, EDGE_CASE_ROWS), OPERATORS)


@pytest.fixture(scope="module")
def on_no_rows(spark):
    return map_concurrently(spark, partial(apply_to, spark, []), OPERATORS)


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_input_rows_and_columns(on_odd_rows, operator):
    (dtypes, rows), (output_column, empty_text_check) = (
        on_odd_rows[operator],
        OPERATORS[operator],
    )
    expected = [
        row for row in EDGE_CASE_ROWS if empty_text_check or (row[1] or "").strip()
    ]
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        expected
    )
    assert all(row[name] == "own" for row in rows for name in EXTRA_COLUMNS)
    assert [name for name, _ in dtypes if name.lower() == output_column] == [
        output_column
    ]
    assert all(empty_text_check(row[output_column]) for row in rows if not row.text)


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows_with_same_schema(
    on_odd_rows, on_no_rows, operator
):
    assert on_no_rows[operator] == (on_odd_rows[operator][0], [])
