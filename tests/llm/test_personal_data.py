"""Tests for PII detection. All addresses, numbers, names and keys here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartloom.llm.jobs import personal_data
from cartloom.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    redact_spans,
    train_span_model,
)
from cartloom.llm.personal_data_labelers import find_candidates
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_numbered_documents,
    generate_text,
    read_texts,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text: str) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"@._+- (\n😀٣", "a@b.c", "0000", "000000", "1.2", "256", "+4"]
        )
    )
)
def test_base_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    base_spans = [span[:3] for span in find_candidates(text) if span.is_base()]
    assert sorted(base_spans) == sorted(find_reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "7", "a@", "7 ", "a-", "Ab", "+1 ", "\n7"])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    assert not any(
        span.is_base() for span in find_candidates(unit * 100_000 + "\n1 (at)")
    )


def test_name_candidates_exclude_arithmetic_signs():
    assert [span.text for span in find_candidates("×÷ ×÷1 and Søren Öztürk")] == [
        "Søren Öztürk"
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"×÷ İß٣²\n-", "Dr ", "Ab", "12", "DE89", "AB12", "(at)", ".a"]
        )
    )
)
def test_labelers_return_valid_votes_for_any_candidate(fragments):
    assert all(
        set(span.votes()) <= {-1, 0, 1} for span in find_candidates("".join(fragments))
    )


def test_estimates_reliabilities_from_labeler_agreement():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    correctness = np.where(rng.random((40_000, 4)) < true_reliabilities, 1, -1)
    votes = (
        correctness * rng.choice([-1, 1], (40_000, 1)) * (rng.random((40_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_detects_pii_and_ignores_hard_negatives(spark):
    cases = {
        "write to 😀 ann@example.org": "write to 😀 [email]",
        "or 10.0.0.1@example.org": "or [email]",
        "ann [at] example [dot] org": "[spelled_email]",
        "Dear Maria Garcia, hello": "Dear [name], hello",
        "call (555) 010-0199 now": "call [local_phone] now",
        "password=0a1b2c3d4e5f6a7b": "password=[secret]",
        "bank GB82 WEST 1234 5698 7654 32": "bank [iban]",
        "lives at 12 Imaginary Street": "lives at [address]",
        "card 4111 1111 1111 1111": "card [card]",
    }
    hard_negatives = ["commit 0a1b2c3d4e5f6a7b", "General Public License"]
    hard_negatives += ["4111111111111112", "1.2.3.456"]
    cases |= {text: text for text in [*hard_negatives, "Quiet Morning"]}
    rng = random.Random(1)
    corpus = [
        f"{generate_text(rng, 5)} {text} {generate_text(rng, 5)}"
        for text in cases
        for _ in range(15)
    ]
    spans_df = find_personal_data(
        make_numbered_documents(spark, [*cases]),
        train_span_model(make_numbered_documents(spark, corpus)),
    )
    redacted_df = spans_df.withColumn("text", redact_spans(col("text"), col("spans")))
    assert collect_sorted_by_id(redacted_df, "text") == list(cases.values())


def test_report_matches_reference_patterns(spark, sample_dir):
    report = sorted(personal_data(spark, sample_dir).collect())
    for row, text in zip(report, read_texts(sample_dir), strict=True):
        base_spans = ["{}:{}:{}".format(*span) for span in find_reference_spans(text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PII_RULES
        ] == base_spans
        for kind in REFERENCE_PII_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
