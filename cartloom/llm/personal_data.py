"""Detect personal data (PII) by weak supervision, with no hand-labelled spans (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on candidate spans across the corpus. Spark counts
how often each vote pattern occurs, and expectation-maximisation estimates each labeler's
reliability from their agreement. The resulting probabilistic labels train a span classifier, which
also uses shape and context features.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from cartloom.llm.frames import to_valid_utf8, store, with_arrow_columns
from cartloom.llm.learning import SparseRows, fit_logistic, sigmoid
from cartloom.llm.personal_data_labelers import (
    BASE_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)

_N_FEATURES = 1 << 16
_L2_PENALTY = 0.1
_EXAMPLES_PER_PATTERN = 500
# Prior on labeler reliability, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# The probability assigned to a span on which every labeler abstains.
_UNSUPPORTED_PROBABILITY = 0.02


@dataclass(frozen=True)
class SpanModel:
    reliabilities: dict[str, float]
    weights: np.ndarray
    bias: float


def train_span_model(documents: DataFrame, max_examples: int = 20_000) -> SpanModel:
    """Estimate labeler reliabilities on all ``documents`` and fit the span classifier.

    The classifier trains on at most ``max_examples`` distinct spans, stratified by kind and vote
    pattern so that rare ones are represented. With no training examples, it rejects every span.
    """
    featurized = with_arrow_columns(
        documents.select("text"),
        _featurize_candidates,
        "spans array<struct<kind: string, votes: array<tinyint>, features: array<int>>>",
        to_valid_utf8(),
    )
    spans = store(
        featurized.select(inline("spans")).groupBy("kind", "votes", "features").count()
    )

    # Safe to collect: there are at most 3 ** len(LABELERS) vote patterns.
    patterns = spans.groupBy("votes").agg(F.sum("count").alias("n")).collect()
    patterns.sort()
    reliabilities = estimate_reliabilities(
        _build_vote_matrix(patterns), np.array([row.n for row in patterns])
    )

    sort_hash = xxhash64("features")
    stratum_rank = row_number().over(
        Window.partitionBy("kind", "votes").orderBy(sort_hash)
    )
    stratified = spans.withColumn("turn", stratum_rank).filter(
        col("turn") <= _EXAMPLES_PER_PATTERN
    )
    examples = stratified.orderBy("turn", sort_hash).limit(max_examples).collect()
    votes = _build_vote_matrix(examples)
    targets = np.where(
        votes.any(1), _compute_posterior(votes, reliabilities), _UNSUPPORTED_PROBABILITY
    )
    weights, bias = fit_logistic(
        _build_feature_matrix([row.features for row in examples]), targets, _L2_PENALTY
    )
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist(), strict=True))
    return SpanModel(reliability_by_labeler, weights, bias if examples else -np.inf)


def find_personal_data(
    documents: DataFrame, model: SpanModel, threshold: float = 0.6
) -> DataFrame:
    """Add a ``spans`` column of detected personal data, ordered by start and then by kind.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the classifier's
    ``probability``, and ``is_base``. Base spans are the email and IP addresses, card numbers and
    international phone numbers that pass validation; they are always included and may overlap. The
    classifier adds candidates of other kinds that fail no validation check, score at least
    ``threshold`` and don't overlap a higher-ranked span.

    Spans depend only on the text, so duplicate rows get the same spans. Null or empty text has none.
    """
    return with_arrow_columns(
        documents,
        lambda texts: [
            [_predict_spans(text, model, threshold) for text in texts.to_pylist()]
        ],
        "spans array<struct<kind: string, start: int, end: int, probability: double,"
        " is_base: boolean>>",
        to_valid_utf8(),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``, merging overlapping spans into the first."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc.end + 1, span.start - acc.end)
        with_placeholder = concat(acc.text, gap, lit("["), span.kind, lit("]"))
        redacted = when(span.start >= acc.end, with_placeholder).otherwise(acc.text)
        return struct(redacted.alias("text"), greatest(acc.end, span.end).alias("end"))

    initial_state = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans,
        initial_state,
        redact_span,
        lambda acc: concat(acc.text, substr(text, acc.end + 1)),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Assumes labelers make independent errors and are no worse than chance. A single vote carries no
    information about reliability, so only patterns with two or more votes are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        posterior = _compute_posterior(votes, reliabilities)[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        updated = np.maximum(
            (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES), 0.5
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            return updated
        reliabilities = updated


def _compute_posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _build_vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))


def _hash_span_features(span: Candidate) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", span.text))
    vote_features = [
        f"{name} {vote}"
        for name, vote in zip(LABELERS, span.votes(), strict=True)
        if vote
    ]
    kind_features = [
        "",
        f"votes {vote_features}",
        f"shape {shape}",
        f"length {len(span.text).bit_length()}",
        *(f"word {word}" for word in span.words()[:3] if span.kind == "name"),
        *(f"before {word}" for word in span.before[-2:]),
        *(f"after {word}" for word in span.after),
    ]
    feature_names = [*vote_features, *(f"{span.kind} {name}" for name in kind_features)]
    return [zlib.crc32(name.encode()) % _N_FEATURES for name in feature_names]


def _build_feature_matrix(features: list[list[int]]) -> SparseRows:
    columns = np.array([feature for row in features for feature in row], np.int64)
    rows = np.repeat(
        np.arange(len(features)), np.array([len(row) for row in features], np.int64)
    )
    return SparseRows(
        rows, columns, np.ones(len(columns)), (len(features), _N_FEATURES)
    )


def _featurize_candidates(texts: pa.Array) -> list[list]:
    def featurize(text: str) -> list[tuple]:
        return [
            (span.kind, span.votes(), _hash_span_features(span))
            for span in find_candidates(text)
        ]

    return [list(map(featurize, texts.to_pylist()))]


def _predict_spans(text: str, model: SpanModel, threshold: float) -> list[tuple]:
    scored = [
        (
            span.is_base(),
            float(sigmoid(model.weights[_hash_span_features(span)].sum() + model.bias)),
            span,
        )
        for span in find_candidates(text)
        if span.passes_checks()
    ]
    accepted, covered_mask = [], bytearray(len(text))
    for is_base, probability, span in sorted(scored, reverse=True):
        if (
            is_base
            or probability >= threshold
            and not any(covered_mask[span.start : span.end])
        ):
            covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            accepted.append((span.kind, span.start, span.end, probability, is_base))
    return sorted(
        accepted, key=lambda span: (span[1], span[4] and BASE_KINDS.index(span[0]))
    )
