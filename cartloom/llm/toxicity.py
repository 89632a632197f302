"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model over a text's words and the predicted probabilities of the
preceding categories. Training uses out-of-fold probabilities, so that later models weight earlier
ones according to their performance on unseen texts.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartloom.llm import tokens
from cartloom.llm.frames import to_valid_utf8, with_arrow_columns
from cartloom.llm.learning import (
    SparseRows,
    fit_logistic,
    collect_labelled_sample,
    sigmoid,
)

# Keywords that identify the category of a text already labelled as toxic.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": ("destroy", "die", "hurt", "kill", "murder", "shoot", "stab"),
}

_STEM_BYTES = (4, 6)
_L2_PENALTY = 0.1
# A feature's log-likelihood ratio must exceed this factor times log(number of features tested).
_MIN_EVIDENCE = 0.6
_SELECTION_PASSES = 3


class CategoryModel(NamedTuple):
    """Model for one category. ``weights`` covers ``vocabulary``, then the preceding categories."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float


class FeatureBags(NamedTuple):
    """Distinct hashed features of each text in a batch, with per-text offsets in ``bounds``."""

    features: np.ndarray
    bounds: np.ndarray


def derive_category_labels(
    documents: DataFrame,
    labels: DataFrame,
    cues: Mapping[str, Sequence[str]] = CATEGORY_CUES,
    target: str = "toxic",
) -> DataFrame:
    """Derive category labels from ``target``: 1 if a toxic text contains a category keyword."""
    patterns = [
        rf"(?i)\b({'|'.join(map(re.escape, words))})\b" for words in cues.values()
    ]
    keyword_matches = with_arrow_columns(
        documents.select("doc_id", "text"),
        lambda texts: [
            pc.match_substring_regex(texts, pattern) for pattern in patterns
        ],
        ", ".join(f"`{category}` boolean" for category in cues),
        to_valid_utf8(),
    )
    target_label = col(target).cast("int")
    categories = [
        (target_label * col(category).cast("int")).alias(category) for category in cues
    ]
    labelled = labels.select("doc_id", target).join(keyword_matches, "doc_id")
    return labelled.select("doc_id", *categories, target)


def train_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    max_documents: int = 8000,
    max_bytes: int = 24 << 20,
) -> dict[str, CategoryModel]:
    """Train a chain on the binary ``categories`` columns of ``labels``, in the given order.

    Labels are joined on ``doc_id``. Training uses a sample of untruncated texts, limited by
    ``max_documents`` and ``max_bytes``. Rows with a null label are ignored, and texts are
    deduplicated to prevent leakage across folds. A category with no positive labels always gets
    probability 0.
    """
    packed, targets = collect_labelled_sample(
        documents, labels, categories, _pack_feature_bags, max_documents, max_bytes
    )
    bags = FeatureBags(*tokens.unpack(packed, np.uint32))
    encoded = pc.dictionary_encode(bags.features)
    folds = np.arange(len(targets)) % n_folds
    chain = {}
    previous_scores = np.empty((len(targets), 0))
    for category, y in zip(categories, targets.T, strict=True):
        chain[category] = _fit_category_model(
            bags, encoded, previous_scores, y, np.ones(len(y), bool)
        )
        out_of_fold = np.zeros(len(y))
        for fold in range(n_folds if len(chain) < len(categories) else 0):
            model = _fit_category_model(
                bags, encoded, previous_scores, y, folds != fold
            )
            out_of_fold[folds == fold] = _predict(model, bags, previous_scores)[
                folds == fold
            ]
        previous_scores = np.column_stack([previous_scores, out_of_fold])
    return chain


def score_toxicity(
    documents: DataFrame, chain: Mapping[str, CategoryModel]
) -> DataFrame:
    """Add a ``<category>_score`` probability column for each category in ``chain``.

    Scores depend only on the text. Null and blank texts get the same scores as any text with no
    in-vocabulary features.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        bags = _extract_feature_bags(texts)
        scores = np.empty((len(texts), 0))
        for model in chain.values():
            scores = np.column_stack([scores, _predict(model, bags, scores)])
        return list(scores.T)

    ddl = ", ".join(f"`{category}_score` double" for category in chain)
    return with_arrow_columns(documents, score_batch, ddl, to_valid_utf8())


def _extract_feature_bags(texts: pa.Array) -> FeatureBags:
    """Hash each term along with its fixed-length byte prefixes, which approximate stemming."""
    terms = tokens.terms(texts)
    stems = [
        terms._replace(ends=np.minimum(terms.ends, terms.starts + n))
        for n in _STEM_BYTES
    ]
    features = np.column_stack(
        [form.hashes().astype(np.uint32) for form in (terms, *stems)]
    )
    return FeatureBags(
        *tokens.distinct_per_text(features.ravel(), features.shape[1] * terms.bounds)
    )


def _pack_feature_bags(texts: pa.Array) -> list[bytes]:
    return tokens.pack(*_extract_feature_bags(texts))


def _predict(
    model: CategoryModel, bags: FeatureBags, previous_scores: np.ndarray
) -> np.ndarray:
    return sigmoid(
        _build_feature_matrix(model.vocabulary, bags, previous_scores).times(
            model.weights
        )
        + model.bias
    )


def _build_feature_matrix(
    vocabulary: np.ndarray, bags: FeatureBags, previous_scores: np.ndarray
) -> SparseRows:
    columns = pc.index_in(bags.features, pa.array(vocabulary))
    matched_indices = pc.indices_nonzero(columns.is_valid()).to_numpy().astype(np.int64)
    text_indices, category_indices = np.indices(previous_scores.shape).reshape(
        2, previous_scores.size
    )
    return SparseRows(
        np.concatenate(
            [
                np.searchsorted(bags.bounds, matched_indices, side="right") - 1,
                text_indices,
            ]
        ),
        np.concatenate(
            [columns.drop_null().to_numpy(), len(vocabulary) + category_indices]
        ),
        np.concatenate([np.ones(len(matched_indices)), previous_scores.ravel()]),
        (len(previous_scores), len(vocabulary) + previous_scores.shape[1]),
    )


def _fit_category_model(
    bags: FeatureBags,
    encoded: pa.DictionaryArray,
    previous_scores: np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryModel:
    """Select features and fit one category's model, using only the texts in ``train_mask``.

    Feature selection runs in passes, each targeting the remaining false negatives. This picks up
    words from rare languages, which are too infrequent to be significant among all positive texts.
    """
    model = CategoryModel(
        np.empty(0, np.uint32), np.zeros(previous_scores.shape[1]), -np.inf
    )
    is_false_negative = train_mask & (targets >= 0.5)
    is_negative = train_mask & (targets < 0.5)
    log_odds_ratios = {}
    train_row_indices = tokens.prefix_sums(train_mask)
    for _ in range(_SELECTION_PASSES):
        if not is_false_negative.any():
            break
        log_odds_ratios = (
            _select_discriminative_features(
                bags, encoded, is_false_negative, is_negative
            )
            | log_odds_ratios
        )
        vocabulary = np.array(list(log_odds_ratios), np.uint32)
        matrix = _build_feature_matrix(vocabulary, bags, previous_scores)
        row, column, value = (part[train_mask[matrix.row]] for part in matrix[:3])
        train_matrix = SparseRows(
            train_row_indices[row],
            column,
            value,
            (train_row_indices[-1], matrix.shape[1]),
        )
        penalties = _L2_PENALTY / np.square(
            [*log_odds_ratios.values(), *[1.0] * previous_scores.shape[1]]
        )
        model = CategoryModel(
            vocabulary, *fit_logistic(train_matrix, targets[train_mask], penalties)
        )
        is_false_negative &= matrix.times(model.weights) + model.bias < 0
    return model


def _select_discriminative_features(
    bags: FeatureBags,
    encoded: pa.DictionaryArray,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
) -> dict[int, float]:
    """Return the log odds ratios of significant features that occur mostly in positive texts.

    Without the significance test, the thousands of neutral words in a long text would together
    dominate its score.
    """
    features = encoded.dictionary.to_numpy()
    feature_ids = encoded.indices.to_numpy()
    pos_counts, neg_counts = (
        np.bincount(
            feature_ids[np.repeat(mask, np.diff(bags.bounds))], minlength=len(features)
        )
        for mask in (is_positive, is_negative)
    )
    base_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    pos_rate = (pos_counts + base_rate / 2) / (pos_counts + neg_counts + 0.5)
    pos_log_ratio = np.log(pos_rate / base_rate)
    neg_log_ratio = np.log((1 - pos_rate) / (1 - base_rate))
    log_likelihood_ratio = pos_counts * pos_log_ratio + neg_counts * neg_log_ratio
    is_selected = (pos_rate > max(base_rate, 0.5)) & (
        log_likelihood_ratio > _MIN_EVIDENCE * np.log(len(features) + 1)
    )
    return dict(
        zip(
            features[is_selected].tolist(),
            (pos_log_ratio - neg_log_ratio)[is_selected].tolist(),
            strict=True,
        )
    )
