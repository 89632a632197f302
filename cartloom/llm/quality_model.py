"""Document quality classifier using gated-attention multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes each passage,
pools the encodings with learned attention weights, and scores the result. This lets one low-quality
passage lower the score of a long document, where document-level averages would hide it.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartloom.llm import tokens
from cartloom.llm.frames import to_valid_utf8, with_arrow_columns
from cartloom.llm.learning import (
    Parameters,
    minimize_adam,
    collect_labelled_sample,
    sigmoid,
)

_BYTE_BINS = 129
_LENGTH_BINS = 16
_WORD_BINS = 64
_REPEAT_BINS = 5
_N_FEATURES = _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + _REPEAT_BINS + 1
_N_ENCODED, _N_GATES = 32, 16
_N_STEPS = 600
_BATCH_DOCUMENTS = 64
_RATE = 0.02
_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    parameters: Parameters
    passage_words: int


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    target: str = "quality",
    passage_words: int = 64,
    max_documents: int = 8000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels[target]`` from text alone, joining labels on ``doc_id``.

    Training uses a sample of complete texts, capped by ``max_documents`` and ``max_bytes``. Null
    labels are ignored and duplicates count once. With no labels, the model always predicts 0.5.
    """
    encode = partial(_pack_passage_features, passage_words=passage_words)
    packed, targets = collect_labelled_sample(
        documents, labels, [target], encode, max_documents, max_bytes
    )
    rng = np.random.default_rng(seed)
    parameters = init_parameters(rng)
    if len(targets):
        values, bounds = tokens.unpack(packed, np.float16)
        features, bounds = values.reshape(-1, _N_FEATURES), bounds // _N_FEATURES

        def compute_batch_gradients(params: Parameters) -> Parameters:
            sampled_bags = rng.integers(len(targets), size=_BATCH_DOCUMENTS)
            bag_sizes = bounds[sampled_bags + 1] - bounds[sampled_bags]
            bag_idx, position = tokens.enumerate_groups(bag_sizes)
            batch = features[bounds[sampled_bags][bag_idx] + position].astype(float)
            grads = compute_gradients(
                params, batch, tokens.prefix_sums(bag_sizes), targets[sampled_bags, 0]
            )
            return {name: grad + _DECAY * params[name] for name, grad in grads.items()}

        parameters = minimize_adam(parameters, compute_batch_gradients, _N_STEPS, _RATE)
    return QualityModel(parameters, passage_words)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and per-passage ``attention`` weights that sum to 1.

    The score depends only on the text. Null or blank text is scored as one empty passage.
    """

    def score_batch(texts: pa.Array) -> tuple:
        features, bounds = extract_passage_features(texts, model.passage_words)
        result = forward(model.parameters, features, bounds)
        # Round because floating-point error in a matrix product depends on how rows are batched.
        return result.scores.round(9), tokens.as_lists(
            result.attention.round(9), bounds
        )

    return with_arrow_columns(
        documents, score_batch, "score double, attention array<double>", to_valid_utf8()
    )


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most ``passage_words`` words. The features are
    normalized histograms of bytes, word lengths, word hashes and repeat distances, plus the relative
    passage length, all square-root transformed.
    """
    words = tokens.words(texts)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    bounds = tokens.prefix_sums(n_passages)
    text_idx, position = tokens.enumerate_groups(n_words)
    passage_idx = (
        bounds[text_idx] + position * n_passages[text_idx] // n_words[text_idx]
    )

    def compute_frequencies(flat_bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(flat_bins, minlength=bounds[-1] * n_bins).reshape(
            -1, n_bins
        )
        return counts / np.maximum(counts.sum(1, keepdims=True), 1)

    hashes = words.hashes()
    lengths = words.ends - words.starts
    repeat_distance = np.zeros(len(hashes), np.int64)
    for lag in range(_REPEAT_BINS - 1, 0, -1):
        repeat_distance[lag:][
            (hashes[lag:] == hashes[:-lag]) & (position[lag:] >= lag)
        ] = lag
    word_bytes = np.minimum(words.data[tokens.is_word_byte(words.data)], _BYTE_BINS - 1)
    features = [
        compute_frequencies(
            np.repeat(passage_idx * _BYTE_BINS, lengths) + word_bytes, _BYTE_BINS
        ),
        compute_frequencies(
            passage_idx * _LENGTH_BINS + np.minimum(lengths, _LENGTH_BINS) - 1,
            _LENGTH_BINS,
        ),
        compute_frequencies(
            passage_idx * _WORD_BINS + (hashes % _WORD_BINS).astype(np.int64),
            _WORD_BINS,
        ),
        compute_frequencies(passage_idx * _REPEAT_BINS + repeat_distance, _REPEAT_BINS),
        np.bincount(passage_idx, minlength=bounds[-1])[:, None] / passage_words,
    ]
    return np.sqrt(np.hstack(features)), bounds


def init_parameters(rng: np.random.Generator) -> Parameters:
    return {
        "encoder": rng.normal(0, 0.3, (_N_FEATURES, _N_ENCODED)),
        "encoder_bias": np.zeros(_N_ENCODED),
        "signal": rng.normal(0, _N_ENCODED**-0.5, (_N_ENCODED, _N_GATES)),
        "gate": rng.normal(0, _N_ENCODED**-0.5, (_N_ENCODED, _N_GATES)),
        "attention": rng.normal(0, _N_GATES**-0.5, _N_GATES),
        "head": np.zeros(_N_ENCODED),
        "head_bias": np.zeros(1),
    }


class Activations(NamedTuple):
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(
    params: Parameters, features: np.ndarray, bounds: np.ndarray
) -> Activations:
    bag_starts, (bag_idx, _) = bounds[:-1], tokens.enumerate_groups(np.diff(bounds))
    encoded = np.tanh(features @ params["encoder"] + params["encoder_bias"])
    signal = np.tanh(encoded @ params["signal"])
    gate = sigmoid(encoded @ params["gate"])
    logits = (signal * gate) @ params["attention"]
    weights = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_idx])
    attention = weights / np.add.reduceat(weights, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ params["head"] + params["head_bias"])
    return Activations(encoded, signal, gate, attention, pooled, scores)


def compute_gradients(
    params: Parameters, features: np.ndarray, bounds: np.ndarray, targets: np.ndarray
) -> Parameters:
    """Return mean cross-entropy gradients. Each ``d_x`` is with respect to pre-activation ``x``."""
    encoded, signal, gate, attention, pooled, scores = forward(params, features, bounds)
    bag_idx, _ = tokens.enumerate_groups(np.diff(bounds))
    d_score = (scores - targets) / len(targets)
    weighted_error = attention * d_score[bag_idx]
    d_logit = weighted_error * ((encoded - pooled[bag_idx]) @ params["head"])
    d_gated = np.outer(d_logit, params["attention"])
    d_signal = d_gated * gate * (1 - signal**2)
    d_gate = d_gated * signal * gate * (1 - gate)
    attention_path_grad = d_signal @ params["signal"].T + d_gate @ params["gate"].T
    d_encoded = (np.outer(weighted_error, params["head"]) + attention_path_grad) * (
        1 - encoded**2
    )
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(0),
        "signal": encoded.T @ d_signal,
        "gate": encoded.T @ d_gate,
        "attention": d_logit @ (signal * gate),
        "head": d_score @ pooled,
        "head_bias": d_score.sum(keepdims=True),
    }


def _pack_passage_features(texts: pa.Array, passage_words: int) -> list[bytes]:
    features, bounds = extract_passage_features(texts, passage_words)
    return tokens.pack(features.astype(np.float16), bounds)
