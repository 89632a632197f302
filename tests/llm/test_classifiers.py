"""Tests for the quality and toxicity classifiers. The low-quality and toxic text is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartloom.llm import jobs, quality_model
from cartloom.llm.learning import collect_labelled_sample
from cartloom.llm.toxicity import score_toxicity, train_toxicity_chain
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_document_table,
    make_numbered_documents,
    generate_text,
)


def compute_held_out_recall(
    spark, report_df, data_dir: str, prediction_col: str, label_col: str
) -> dict[int, float]:
    """Return the recall for each label on the held-out documents."""
    labels_df = jobs.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{label_col} AS label"
    )
    held_out_df = report_df.filter("held_out").join(labels_df, "doc_id")
    hits_df = held_out_df.selectExpr(
        "label", f"int(int({prediction_col}) = label) AS hit"
    )
    return dict(hits_df.groupBy("label").avg("hit").collect())


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = quality_model.init_parameters(rng)
    model["head"] = rng.normal(size=model["head"].shape)
    texts = pa.array(["", "A b c d! e", generate_text(random.Random(1), 9)])
    passages, bounds = quality_model.extract_passage_features(texts, passage_words=2)
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(parameters) -> float:
        scores = quality_model.forward(parameters, passages, bounds).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in quality_model.compute_gradients(
        model, passages, bounds, targets
    ).items():
        step = rng.normal(scale=1e-6, size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(model | {name: model[name] + sign * step}) for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_attention_identifies_low_quality_passage_in_held_out_documents(spark):
    rng = random.Random(2)
    doc_passages = [[generate_text(rng, 16) for _ in range(12)] for _ in range(400)]
    noisy_index_by_doc = {}
    for doc_id in range(0, 400, 2):
        noisy_index_by_doc[doc_id] = rng.randrange(12)
        doc_passages[doc_id][noisy_index_by_doc[doc_id]] = generate_text(
            rng, 16
        ).replace(" ", "$$ ")
    corpus_df = make_numbered_documents(spark, list(map(" ".join, doc_passages)))
    labels_df = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS quality")
    model = quality_model.train_quality_model(corpus_df, labels_df, passage_words=16)
    predictions = collect_sorted_by_id(
        quality_model.score_quality(corpus_df, model), "score", "attention"
    )
    for doc_id, (score, attention) in list(enumerate(predictions))[300:]:
        assert sum(attention) == pytest.approx(1) and (score >= 0.7) == (
            doc_id not in noisy_index_by_doc
        )
        assert (
            doc_id not in noisy_index_by_doc
            or np.argmax(attention) == noisy_index_by_doc[doc_id]
        )


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    corpus_df = make_numbered_documents(
        spark, [f"{i % 90:010}" for i in range(100)] + ["x" * 999]
    )
    labels_df = spark.range(101).selectExpr("id AS doc_id", "1 AS y")

    def collect_sample(df, max_documents, max_bytes) -> list[bytes]:
        texts, _ = collect_labelled_sample(
            df,
            labels_df,
            ["y"],
            lambda chunk: chunk.cast("binary"),
            max_documents,
            max_bytes,
        )
        return texts.to_pylist()

    count_limited = collect_sample(corpus_df, 30, 500)
    byte_limited = collect_sample(corpus_df.repartition(5), 99, 205)
    assert len(set(count_limited)) == 30 and byte_limited == count_limited[:20]


def test_classifier_chain_uses_earlier_categories_as_features(spark):
    rng = random.Random(3)
    flags = [(rng.random() < 0.3, rng.random() < 0.3) for _ in range(900)]
    texts = [
        generate_text(rng, 20) + " nitwit" * rude + " smash" * angry
        for rude, angry in flags
    ]
    rows = [
        (i, rude, angry, rude and angry, False)
        for i, (rude, angry) in enumerate(flags[:700])
    ]
    categories = ["rude", "angry", "severe", "unseen"]
    corpus_df = make_numbered_documents(spark, texts)
    labels_df = spark.createDataFrame(rows, ["doc_id", *categories])
    chain = train_toxicity_chain(corpus_df, labels_df, categories)
    scores = collect_sorted_by_id(
        score_toxicity(corpus_df, chain), *(f"{name}_score" for name in categories)
    )
    assert (chain["severe"].weights[-2:] > 2).all()
    expected = [(rude, angry, rude and angry, False) for rude, angry in flags[700:]]
    assert ((np.array(scores[700:]) > 0.5) == expected).mean(axis=0).min() > 0.98


def test_quality_report_is_accurate_on_held_out_documents(spark, large_dir):
    report_df = jobs.quality_classifier(spark, large_dir)
    recall = compute_held_out_recall(
        spark, report_df, large_dir, "predicted", "quality"
    )
    assert recall[0] > 0.95 and recall[1] > 0.99


def test_toxicity_report_is_accurate_on_held_out_documents(spark, large_dir):
    recall = compute_held_out_recall(
        spark, jobs.toxicity(spark, large_dir), large_dir, "toxic", "toxic"
    )
    assert recall[0] > 0.99 and recall[1] > 0.85


@pytest.mark.parametrize("job", [jobs.quality_classifier, jobs.toxicity])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory, job):
    corpus = make_document_table(
        [(i, generate_text(random.Random(i), 9) + " odd" * (i % 2)) for i in range(80)]
    )
    held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(80)]

    def run_job(held_out_label: int) -> list:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        label_values = [held_out_label if held_out[i] else i % 2 for i in range(80)]
        labels = pa.table(
            {"doc_id": range(80), "quality": label_values, "toxic": label_values}
        )
        pq.write_table(corpus, corpus_dir / "documents.parquet")
        pq.write_table(labels, corpus_dir / "labels.parquet")
        return sorted(job(spark, str(corpus_dir)).collect())

    rows = run_job(0)
    assert rows == run_job(1) and [row.held_out for row in rows] == held_out
