import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

import corpus_pipeline
from cartloom.llm.jobs import read_texts
from cartloom.runtime.scratch import new_scratch_path
from cartloom.runtime.threads import map_concurrently
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    generate_text,
    apply_random_edits,
    split_words,
)

RNG = random.Random(1)
ITEM = generate_text(RNG, 30)
ORIGINAL = generate_text(RNG, 200)
FOOTER = generate_text(RNG, 8)
CLEAN_TEXTS = [generate_text(RNG, n_words) for n_words in (40, 50, 60, 30_000)]
ROWS = [
    (1, f"{ORIGINAL}\n{FOOTER}", "a"),
    (2, f"{ORIGINAL}\n{FOOTER}", "b"),
    (3, apply_random_edits(RNG, ORIGINAL, 3), "a"),
    (4, f"{CLEAN_TEXTS[0]}\n{FOOTER}!", None),
    (5, f"{generate_text(RNG, 30)} {ITEM}", "a"),
    (6, " | ".join(generate_text(RNG, 60).split()), "a"),
    (7, CLEAN_TEXTS[1], "b"),
    (7, CLEAN_TEXTS[1], "b"),
    (8, CLEAN_TEXTS[3], "c"),
    (None, CLEAN_TEXTS[2], "b"),
    *((doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)),
]
# Document IDs that each stage removes when run on the full input.
REMOVED_IDS_BY_STAGE = {
    "quality_rules": [6, *range(10, 16)],
    "line_dedup": [2],
    "jaccard_join": [2, 3, 7],
    "decontamination": [5],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(make_document_table(ROWS), path / "documents.parquet")
    benchmark = pa.table({"item_id": [1, None], "text": [ITEM, None]})
    pq.write_table(benchmark, path / "benchmark.parquet")
    return str(path)


def run_each_stage(spark, data_dir: str, rows: list[tuple]) -> dict[str, list]:
    column_names = ["kept", "removed_lines", "is_first", "contaminated", "size"]
    conflicting_columns = dict.fromkeys(column_names, lit(""))
    corpus = documents(spark, rows).withColumns(conflicting_columns)
    stages = dict(corpus_pipeline.STAGES)
    return map_concurrently(
        spark, lambda name: stages[name](spark, corpus, data_dir).collect(), stages
    )


def test_each_stage_removes_expected_rows_from_edge_case_input(spark, folder):
    results = run_each_stage(spark, folder, ROWS)
    for stage, removed_ids in REMOVED_IDS_BY_STAGE.items():
        expected_id_counts = Counter(row[0] for row in ROWS) - Counter(removed_ids)
        assert (
            Counter(row.doc_id for row in results[stage]) == expected_id_counts
        ), stage
        assert list(results[stage][0].asDict()) == corpus_pipeline.COLUMNS
    assert {row.text for row in results["source_mix"]} == {
        r[1] for r in ROWS if split_words(r[1])
    }


def test_each_stage_accepts_an_empty_table(spark, folder):
    assert not any(run_each_stage(spark, folder, []).values())


def test_single_file_is_partitioned_across_all_cores_without_data_loss(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    rows = [(i, random.Random(i).randbytes(50_000).hex()) for i in range(20 * n_cores)]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    result_df = read_texts(spark, str(tmp_path)).select(
        "doc_id", "text", spark_partition_id()
    )
    *columns, partition_ids = zip(*sorted(result_df.collect()), strict=True)
    assert (
        list(zip(*columns, strict=True)) == rows and len(set(partition_ids)) == n_cores
    )


def test_training_stream_contains_only_clean_documents(spark, folder):
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    existing_tables = set(scratch_dir.iterdir())
    stream = corpus_pipeline.run(spark, folder).collect()
    new_tables = set(scratch_dir.iterdir()) - existing_tables
    assert (
        sum("text" in pq.ParquetDataset(path).schema.names for path in new_tables) == 1
    )
    assert {row.text for row in stream} == {ROWS[0][1], *CLEAN_TEXTS}
    assert all(row.n_chars == len(row.text) for row in stream)
    assert max(Counter(row.text for row in stream).values()) == 2
    assert [row.position for row in stream] == sorted(row.position for row in stream)
