"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output and the data directory. It ignores columns
outside the ``documents`` schema and returns empty output for empty input. IDs may be null or
duplicated: rows are identified by ID and text, and null IDs sort last.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cartloom.llm.contamination import find_contamination
from cartloom.llm.frames import WORD_PATTERN, store_and_cleanup
from cartloom.llm.jobs import CURRICULUM, read_table, read_texts
from cartloom.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from cartloom.llm.near_duplicates import group_near_duplicates
from cartloom.llm.quality_rules import apply_quality_rules
from cartloom.llm.repeated_lines import remove_repeated_lines

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return apply_quality_rules(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is updated to match. Documents with no removed lines, even null ones, are unchanged.
    """
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    deduplicated_df = remove_repeated_lines(docs.select(COLUMNS)).withColumn(
        "n_chars", n_chars
    )
    return deduplicated_df.filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    ).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate group. Texts without words are not grouped."""
    grouped_df = group_near_duplicates(docs.select(COLUMNS), merge_repeated_rows=True)
    return grouped_df.filter("is_first").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream: one row per document occurrence, with size, epoch and position.

    A null source is treated as a separate source, and texts without words are excluded.
    """
    docs = docs.select(COLUMNS)
    plan = plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM))
    return build_training_order(docs, plan).select(
        *COLUMNS, "size", "epoch", "position"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results as Parquet."""
    return _run_stages(spark, STAGES, sf_dir)


def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    """Run the stages in order, keeping at most two copies of the corpus on disk.

    A stage's intermediate input and temporary tables are deleted once its output is written.
    """
    *upstream_stages, (_, stage) = stages
    if not upstream_stages:
        return stage(spark, read_texts(spark, sf_dir), sf_dir)
    docs = store_and_cleanup(spark, lambda: _run_stages(spark, upstream_stages, sf_dir))
    return stage(spark, docs, sf_dir)
