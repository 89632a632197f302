"""Report jobs that run each operator with production settings on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cartloom.llm.contamination import find_contamination
from cartloom.llm.frames import text_or_empty
from cartloom.llm.html_text import extract_text
from cartloom.llm.mixing import plan_mix, assign_schedules_round_robin
from cartloom.llm.near_duplicates import group_near_duplicates
from cartloom.llm.personal_data import find_personal_data, train_span_model
from cartloom.llm.personal_data_labelers import BASE_KINDS
from cartloom.llm.quality_model import score_quality, train_quality_model
from cartloom.llm.quality_rules import BASE_RULES, apply_quality_rules
from cartloom.llm.repeated_lines import remove_repeated_lines
from cartloom.llm.repeated_substrings import remove_repeated_substrings
from cartloom.llm.toxicity import (
    CATEGORY_CUES,
    score_toxicity,
    derive_category_labels,
    train_toxicity_chain,
)
from cartloom.runtime.filesystem import FileSystem

# Source weights at the start, middle and end of training, averaging 5, 2 and 1. High-weight sources
# dominate early, and low-weight sources are upweighted towards the end.
CURRICULUM = ((6.0, 5.5, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))

_QUALITY_THRESHOLD = 0.7
_TOXICITY_THRESHOLD = 0.5
# Below this range a task per core isn't worth the overhead; above it Spark splits the files itself.
_REPARTITION_BYTES_PER_CORE = range(1 << 20, 128 << 20)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if too few input files would leave most cores idle."""
    df = read_table(spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > n_cores:
        return df
    bytes_per_core = FileSystem(spark, path).size(path) // n_cores
    return (
        df.repartition(n_cores) if bytes_per_core in _REPARTITION_BYTES_PER_CORE else df
    )


def is_held_out() -> Column:
    """Flag the 25% holdout set, whose labels are excluded from training. Null ids aren't in it."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and report removal statistics per document."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_substrings(read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or within an edit distance of one."""
    return remove_repeated_lines(read_texts(spark, data_dir)).select(
        "doc_id", _array_size("removed_lines").alias("n_removed_lines"), "text"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return group_near_duplicates(read_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on labels outside the holdout set and score every document."""
    documents = read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_quality(documents, train_quality_model(documents, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= _QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, along with counts and a digest of its base spans."""
    documents = read_texts(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return _array_size(F.filter(base_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return find_personal_data(documents, train_span_model(documents)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item, and report the best match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    best_match = get("matches", 0)
    return find_contamination(read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        _array_size("matches").alias("n_items"),
        best_match.item_id.alias("item_id"),
        best_match.coverage.alias("coverage"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-category toxicity probabilities and an overall toxic flag for each document."""
    documents = read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    categories = [*CATEGORY_CUES, "toxic"]
    classifier_chain = train_toxicity_chain(
        documents, derive_category_labels(documents, labels), categories
    )
    return score_toxicity(documents, classifier_chain).select(
        "doc_id",
        (col("toxic_score") >= _TOXICITY_THRESHOLD).alias("toxic"),
        *(f"{category}_score" for category in reversed(categories)),
        is_held_out().alias("held_out"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, ordered by first use."""
    documents = read_texts(spark, data_dir)
    plan = plan_mix(documents, assign_schedules_round_robin(documents, CURRICULUM))
    first_position = get("positions", 0).alias("first_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving block, list and table layout."""
    return extract_text(read_texts(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, whether it is kept, and which rules it fails."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _array_size(column: Column | str) -> Column:
    return size(column).cast("bigint")
