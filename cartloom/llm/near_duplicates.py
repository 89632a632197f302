"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Identical shingle sets are deduplicated.
2. Prefix filtering prunes sets that share too few shingles with other sets to meet the threshold.
3. ``segment_index`` assigns the remaining sets to candidate groups using the pigeonhole principle.
4. ``set_verification`` verifies the candidates exactly.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    when,
)

from cartloom.llm import tokens
from cartloom.llm.frames import (
    DOCUMENT_KEY,
    join_to_documents,
    key_columns,
    prefilter_by_key,
    store,
    total,
    text_or_empty,
    with_arrow_columns,
)
from cartloom.llm.key_matching import Entries, find_matching_entries
from cartloom.llm.segment_index import JaccardThreshold, find_candidate_groups
from cartloom.llm.set_verification import find_verified_components, find_verified_links

# The first prefix filter pass requires only 1/N of the overlap needed for a link.
_FIRST_PREFILTER_DIVISOR = 10

ShingleSets = tuple[np.ndarray, np.ndarray]


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_shingles: int = 1 << 18,
    merge_repeated_rows: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text that is null or has no words has no
    shingles and no links. Shingles are compared by 64-bit hash. ``block_shingles`` bounds task
    memory and doesn't affect the result. Rows with the same id and text count as ordinary
    duplicates; with ``merge_repeated_rows`` only one of them is returned. Adds:

    - ``n_shingles``: the size of the shingle set
    - ``component_id``: the minimum ``doc_id`` in the connected component, null only if all are null
    - ``component_size``: the number of rows in the component, including this one
    - ``is_first``: whether the row is the component's first by id, with ties broken by a hash of
      the text; true for all repeats of that row
    """
    threshold = JaccardThreshold(min_percent)
    fingerprints, distinct_sets, sets, groups = _generate_candidates(
        documents, shingle_words, threshold
    )
    components = store(
        find_verified_components(groups, sets, threshold, block_shingles)
    )

    linked = store(distinct_sets.join(components, "set_id"))
    component_stats = linked.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    linked_stats = linked.select("digest", "component").join(
        store(component_stats), "component"
    )
    unlinked = distinct_sets.join(components, "set_id", "left_anti")
    stats_by_digest = linked_stats.drop("component").unionByName(
        unlinked.select("digest", "first", "copies")
    )
    annotations = fingerprints.join(stats_by_digest, "digest").select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("copies").alias("component_size"),
        _is_representative().alias("is_first"),
    )
    return join_to_documents(
        documents, annotations.distinct(), once=merge_repeated_rows
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return the pairs linked by ``group_near_duplicates``.

    ``n_common`` and ``n_either`` are the intersection and union sizes of their shingle sets. Each
    set is represented by its first document, which is paired with the representatives of similar
    sets and with its own duplicates; ``doc_id`` is the earlier document and ``other_id`` the later.
    Unlike the groups, the pairs can grow quadratically with the number of near duplicates.
    """
    threshold = JaccardThreshold(min_percent)
    fingerprints, distinct_sets, sets, groups = _generate_candidates(
        documents, shingle_words, threshold
    )
    links = find_verified_links(groups, sets, threshold, block_shingles)
    sets_a, sets_b = (
        distinct_sets.select("set_id", "first", "size").toDF(
            side, f"first_{side}", f"size_{side}"
        )
        for side in "ab"
    )
    set_pairs = links.join(sets_a, "a").join(sets_b, "b")
    duplicates = fingerprints.join(distinct_sets.drop("size"), "digest").filter(
        ~_is_representative()
    )
    return set_pairs.select(
        least("first_a", "first_b")["doc_id"].alias("doc_id"),
        greatest("first_a", "first_b")["doc_id"].alias("other_id"),
        "n_common",
        expr("size_a + size_b - n_common").alias("n_either"),
    ).union(duplicates.select("first.doc_id", "doc_id", "size", "size"))


class _Candidates(NamedTuple):
    """Per-row fingerprints, distinct sets, the elements of linkable sets, and candidate groups."""

    rows: DataFrame
    distinct: DataFrame
    sets: DataFrame
    groups: DataFrame


def _generate_candidates(
    documents: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> _Candidates:
    shingle = partial(shingle_sets, width=shingle_words)
    texts = documents.select("doc_id", *key_columns(), text_or_empty().alias("text"))
    hashed_texts = with_arrow_columns(
        texts,
        partial(_fingerprint_shingle_sets, shingle=shingle),
        "size bigint, digest binary",
        col("text"),
    )
    # Texts without words use their document key as the digest so they aren't grouped together.
    fallback_digest = concat_ws(" ", *DOCUMENT_KEY).cast("binary")
    digest = when(col("size") > 0, col("digest")).otherwise(fallback_digest)
    fingerprints = store(hashed_texts.drop("text").withColumn("digest", digest))
    distinct_sets = store(
        fingerprints.groupBy("digest", "size")
        .agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
            count("*").alias("copies"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    sets = _find_linkable_sets(texts, distinct_sets, shingle, threshold)
    groups = find_candidate_groups(sets, threshold).join(
        distinct_sets.select("set_id", "size"), "set_id"
    )
    return _Candidates(fingerprints, distinct_sets, sets, store(groups))


def _is_representative() -> Column:
    return expr("id = first.id AND version = first.version")


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct shingle hashes in ascending order, and the per-text bounds."""
    words = tokens.words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    text_index, offset = tokens.enumerate_groups(n_shingles)
    starts = words.bounds[text_index] + offset
    shingles = tokens.karp_rabin(
        words.hashes(), starts, starts + np.minimum(n_words, width)[text_index]
    )
    return tokens.distinct_per_text(
        tokens.mix64(shingles), tokens.prefix_sums(n_shingles)
    )


def _fingerprint_shingle_sets(
    texts: pa.Array, shingle: Callable[[pa.Array], ShingleSets]
) -> tuple:
    shingles, bounds = shingle(texts)
    return np.diff(bounds), [
        xxhash.xxh3_128_digest(packed) for packed in tokens.pack(shingles, bounds)
    ]


def _find_linkable_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    shingle: Callable[[pa.Array], ShingleSets],
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return the distinct sets that share enough shingles with the rest of the corpus to link."""

    def pack_shingles(chunk: pa.Array) -> tuple:
        shingles, bounds = shingle(chunk)
        return tokens.pack(shingles, bounds), threshold.spare_steps(np.diff(bounds))

    sizes = distinct_sets.filter("size > 0").select(
        "first.id", "first.version", "set_id", "size"
    )
    n_shingles = total(distinct_sets, col("size") * col("copies"))
    candidates = _apply_prefix_filter(
        sizes,
        texts.select("id", "text"),
        shingle,
        n_shingles,
        threshold,
        _FIRST_PREFILTER_DIVISOR,
    )
    candidate_texts = prefilter_by_key(texts, candidates).join(candidates, DOCUMENT_KEY)
    packed = with_arrow_columns(
        candidate_texts,
        pack_shingles,
        "elements binary, spare_steps bigint",
        col("text"),
    )
    sets = store(packed.select("set_id", "size", "spare_steps", "elements"))
    linkable = _apply_prefix_filter(
        sets.select("set_id", "size"),
        sets.select("set_id", "elements"),
        partial(tokens.unpack, dtype=np.uint64),
        total(sets, "size"),
        threshold,
        one_in=1,
    )
    return sets.join(linkable, "set_id", "left_semi")


def _apply_prefix_filter(
    sizes: DataFrame,
    contents: DataFrame,
    extract_sets: Callable[[pa.Array], ShingleSets],
    n_shingles: int,
    threshold: JaccardThreshold,
    one_in: int,
) -> DataFrame:
    """Filter ``sizes`` to sets whose prefix has at least ``1 / one_in`` of the required overlap.

    If two sets share ``n`` shingles, the smallest ``k`` of those are among the smallest
    ``size - n + k`` shingles of each. Checking only that prefix therefore gives no false negatives.
    """

    def build_prefix_entries(owners: np.ndarray, chunk: pa.Array) -> Entries:
        shingles, bounds = extract_sets(chunk)
        min_overlaps = threshold.least_overlap(np.diff(bounds))
        set_index, offset = tokens.enumerate_groups(
            np.diff(bounds) - min_overlaps - (-min_overlaps // one_in)
        )
        zeros = np.zeros(len(set_index), np.int8)
        return Entries(
            shingles[bounds[set_index] + offset].byteswap(),
            owners[set_index],
            zeros,
            zeros,
        )

    prefix_fraction = 1 - threshold.percent / 100 * (1 - 1 / one_in)
    matches = find_matching_entries(
        contents, build_prefix_entries, math.ceil(n_shingles * prefix_fraction)
    )
    join_key = contents.columns[0]
    match_counts = sizes.join(
        matches.groupBy(col("owner").alias(join_key)).count(), join_key
    )
    meets_threshold = threshold.is_met(col("count") * one_in, col("size"))
    return store(match_counts.filter(meets_threshold).drop("count"))
