import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartloom.llm.jobs import jaccard_join
from cartloom.llm.near_duplicates import group_near_duplicates, find_similar_pairs
from cartloom.llm.segment_index import JaccardThreshold, find_candidate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    apply_random_edits,
    read_texts,
    split_words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = tuple(word.encode().lower() for word in split_words(text))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(shingle_sets: list[set], min_percent: int = 75) -> list[tuple]:
    overlaps = (
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    pairs = (
        (i, j, n, len(shingle_sets[i]) + len(shingle_sets[j]) - n)
        for i, j, n in overlaps
        if n
    )
    return [pair for pair in pairs if 100 * pair[2] >= min_percent * pair[3]]


def brute_force_clusters(
    texts: list[str | None], width: int = 5, min_percent: int = 75
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    components = list(range(len(texts)))
    for i, j, _, _ in all_links(shingle_sets, min_percent):
        min_id, max_id = sorted((components[i], components[j]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    return list(zip(map(len, shingle_sets), components, strict=True))


def get_near_duplicate_components(
    spark, texts: list[str | None], **options
) -> list[tuple]:
    components_df = group_near_duplicates(
        make_numbered_documents(spark, texts), **options
    )
    return collect_sorted_by_id(components_df, "n_shingles", "component_id")


def test_matches_brute_force_near_threshold(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
        "b a",
    ]
    texts += ["x" * 99, "x" * 98 + "y"]
    for n_shingles in (*range(1, 30), 100, 400, 3000):
        words = generate_text(rng, n_shingles + 4).split()
        min_overlap = -(-n_shingles * 3 // 4)
        texts += [
            " ".join(words),
            " ".join(words[: min_overlap + 4]),
            " ".join(words[-min_overlap - 3 :]),
        ]
    edited_text = generate_text(rng, 300)
    texts += [edited_text := apply_random_edits(rng, edited_text, 8) for _ in range(40)]
    rng.shuffle(texts)
    assert get_near_duplicate_components(spark, texts) == brute_force_clusters(texts)


@pytest.mark.parametrize("percent", [55, 80])
def test_multi_block_groups_match_brute_force(spark, like_a_cluster, percent):
    rng = random.Random(percent)
    letters = "abcdefghijklmnopqrstuvwxyz"[: 16 if percent > 60 else 26]
    texts = [" ".join(rng.sample(letters, rng.randint(5, 11))) for _ in range(250)]
    expected = brute_force_clusters(texts, 1, percent)
    assert 20 < len({component for _, component in expected}) < 240
    options = {"shingle_words": 1, "min_percent": percent, "block_shingles": 1024}
    assert get_near_duplicate_components(spark, texts, **options) == expected


def test_finds_all_similar_pairs_and_one_pair_per_exact_duplicate(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, n_words) for n_words in (60, 90, 140)]
    texts = list({apply_random_edits(rng, text, 4): None for text in originals * 50})
    expected = all_links(list(map(shingles, texts)))
    assert 100 < len(expected) < 3 * 50 * 49 / 2
    duplicate_pair = (0, len(texts), len(shingles(texts[0])), len(shingles(texts[0])))
    pairs_df = find_similar_pairs(
        make_numbered_documents(spark, [*texts, texts[0]]), block_shingles=8192
    )
    assert sorted(pairs_df.collect()) == sorted([*expected, duplicate_pair])


def test_allocation_skips_boilerplate_only_segments(spark):
    rng = np.random.default_rng(1)
    threshold = JaccardThreshold(75)
    boilerplate = rng.bytes(8 * 100)
    sizes = np.full(400, 200)
    pair_elements = [rng.bytes(8 * 95) for _ in range(200)]
    shingle_sets = {
        "set_id": range(400),
        "size": sizes,
        "spare_steps": threshold.spare_steps(sizes),
        "elements": [
            boilerplate + pair_elements[i // 2] + rng.bytes(8 * 5) for i in range(400)
        ],
    }
    groups = find_candidate_groups(
        spark.createDataFrame(pa.table(shingle_sets)), threshold
    ).collect()
    assert {(row.leader // 2, row.set_id) for row in groups} == {
        (i // 2, i) for i in range(400)
    }


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (4, "A B"),
        (4, "A B"),
        (4, "c"),
        (None, "d"),
        (9, ""),
        (10, ""),
    ]
    components_df = group_near_duplicates(documents(spark, rows)).orderBy(
        "text", "doc_id"
    )
    assert components_df.select(
        "text", "component_id", "component_size", "is_first"
    ).collect() == [
        ("", 9, 1, True),
        ("", 10, 1, True),
        ("A B", 4, 3, True),
        ("A B", 4, 3, True),
        ("a b", 4, 3, False),
        ("c", 4, 1, True),
        ("d", None, 1, True),
    ]


def test_report_matches_brute_force(spark, sample_dir):
    report_df = jaccard_join(spark, sample_dir)
    assert collect_sorted_by_id(
        report_df, "n_shingles", "component_id"
    ) == brute_force_clusters(read_texts(sample_dir))
