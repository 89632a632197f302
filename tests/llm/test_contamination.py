import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartloom.llm.contamination import find_contamination, find_greedy_tiles
from cartloom.llm.jobs import decontamination, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_numbered_documents,
    generate_text,
    read_texts,
)


def brute_force_tiling(item: list, text: list, min_tile: int) -> list[tuple]:
    item, text, tiles = list(map(str, item)), list(map(str, text)), []
    while True:
        starts = (
            (i, j)
            for i in range(len(item))
            for j in range(len(text))
            if item[i] == text[j]
        )
        matches = [(i, j, len(commonprefix([item[i:], text[j:]]))) for i, j in starts]
        i, j, n = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if n < min_tile:
            return tiles
        item[i : i + n], text[j : j + n] = ["tiled in item"] * n, ["tiled in text"] * n
        tiles.append((i, j, n))


def make_benchmark(spark, items: list[str | None]):
    return make_numbered_documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(*[st.lists(st.integers(1, 2), max_size=50)] * 2, st.integers(1, 5))
def test_tiling_matches_brute_force(item, text, min_tile):
    tiles = find_greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_tile
    )
    assert tiles == brute_force_tiling(item, text, min_tile)


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_finds_all_pairs_meeting_coverage_threshold(
    spark, like_a_cluster, filter_words
):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(2, 16)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(60)]
    expected = [
        {
            item_id: tiles
            for item_id, item in enumerate(items)
            for tiles in [brute_force_tiling(item, text, 4)]
            if 2 * sum(length for _, _, length in tiles) >= len(item)
        }
        for text in texts
    ]
    corpus_df = make_numbered_documents(spark, list(map(" ".join, texts)))
    benchmark_df = make_benchmark(spark, list(map(" ".join, items)))
    actual = collect_sorted_by_id(
        find_contamination(corpus_df, benchmark_df, filter_words=filter_words),
        "matches",
    )
    assert any(expected) and not all(expected)
    assert [
        {m.item_id: list(map(tuple, m.tiles)) for m in matches} for matches in actual
    ] == expected


def test_detects_reordered_and_reformatted_items(spark):
    rng = random.Random(2)
    sentences = [generate_text(rng, 6) for _ in range(5)]
    item = ". ".join(sentences)
    texts = [
        f" {generate_text(rng, 3)}zz ".join(reversed(sentences)),
        f"{generate_text(rng, 50_000)} «{item.upper().replace(' ', '—')}»",
        " ".join(sentences[:2]),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark(spark, [item, None, "", "one"])
    result_df = find_contamination(
        make_numbered_documents(spark, texts), benchmark_df.union(benchmark_df)
    )
    assert collect_sorted_by_id(result_df, "matches.coverage") == [[1.0], [1.0]] + [
        []
    ] * (len(texts) - 2)


def test_report_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    flags = collect_sorted_by_id(decontamination(spark, sample_dir), "contaminated")
    assert any(flags)
    for text, is_flagged in zip(
        map(normalize, read_texts(sample_dir)), flags, strict=True
    ):
        has_partial_match = any(
            item[:40] in text or item[-40:] in text for item in items
        )
        assert any(item in text for item in items) <= is_flagged <= has_partial_match
