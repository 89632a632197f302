import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartloom.llm.jobs import substring_dedup
from cartloom.llm.repeated_substrings import (
    compute_bucket_pointers,
    remove_repeated_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    apply_random_edits,
    read_texts,
)
from tests.support import get_shared_data_path


def deduplicate_substrings_brute_force(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for data, ngrams in zip(encoded_texts, ngrams_by_doc, strict=True):
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                removal_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        deduplicated.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return deduplicated


def results(df) -> list[tuple[list, bytes]]:
    rows = collect_sorted_by_id(df, "removed_spans", "kept_bytes")
    return [(list(map(tuple, spans)), bytes(kept_bytes)) for spans, kept_bytes in rows]


@given(
    st.text("ab", min_size=1, max_size=12),
    st.text("ab", max_size=30),
    st.integers(8, 40),
)
def test_bucket_pointers_order_suffixes_by_prefix(pattern, noise, depth):
    data = (pattern * 9 + noise + pattern * 7).encode()
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    pairs = sorted(
        {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    )
    assert len(pairs) == len(dict(pairs))
    assert (np.diff([pointer for _, pointer in pairs]) > 0).all()


def test_matches_brute_force_on_boundary_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "c" * 3000,
        "é" * 150,
        "xyz" * 67 + "xy",
    ]
    for length in (199, 200, 201):
        passage = rng.randbytes(length).hex()[:length]
        texts += [f"<{passage}>", f"{generate_text(rng, 40)}({passage})"]
    halves = generate_text(rng, 20), generate_text(rng, 20)
    texts += [*halves, "".join(halves)]
    for period in range(1, 140, 7):
        periodic_text = (rng.randbytes(period).hex()[:period] * 300)[: 200 + period]
        texts.append(generate_text(rng, 50) + periodic_text + generate_text(rng, 50))
    original = generate_text(rng, 900)
    texts += [apply_random_edits(rng, original, n_edits) for n_edits in (3, 20, 40)]
    assert results(
        remove_repeated_substrings(make_numbered_documents(spark, texts))
    ) == deduplicate_substrings_brute_force(texts, 200)


def test_splitting_skewed_buckets_preserves_results(spark, like_a_cluster):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", weights=[9, 1], k=300)) for _ in range(60)]
    result_df = remove_repeated_substrings(
        make_numbered_documents(spark, texts), min_bytes=40, task_fragments=3
    )
    assert results(result_df) == deduplicate_substrings_brute_force(texts, 40)


def test_detects_duplicates_across_chunk_boundaries(spark):
    long_text = random.Random(5).randbytes(600_000).hex()
    spans = [
        (n * 2**18 - offset, n * 2**18 - offset + 200)
        for n, offset in enumerate([0, 1, 199], 1)
    ]
    texts = [long_text, *(long_text[start:end] for start, end in spans)]
    actual = results(remove_repeated_substrings(make_numbered_documents(spark, texts)))
    assert [removed_spans for removed_spans, _ in actual] == [spans, *[[(0, 200)]] * 3]


def test_empties_duplicate_rows_but_keeps_distinct_text_with_same_id(spark):
    duplicate_text = generate_text(random.Random(3), 60)
    unique_text = generate_text(random.Random(4), 60)
    result_df = remove_repeated_substrings(
        documents(spark, [(1, duplicate_text), (1, duplicate_text), (1, unique_text)])
    )
    assert sorted(row.kept_text for row in result_df.collect()) == ["", "", unique_text]


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(make_numbered_documents(spark, []), min_bytes=7)


def test_report_matches_brute_force(spark):
    data_dir = get_shared_data_path("sf0.001")
    expected = []
    for spans, kept_bytes in deduplicate_substrings_brute_force(
        read_texts(data_dir), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((len(kept_bytes) + n_removed, n_removed, len(spans), digest))
    report_df = substring_dedup(spark, data_dir)
    assert (
        collect_sorted_by_id(
            report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
