"""Detect benchmark contamination with greedy string tiling, which is robust to reordering.

A *seed* is a token n-gram of the minimum tile length. A single scan extracts the excerpts of each
document that benchmark seeds can cover, and a join on seeds generates candidate excerpt-item pairs.
Each pair is then tiled longest match first, using rolling Karp-Rabin hashes (Wise, 1993).
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from cartloom.llm import tokens
from cartloom.llm.frames import (
    DOCUMENT_KEY,
    join_to_documents,
    key_columns,
    to_valid_utf8,
    store,
    with_arrow_columns,
)

_INITIAL_SEARCH_LENGTH = 16
_TILES_DDL = "array<struct<item_start: int, document_start: int, length: int>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
    filter_words: int = 1 << 20,
) -> DataFrame:
    """Flag documents whose tiles cover at least ``min_coverage`` of any benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tokenization ignores case and
    punctuation. A tile is a sequence of at least ``min_tile`` consecutive tokens shared by both
    texts, and tiles never overlap. Texts and items that are null or shorter than ``min_tile`` never
    match. Benchmark items are deduplicated, and duplicate documents get the same result.

    Only a Bloom filter of ``filter_words`` 8-byte words is broadcast. If the benchmark has far more
    seeds than that, more false positives reach the join, but the result is unchanged. Adds:

    - ``matches``: the ``coverage``, ``item_id`` and ``tiles`` (as token offsets) of each matched
      item, sorted by coverage and then id, both descending
    - ``contaminated``: whether any item matched
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1"
        )
    items = store(
        with_arrow_columns(
            benchmark.select("item_id", to_valid_utf8().alias("text")).distinct(),
            partial(_compute_item_seeds, min_tile=min_tile),
            "item binary, n_tokens int, seeds array<bigint>",
            col("text"),
        )
        .drop("text")
        .withColumn("item_number", monotonically_increasing_id())
    )
    item_seeds = items.select(
        "item_number", "n_tokens", posexplode("seeds").alias("at", "seed")
    )
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, filter_words)
    )
    excerpts = store(
        with_arrow_columns(
            documents.select(*key_columns(), "text"),
            lambda texts: _extract_excerpts(texts, bloom_broadcast.value, min_tile),
            "excerpt binary, offsets binary, seeds array<bigint>",
            to_valid_utf8(),
        )
        .filter(size("seeds") > 0)
        .drop("text")
    )

    document_seeds = excerpts.select(
        *DOCUMENT_KEY, explode(array_distinct("seeds")).alias("seed")
    )
    candidate_seeds = store(
        _select_candidate_seeds(item_seeds, document_seeds, min_tile, min_coverage)
    )
    candidate_pairs = (
        document_seeds.join(candidate_seeds, "seed")
        .select(*DOCUMENT_KEY, "item_number")
        .distinct()
    )
    tiled_pairs = with_arrow_columns(
        candidate_pairs.join(items.drop("seeds"), "item_number").join(
            excerpts.drop("seeds"), DOCUMENT_KEY
        ),
        partial(_tile_pairs, min_tile=min_tile),
        f"tiles {_TILES_DDL}",
        *map(col, ["excerpt", "offsets", "item"]),
    )
    n_covered = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    matches = sort_array(collect_set(struct("coverage", "item_id", "tiles")), asc=False)
    document_matches = (
        tiled_pairs.withColumn("coverage", n_covered / col("n_tokens"))
        .filter(col("coverage") >= min_coverage)
        .groupBy(*DOCUMENT_KEY)
        .agg(matches.alias("matches"))
    )
    return join_to_documents(documents, store(document_matches)).withColumns(
        {"matches": coalesce("matches", array()), "contaminated": isnotnull("matches")}
    )


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_start, text_start, length)`` tiles, chosen longest first, then leftmost."""
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_tile)
    while np.count_nonzero(item_unmarked) >= min_tile:
        matches = _find_maximal_matches(
            item, item_unmarked, text, text_unmarked, search_length
        )
        if not matches:
            if search_length == min_tile:
                break
            search_length = max(search_length // 2, min_tile)
        max_length = max((length for _, _, length in matches), default=0)
        for i, j, length in sorted(
            match for match in matches if match[2] == max_length
        ):
            if (
                item_unmarked[i : i + length].all()
                and text_unmarked[j : j + length].all()
            ):
                item_unmarked[i : i + length] = text_unmarked[j : j + length] = False
                tiles.append((i, j, length))
    return tiles


def _find_maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    n: int,
) -> list[tuple[int, int, int]]:
    """Find matches of at least ``n`` unmarked tokens that can't be extended at either end."""
    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, n)
    text_starts, text_hashes = _hash_unmarked_windows(text, text_unmarked, n)
    starts_by_hash = defaultdict(list)
    for i, window_hash in zip(item_starts.tolist(), item_hashes.tolist(), strict=True):
        starts_by_hash[window_hash].append(i)

    matches = []
    hits = np.isin(text_hashes, item_hashes)
    for j, window_hash in zip(
        text_starts[hits].tolist(), text_hashes[hits].tolist(), strict=True
    ):
        for i in starts_by_hash[window_hash]:
            if (
                i
                and j
                and item[i - 1] == text[j - 1]
                and item_unmarked[i - 1] & text_unmarked[j - 1]
            ):
                continue
            max_length = min(len(item) - i, len(text) - j)
            item_slice = slice(i, i + max_length)
            text_slice = slice(j, j + max_length)
            is_match = (
                (item[item_slice] == text[text_slice])
                & item_unmarked[item_slice]
                & text_unmarked[text_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= n:
                matches.append((i, j, length))
    return matches


def _hash_unmarked_windows(
    values: np.ndarray, unmarked: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    n_unmarked = tokens.prefix_sums(unmarked)
    starts = np.flatnonzero(n_unmarked[n:] - n_unmarked[:-n] == n)
    return starts, tokens.karp_rabin(values, starts, starts + n)


def _select_candidate_seeds(
    item_seeds: DataFrame, document_seeds: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Select seeds for each item such that a contaminated document must contain at least one.

    Seeds with the highest document frequency are pruned while their combined coverage stays below
    ``min_coverage``, so that a common phrase doesn't join every item to every document.
    """
    seed_counts = store(item_seeds.join(document_seeds.groupBy("seed").count(), "seed"))
    token_position = explode(sequence("at", col("at") + min_tile - 1))
    frequency_window = Window.partitionBy("item_number").orderBy(desc("commonest"))
    frequency_cutoffs = (
        seed_counts.withColumn("token", token_position)
        .groupBy("item_number", "n_tokens", "token")
        .agg(F.max("count").alias("commonest"))
        .withColumn("coverage", row_number().over(frequency_window) / col("n_tokens"))
        .filter(col("coverage") >= min_coverage)
        .groupBy("item_number")
        .agg(F.max("commonest").alias("most"))
    )
    candidate_seeds = seed_counts.join(frequency_cutoffs, "item_number").filter(
        col("count") <= col("most")
    )
    return candidate_seeds.select("item_number", "seed").distinct()


def _build_bloom_filter(item_seeds: DataFrame, n_words: int) -> np.ndarray:
    """Build a Bloom filter with two bits per seed in one word, collecting at most ``n_words`` rows."""
    bits = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    word_index = (shiftrightunsigned("seed", 12) % n_words).alias("word")
    nonzero_words = (
        item_seeds.groupBy(word_index).agg(bit_or(bits).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _may_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    words = bloom_filter[(seeds >> 12).view(np.int64) % len(bloom_filter)]
    return (words >> (seeds & 63)) & (words >> (seeds >> 6 & 63)) & 1 == 1


def _compute_seeds(texts: pa.Array, min_tile: int) -> tuple[np.ndarray, ...]:
    """Return the token hashes, each text's token bounds, and each seed's start offset and hash."""
    terms = tokens.terms(texts)
    hashes = terms.hashes()
    text_indices, offsets = tokens.enumerate_groups(
        np.maximum(np.diff(terms.bounds) - min_tile + 1, 0)
    )
    starts = terms.bounds[text_indices] + offsets
    seeds = tokens.mix64(tokens.karp_rabin(hashes, starts, starts + min_tile))
    return hashes, terms.bounds, starts, seeds


def _compute_item_seeds(texts: pa.Array, min_tile: int) -> tuple:
    hashes, bounds, starts, seeds = _compute_seeds(texts, min_tile)
    seeds_by_item = tokens.as_lists(
        seeds.view(np.int64), np.searchsorted(starts, bounds)
    )
    return tokens.pack(hashes, bounds), np.diff(bounds), seeds_by_item


def _extract_excerpts(
    texts: pa.Array, bloom_filter: np.ndarray, min_tile: int
) -> tuple:
    """Filter each text's seeds, returning the covered tokens, their offsets and the passing seeds."""
    hashes, bounds, starts, seeds = _compute_seeds(texts, min_tile)
    passes_filter = _may_contain(bloom_filter, seeds)
    starts = starts[passes_filter]
    covered_indices = np.unique(starts[:, None] + np.arange(min_tile))
    excerpt_bounds = np.searchsorted(covered_indices, bounds)
    return (
        tokens.pack(hashes[covered_indices], excerpt_bounds),
        tokens.pack(
            covered_indices - np.repeat(bounds[:-1], np.diff(excerpt_bounds)),
            excerpt_bounds,
        ),
        tokens.as_lists(
            seeds[passes_filter].view(np.int64), np.searchsorted(starts, bounds)
        ),
    )


def _tile_pairs(
    excerpts: pa.Array, offsets: pa.Array, items: pa.Array, min_tile: int
) -> tuple:
    def tile_pair(
        excerpt: bytes, packed_offsets: bytes, item: bytes
    ) -> list[tuple[int, int, int]]:
        token_offsets = np.frombuffer(packed_offsets, np.int64)
        # Insert a non-matching sentinel token at each gap in the excerpt so no tile can span it.
        gaps = np.flatnonzero(np.diff(token_offsets) > 1) + 1
        text = np.insert(np.frombuffer(excerpt, np.uint64), gaps, 0)
        token_offsets = np.insert(token_offsets, gaps, -1)
        tiles = find_greedy_tiles(np.frombuffer(item, np.uint64), text, min_tile)
        return [(i, int(token_offsets[j]), length) for i, j, length in tiles]

    return (
        list(
            map(tile_pair, excerpts.to_pylist(), offsets.to_pylist(), items.to_pylist())
        ),
    )
