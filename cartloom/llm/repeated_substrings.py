"""Remove all long repeated substrings using bucket-pointer refinement of suffixes.

A *window* is the first ``min_bytes`` bytes of a suffix. Two windows are equal if their suffixes
share a bucket after the suffix array is sorted to that depth. The full suffix array is never
built, because that would shuffle one row per byte. Instead:

1. Each suffix is bucketed by its minimizer, the q-gram with the smallest hash in its window. Equal
   windows share a minimizer, as do most adjacent windows, so one row represents a *fragment* of
   many suffixes.
2. Most fragments are resolved by counts, without reading their bytes: a fragment alone in its
   bucket is unique, and a fragment with an exact duplicate is repeated in full.
3. Distinct fragments in the remaining buckets are refined in tasks (Schürmann and Stoye, 2007):
   each bucket is sorted by the bucket pointers of its suffixes at a later offset, and the updated
   pointers become the sort keys for the next pass, which doubles the depth.
4. A bucket with too many distinct fragments for one task is split by repeating these steps with a
   larger q, until q reaches the window size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from cartloom.llm import tokens
from cartloom.llm.frames import (
    DOCUMENT_KEY,
    join_to_documents,
    key_columns,
    store,
    text_or_empty,
    with_arrow_columns,
)
from cartloom.operators.relational import union_all

_INITIAL_SORT_DEPTH = 8
_PIECE_WINDOWS = 1 << 18
_FRAGMENT_WINDOWS = 512
_SORT_BYTES = 1 << 18
_NARROWING_FACTOR = 12

# A piece is all or part of a text, starting at byte offset ``origin``.
_PIECE_KEY = [*DOCUMENT_KEY, "origin"]
_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_SPAN_DDL = "id bigint, version bigint, start int, end int"


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 200, task_fragments: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never span document boundaries. All occurrences
    are removed, including the first and overlapping ones, so duplicate rows count as repeats of
    each other. Nothing is removed from null, empty or shorter texts. Fragments are treated as
    identical if two independent 64-bit hashes match. Buckets with more than ``task_fragments``
    distinct fragments are split, which does not affect the result. Adds:

    - ``removed_spans``: the merged removed spans, as byte offsets ``start`` and exclusive ``end``
    - ``kept_bytes``: the remaining bytes
    - ``kept_text``: the remaining bytes as text, with U+FFFD for partially removed characters
    """
    if min_bytes < _INITIAL_SORT_DEPTH:
        raise ValueError(f"min_bytes must be at least {_INITIAL_SORT_DEPTH}")
    content = text_or_empty().cast("binary")
    pieces = documents.select(*key_columns(), content.alias("content"))
    pieces = pieces.select(
        *DOCUMENT_KEY, inline(_split_overlapping_pieces(col("content"), min_bytes))
    )
    spans = _find_repeated_spans(
        pieces, min_bytes, max(_INITIAL_SORT_DEPTH, min_bytes // 3), task_fragments
    )
    spans_by_document = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(array("start", "end")).alias("removed_spans")
    )
    cleaned = with_arrow_columns(
        join_to_documents(documents, store(spans_by_document)),
        _remove_spans,
        "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary",
        content,
        flatten(sort_array("removed_spans")),
    )
    return cleaned.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _split_overlapping_pieces(content: Column, window: int) -> Column:
    """Split text into bounded-size pieces so that each window is fully contained in exactly one."""
    origins = sequence(lit(0), length(content), lit(_PIECE_WINDOWS))
    return transform(
        origins,
        lambda origin: struct(
            origin.alias("origin"),
            substring(content, origin + 1, _PIECE_WINDOWS + window - 1).alias(
                "content"
            ),
        ),
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, q: int, task_fragments: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows in ``pieces``."""
    fragments = store(
        pieces.mapInArrow(
            partial(_iter_fragments, window=window, q=q),
            f"{_SPAN_DDL}, origin int, bucket bigint, digest bigint, recurs boolean",
        )
    )
    all_duplicates = (count("*") > 1) & (F.min("digest") == F.max("digest"))
    buckets = fragments.groupBy("bucket").agg(
        ((count("*") > 1) | bool_or("recurs")).alias("shared"),
        all_duplicates.alias("settled"),
    )
    candidates = store(fragments.join(store(buckets.filter("shared")), "bucket"))

    unresolved = candidates.filter("NOT settled")
    distinct_fragments = store(
        unresolved.groupBy("bucket", "digest")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*_SPAN_COLUMNS, "origin")).alias("first"),
        )
        .select("bucket", "digest", "copies", "first.*")
    )
    duplicates = unresolved.join(
        distinct_fragments.filter("copies > 1"), ["bucket", "digest"], "left_semi"
    )
    spans = [
        candidates.filter("settled").select(_SPAN_COLUMNS),
        duplicates.select(_SPAN_COLUMNS),
    ]

    is_oversized = lit(q < window) & (count("*") > task_fragments)
    bucket_stats = distinct_fragments.groupBy("bucket").agg(
        F.min("copies").alias("least"), is_oversized.alias("crowded")
    )
    fragments_to_refine = distinct_fragments.join(
        store(bucket_stats.filter("least = 1")), "bucket"
    )
    with_content = store(_with_fragment_content(fragments_to_refine, pieces))
    n_bytes = dict(with_content.groupBy("crowded").agg(F.sum("n_bytes")).collect())
    if False in n_bytes:
        sort_group = pmod(xxhash64("bucket"), lit(n_bytes[False] // _SORT_BYTES + 1))
        sort_input = with_content.filter("NOT crowded").select(
            *_PIECE_KEY, "content", sort_group.alias("sort")
        )
        spans.append(
            sort_input.groupBy("sort").applyInArrow(
                lambda table: _find_repeated_windows(table, window), _SPAN_DDL
            )
        )
    if True in n_bytes:
        oversized_bucket_pieces = with_content.filter("crowded").select(
            *_PIECE_KEY, "content"
        )
        next_q = window - (window - q) // _NARROWING_FACTOR
        spans.append(
            _find_repeated_spans(
                oversized_bucket_pieces, window, next_q, task_fragments
            )
        )
    return union_all(spans)


def _with_fragment_content(fragments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Extract each fragment's bytes from its source piece and return them as a new piece."""
    fragment = struct(
        "bucket", "crowded", "start", (col("end") - col("start")).alias("n")
    )
    fragments_by_piece = fragments.groupBy(*_PIECE_KEY).agg(
        collect_list(fragment).alias("fragments")
    )
    fragment_pieces = transform(
        "fragments",
        lambda part: struct(
            part.bucket.alias("bucket"),
            part.crowded.alias("crowded"),
            part.start.alias("origin"),
            part.n.alias("n_bytes"),
            substring("content", part.start - col("origin") + 1, part.n).alias(
                "content"
            ),
        ),
    )
    return pieces.join(fragments_by_piece, _PIECE_KEY).select(
        *DOCUMENT_KEY, inline(fragment_pieces)
    )


def _iter_fragments(
    batches: Iterator[pa.RecordBatch], window: int, q: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            _split_by_minimizer(batch[chunk], window, q)
            for chunk in tokens.iter_chunks(batch["content"])
        ]
        yield from (part for part in parts if part is not None)


def _split_by_minimizer(
    pieces: pa.RecordBatch, window: int, q: int
) -> pa.RecordBatch | None:
    """Split pieces into fragments of consecutive windows that share a minimizer."""
    data, bounds = tokens.as_bytes(pieces["content"])
    is_valid_start = _is_window_start(bounds, window)
    if not is_valid_start.any():
        return None
    gram_hashes = _sliding_reduce(
        _combine_hashes,
        tokens.mix64(tokens.read_uint64_windows(data)[:-7]),
        _INITIAL_SORT_DEPTH,
        q,
    )
    n_grams = window - q + 1
    minimizers = _sliding_reduce(np.minimum, gram_hashes, 1, n_grams)

    is_valid_start = is_valid_start[: len(minimizers)]
    run_bounds = np.flatnonzero(
        tokens.is_run_start(minimizers) | tokens.is_run_start(is_valid_start)
    )
    run_starts = run_bounds[is_valid_start[run_bounds]]
    run_ends = np.append(run_bounds[1:], len(minimizers))[is_valid_start[run_bounds]]
    run_idx, fragment_idx = tokens.enumerate_groups(
        -((run_starts - run_ends) // _FRAGMENT_WINDOWS)
    )
    starts = run_starts[run_idx] + fragment_idx * _FRAGMENT_WINDOWS
    ends = np.minimum(starts + _FRAGMENT_WINDOWS, run_ends[run_idx]) + window - 1

    # A fragment can contain internal repeats only if its minimizer was selected at multiple positions.
    selected = np.sort(
        gram_hashes[
            gram_hashes
            == _sliding_reduce(np.maximum, np.pad(minimizers, n_grams - 1), 1, n_grams)
        ]
    )
    minimizer_repeats = np.isin(
        minimizers[starts], selected[~tokens.is_run_start(selected)]
    )
    return pa.record_batch(
        _to_document_spans(pieces, bounds, starts, ends)
        | {
            "bucket": minimizers[starts].view(np.int64),
            "digest": tokens.hash_byte_ranges(data, starts, ends).view(np.int64),
            "recurs": minimizer_repeats,
        }
    )


def _find_repeated_windows(pieces: pa.Table, window: int) -> pa.Table:
    """Return spans of consecutive windows that each share a fully refined bucket with another."""
    data, bounds = tokens.unpack(pieces["content"], np.uint8)
    suffixes = np.flatnonzero(_is_window_start(bounds, window))
    buckets = compute_bucket_pointers(data, window)[suffixes]
    repeated = suffixes[np.bincount(buckets)[buckets] > 1]
    is_span_start = tokens.is_run_start(repeated - np.arange(len(repeated)))
    starts = repeated[is_span_start]
    ends = repeated[np.roll(is_span_start, -1)] + window
    return pa.table(_to_document_spans(pieces, bounds, starts, ends)).select(
        _SPAN_COLUMNS
    )


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket start index in the suffix array sorted to ``depth`` bytes."""
    pointers = np.full(len(data) + depth, -1)
    positions = np.arange(len(data))
    keys = tokens.read_uint64_windows(data).byteswap()
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    sorted_depth = _INITIAL_SORT_DEPTH
    while True:
        is_bucket_start = tokens.is_run_start(keys)
        bucket_starts = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = bucket_starts
        if sorted_depth == depth:
            return pointers[: len(data)]
        unresolved = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = bucket_starts[unresolved] * (len(data) + 1) + pointers[suffixes + offset]
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset


def _sliding_reduce(
    combine, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        offset = min(width, target_width - width)
        values = combine(values[:-offset], values[offset:])
        width = width + offset
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = first >> 29
    combined ^= first
    combined *= np.uint64(0xD6E8FEB86659FD93)
    combined += second
    return combined


def _is_window_start(bounds: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the start positions where a full window fits within one piece."""
    lengths = np.diff(bounds)
    tail_lengths = np.minimum(lengths, window - 1)
    run_lengths = np.column_stack([lengths - tail_lengths, tail_lengths]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _to_document_spans(
    pieces, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert byte ranges in the concatenated pieces to document-relative span columns."""
    piece_idx = np.searchsorted(bounds, starts, side="right") - 1
    origins = pieces["origin"].to_numpy()[piece_idx]
    shift = origins - bounds[piece_idx]
    return {name: pieces[name].to_numpy()[piece_idx] for name in DOCUMENT_KEY} | {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
        "origin": origins,
    }


def _remove_spans(contents: pa.Array, sorted_offsets: pa.Array) -> tuple[list, list]:
    removed_spans, kept_bytes = [], []
    for content, offsets in zip(
        contents.to_pylist(), sorted_offsets.to_pylist(), strict=True
    ):
        merged_offsets, offsets = [], offsets or []
        for start, end in zip(offsets[::2], offsets[1::2], strict=True):
            if merged_offsets and start <= merged_offsets[-1]:
                merged_offsets[-1] = max(merged_offsets[-1], end)
            else:
                merged_offsets += start, end
        removed_spans.append(
            list(zip(merged_offsets[::2], merged_offsets[1::2], strict=True))
        )
        kept_spans = zip(
            [0, *merged_offsets[1::2]],
            [*merged_offsets[::2], len(content)],
            strict=True,
        )
        kept_bytes.append(b"".join(content[start:end] for start, end in kept_spans))
    return removed_spans, kept_bytes
