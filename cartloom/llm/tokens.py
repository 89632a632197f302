"""Vectorized tokenization and hashing of Arrow string arrays, without per-token Python objects."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_VECTORIZED_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """Token byte ranges in ``data``. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's full contents."""
        windows = read_uint64_windows(self.data)
        lengths = self.ends - self.starts
        first_block = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * np.uint64(_HASH_BASE))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORIZED_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = hash_byte_ranges(
            self.data, self.starts[pending], self.ends[pending]
        )
        return hashes


def iter_chunks(texts: pa.Array, n_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each at most ``n_bytes`` excluding its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // n_bytes
    )
    chunk_bounds = [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(chunk_bounds))


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def words(texts: pa.Array) -> Tokens:
    """Tokenize ``texts`` on ASCII whitespace."""
    data, bounds = as_bytes(texts)
    return _tokenize_runs(data, bounds, is_word_byte(data))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ~_between(data, 0x09, 0x0D)


def terms(texts: pa.Array) -> Tokens:
    """Lowercase and tokenize on whitespace and on ASCII, Latin-1 and typographic punctuation."""
    data, bounds = as_bytes(pc.utf8_lower(texts))
    token_mask = _between(data, *b"az") | _between(data, *b"09") | (data >= 0x80)
    # Exclude U+0080 to U+00BF and U+2000 to U+2FFF by UTF-8 lead byte and sequence length.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        token_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return _tokenize_runs(data, bounds, token_mask)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Intended for a small number of long ranges."""
    content = data.tobytes()
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array(
        [xxhash.xxh3_64_intdigest(content[start:end]) for start, end in ranges],
        np.uint64,
    )


def karp_rabin(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of each range of ``values`` from a single prefix sum."""
    powers, inverses = (
        np.cumprod(
            np.full(len(values) + 1, pow(_HASH_BASE, exponent, 1 << 64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_hashes = prefix_sums(values * powers[:-1])
    return (prefix_hashes[ends] - prefix_hashes[starts]) * inverses[starts]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, include_initial=True)


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group ID and index within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - prefix_sums(sizes)[group_ids]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct_per_text(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, and return them with the updated bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[bounds[bounds < len(values)]] = True
    return values[is_first], prefix_sums(is_first)[bounds]


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def pack(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Serialize each text's values to one binary field, which Spark transfers faster than an array."""
    return [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def unpack(
    fields: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack`` into values and bounds."""
    combined = (
        fields.combine_chunks() if isinstance(fields, pa.ChunkedArray) else fields
    )
    data, bounds = as_bytes(combined)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _tokenize_runs(
    data: np.ndarray, bounds: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
    continues_token[bounds] = False
    starts = np.flatnonzero(token_mask & ~continues_token[:-1])
    ends = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
    return Tokens(data, starts, ends, np.searchsorted(starts, bounds))
