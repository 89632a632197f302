"""Find the few index entries with matching keys when there are too many for one row per entry.

Entries are shuffled as packed arrays, one row per document chunk and key range (shard). A key that
is hot within a chunk is already known to match, so only one of its entries goes to the key's shard
and the rest are distributed round-robin. This avoids skew: no task gets all entries of a hot key.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartloom.llm import tokens

_SHARD_ENTRIES = 250_000
_CHUNK_BYTES = 3 << 19
_HOT_KEY_THRESHOLD = 8
_HOT_KEY_ENTRIES_PER_ROW = 4096
_COLUMN_DTYPES = {
    "key": np.int64,
    "owner": np.int64,
    "role": np.int8,
    "tag": np.int32,
    "crowded": np.bool_,
}


class Entries(NamedTuple):
    """Index entries as parallel arrays. ``role`` is the entry type; ``tag`` is passed through."""

    key: np.ndarray
    owner: np.ndarray
    role: np.ndarray
    tag: np.ndarray


def find_matching_entries(
    df: DataFrame,
    build_entries: Callable[[np.ndarray, pa.Array], Entries],
    n_entries: int,
    partner_roles: Sequence[Sequence[int]] = ((0,),),
) -> DataFrame:
    """Return entries that share a key with another entry whose role is in ``partner_roles[role]``.

    ``df`` has an owner id and a text or binary column, from which ``build_entries`` generates about
    ``n_entries`` entries in total. Entries with a hot key are returned regardless of role.
    """
    n_shards = n_entries // _SHARD_ENTRIES + 1

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, contents = batch.columns
            for chunk in tokens.iter_chunks(contents, _CHUNK_BYTES):
                yield _partition_entries(
                    build_entries(owners[chunk].to_numpy(), contents[chunk]), n_shards
                )

    # An entry's shard depends on its chunk, so sort to keep chunks deterministic across task retries.
    sharded = df.sortWithinPartitions(df.columns).mapInArrow(
        partition_batches,
        "shard bigint, key binary, owner binary, role binary, tag binary, crowded binary",
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _match_shard(shard, partner_roles),
        "key bigint, owner bigint, role tinyint, tag int",
    )


def _partition_entries(entries: Entries, n_shards: int) -> pa.RecordBatch:
    """Pack entries into one row per shard, preserving their order so owner ids compress well."""
    key_order = np.argsort(entries.key)
    run_starts = np.flatnonzero(tokens.is_run_start(entries.key[key_order]))
    run_sizes = np.diff(run_starts, append=len(key_order))
    is_hot = np.zeros(len(key_order), bool)
    is_hot[key_order[np.repeat(run_sizes >= _HOT_KEY_THRESHOLD, run_sizes)]] = True
    is_redistributed = is_hot.copy()
    is_redistributed[
        np.minimum.reduceat(key_order, run_starts)[run_sizes >= _HOT_KEY_THRESHOLD]
    ] = False

    shards = ((entries.key >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    shard_offsets = (
        np.arange(np.count_nonzero(is_redistributed)) // _HOT_KEY_ENTRIES_PER_ROW
    )
    shards[is_redistributed] = (
        shard_offsets + entries.owner.sum() % n_shards
    ) % n_shards
    order = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(tokens.is_run_start(shards[order]))
    bounds = np.append(starts, len(order))
    columns = entries._asdict() | {"crowded": is_hot}
    packed = {
        name: pa.array(
            tokens.pack(columns[name][order].astype(dtype), bounds), pa.binary()
        )
        for name, dtype in _COLUMN_DTYPES.items()
    }
    return pa.record_batch({"shard": shards[order[starts]].astype(np.int64)} | packed)


def _match_shard(shard: pa.Table, partner_roles: Sequence[Sequence[int]]) -> pa.Table:
    columns = {
        name: tokens.unpack(shard[name], dtype)[0]
        for name, dtype in _COLUMN_DTYPES.items()
    }
    key_indices = pc.dictionary_encode(columns["key"]).indices.to_numpy()

    def count_by_key(mask: np.ndarray) -> np.ndarray:
        return np.bincount(key_indices[mask], minlength=len(key_indices))[key_indices]

    is_match = count_by_key(columns.pop("crowded")) > 0
    for role, allowed_roles in enumerate(partner_roles):
        is_partner = np.isin(columns["role"], allowed_roles)
        is_match |= (columns["role"] == role) & (count_by_key(is_partner) > is_partner)
    return pa.table({name: values[is_match] for name, values in columns.items()})
