"""Candidate generation for an exact set similarity join, based on the pigeonhole principle.

Implements the partition method of Deng, Li, Wen and Feng (2015). Sets are grouped into bands by
size, and each band partitions the universe of hashed elements into segments. Each set is indexed in
its own band and as a *guest* (a non-probing entry) in the next. The index keys are the set's subset
in each segment and every single-element deletion of that subset.

A similar set of equal or smaller size differs in at most ``h`` elements. Each set allocates
``h + 1`` probe steps across its segments: the first step in a segment finds sets that match it
exactly, and the second finds sets that differ there by one element. Any set not found differs by
more than ``h``. No allocation misses a match, so each set chooses the steps with the shortest
posting lists, which avoids segments that contain only boilerplate.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from cartloom.llm import tokens
from cartloom.llm.frames import store, total
from cartloom.llm.key_matching import Entries, find_matching_entries

_WHOLE, _DELETION, _GUEST_WHOLE, _GUEST_DELETION = range(4)
# Roles that each role can match. Guests don't probe, and two deletions imply a difference of two.
_PARTNER_ROLES = (
    (_WHOLE, _DELETION, _GUEST_WHOLE, _GUEST_DELETION),
    (_WHOLE, _GUEST_WHOLE),
    (_WHOLE, _DELETION),
    (_WHOLE,),
)
_ENTRIES_PER_ELEMENT = 3
# Extra segments give even the smallest sets a choice of probe steps.
_SPARE_SEGMENTS = 4
# Matching on an empty subset is no evidence of overlap, so probe those lists only as a last resort.
_EMPTY_SUBSET_COST = 1 << 40


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity as an integer percentage, and the bounds derived from it."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")

    def is_met(self, intersection_size, union_size):
        return 100 * intersection_size >= self.percent * union_size

    def least_overlap(self, size):
        return -(-size * self.percent // 100)

    def most_differences(self, size):
        """Return the maximum symmetric difference of a ``size`` set and a similar, no larger set."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def band_limit(self, size: np.ndarray) -> np.ndarray:
        """Return the upper bound of the band for ``size``. Similar sets are at most one band apart."""
        limits = [1]
        while limits[-1] < size.max(initial=0):
            limits.append(limits[-1] * 100 // min(self.percent, 75) + 1)
        return np.array(limits)[np.searchsorted(limits, size)]

    def n_segments(self, band_limit):
        return self.most_differences(band_limit) + 1 + _SPARE_SEGMENTS

    def spare_steps(self, size: np.ndarray) -> np.ndarray:
        """Return the number of probe steps that a set of ``size`` can skip."""
        return (
            2 * self.n_segments(self.band_limit(size)) - self.most_differences(size) - 1
        )


def find_candidate_groups(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Group sets so that every similar pair shares a group in which at least one has ``probes`` set.

    ``sets`` must have ``set_id``, ``size``, ``spare_steps`` and packed ``elements`` columns. The
    members of a posting list and the sets probing it are grouped by ``leader``, the smallest probing
    set id. This keeps the output linear in the number of entries even when the number of candidate
    pairs is quadratic.
    """
    matched = find_matching_entries(
        sets.select("set_id", "elements"),
        partial(_build_index_entries, threshold=threshold),
        _ENTRIES_PER_ELEMENT * total(sets, "size"),
        _PARTNER_ROLES,
    )
    entries = store(
        matched.select(
            "key",
            col("owner").alias("set_id"),
            col("role").isin(_DELETION, _GUEST_DELETION).alias("deletion"),
            col("role").isin(_GUEST_WHOLE, _GUEST_DELETION).alias("guest"),
            shiftright("tag", 1).alias("segment"),
            (col("tag") % 2 == 1).alias("empty"),
        )
    )
    probes = store(
        _select_cheapest_probes(entries, sets.select("set_id", "spare_steps"))
    )
    leaders = store(
        probes.groupBy("key", "deletion").agg(F.min("set_id").alias("leader"))
    )
    postings = entries.select(*probes.columns, lit(False).alias("probes"))
    members = postings.union(probes.withColumn("probes", lit(True)))
    return _merged(
        store(_aggregate_memberships(members.join(leaders, ["key", "deletion"])))
    )


def _aggregate_memberships(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("leader", "set_id").agg(
        bool_or("probes").alias("probes")
    )


def _merged(groups: DataFrame) -> DataFrame:
    """Reassign each group to the smallest leader among all groups that its probing sets belong to.

    Near-duplicates probe different posting lists and would otherwise be verified in many nearly
    identical groups.
    """
    min_leaders = groups.groupBy("set_id").agg(F.min("leader").alias("least"))
    leader_mapping = (
        groups.filter("probes")
        .join(min_leaders, "set_id")
        .groupBy("leader")
        .agg(F.min("least"))
    )
    reassigned = groups.join(
        store(leader_mapping.toDF("leader", "new_leader")), "leader"
    )
    return _aggregate_memberships(reassigned.withColumn("leader", col("new_leader")))


def _select_cheapest_probes(entries: DataFrame, spare_steps: DataFrame) -> DataFrame:
    """Select the posting lists (``key``, ``deletion``) each set probes, skipping its costliest steps."""
    is_deletion = col("deletion")
    posting_counts = entries.groupBy("key").agg(
        count_if(~is_deletion).alias("n_whole"),
        count_if(is_deletion).alias("n_deletions"),
    )

    def build_probe(step: int, in_deletions: bool, n_matches: Column) -> Column:
        return struct(
            lit(step).alias("step"),
            lit(in_deletions).alias("deletion"),
            n_matches.alias("n"),
        )

    probe_options = when(
        is_deletion, array(build_probe(2, False, col("n_whole")))
    ).otherwise(
        array(
            build_probe(1, False, col("n_whole") - 1),
            build_probe(2, True, col("n_deletions")),
        )
    )
    cost = col("n") + when(col("empty") & (col("n") > 0), _EMPTY_SUBSET_COST).otherwise(
        0
    )
    cumulative_window = Window.partitionBy("set_id", "segment").orderBy("step")
    set_window = Window.partitionBy("set_id")
    cost_rank_window = set_window.orderBy(desc("cost"), "segment", desc("step"))
    return (
        entries.filter("NOT guest")
        .join(store(posting_counts), "key")
        .join(spare_steps, "set_id")
        .select(
            "set_id", "spare_steps", "segment", "key", "empty", inline(probe_options)
        )
        .withColumn("cost", F.sum(cost).over(cumulative_window))
        .withColumn("rank", dense_rank().over(cost_rank_window))
        .filter("rank > spare_steps AND n > 0")
        .select("key", "deletion", "set_id")
    )


def _build_index_entries(
    set_ids: np.ndarray, packed: pa.Array, threshold: JaccardThreshold
) -> Entries:
    elements, bounds = tokens.unpack(packed, np.uint64)
    sizes = np.diff(bounds)
    own_band = threshold.band_limit(sizes)
    next_band = threshold.band_limit(sizes * 100 // threshold.percent)
    is_guest = next_band != own_band
    guest_sets = (
        set_ids[is_guest],
        elements[np.repeat(is_guest, sizes)],
        sizes[is_guest],
    )
    parts = [
        *_build_band_entries(
            set_ids, elements, sizes, own_band, threshold, (_WHOLE, _DELETION)
        ),
        *_build_band_entries(
            *guest_sets, next_band[is_guest], threshold, (_GUEST_WHOLE, _GUEST_DELETION)
        ),
    ]
    return Entries(*map(np.concatenate, zip(*parts, strict=True)))


def _build_band_entries(
    set_ids: np.ndarray,
    elements: np.ndarray,
    sizes: np.ndarray,
    bands: np.ndarray,
    threshold: JaccardThreshold,
    roles: tuple[int, int],
) -> tuple[Entries, Entries]:
    """Build index entries for each segment's subset and its single-element deletions.

    A subset's key is the sum of its elements and its segment's hash, so a deletion key is computed
    by subtracting the deleted element.
    """
    n_segments = threshold.n_segments(bands)
    set_idx, segment_idx = tokens.enumerate_groups(n_segments)
    element_segment = (elements >> 32).astype(np.int64) * np.repeat(
        n_segments, sizes
    ) >> 32
    subset_idx = np.repeat(tokens.prefix_sums(n_segments)[:-1], sizes) + element_segment
    n_elements = np.bincount(subset_idx, minlength=len(segment_idx))
    keys = tokens.mix64((bands[set_idx] << 32 | segment_idx).astype(np.uint64))
    np.add.at(keys, subset_idx, elements)

    def build_entries(key: np.ndarray, subsets, role: int, n_deleted: int) -> Entries:
        tag = (2 * segment_idx + (n_elements == n_deleted)).astype(np.int32)
        return Entries(
            key,
            set_ids[set_idx][subsets],
            np.full(len(key), role, np.int8),
            tag[subsets],
        )

    whole_entries = build_entries(keys, slice(None), roles[0], 0)
    return whole_entries, build_entries(
        keys[subset_idx] - elements, subset_idx, roles[1], 1
    )
