"""Exact set similarity verification for candidate groups of any size.

Each group is hash-partitioned into blocks of bounded size, and each task processes a *tile* (a pair
of blocks). ``groups`` has one row per ``leader`` and ``set_id``, with the set's ``size`` and its
``probes`` flag; ``sets`` holds each set's packed ``elements``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from cartloom.llm import tokens
from cartloom.llm.frames import store
from cartloom.llm.segment_index import JaccardThreshold
from cartloom.operators.components import connected_components

# Minimum size counted for each set, which bounds the number of sets per block.
_MIN_CAPACITY = 512


def find_verified_components(
    groups: DataFrame, sets: DataFrame, threshold: JaccardThreshold, block_size: int
) -> DataFrame:
    """Return the connected ``component`` of each ``set_id`` that has at least one link.

    A set is only compared with sets it isn't connected to yet, so near-duplicates produce a
    spanning tree of links instead of all pairs. A ring of tiles covers every pair in a group of up
    to three blocks, and connects the near-duplicates in a larger group. Only sets that are still
    outside their group's largest component after the ring pass need additional tiles.
    """
    blocked = _assign_blocks(groups, ["leader"], block_size)
    n_blocks = col("n_blocks")
    block = col("block")
    ring = when(n_blocks > 2, array(block, (block + 1) % n_blocks)).otherwise(
        array(n_blocks)
    )
    links = _verify_tiles(
        blocked.withColumn("tile", explode(ring)), sets, threshold, spanning=True
    )

    components = _find_components(links)
    large_groups = blocked.filter(n_blocks > 3).select(groups.columns)
    if large_groups.isEmpty():
        return components
    tiles = _build_cross_component_tiles(
        _flag_outside_main_component(large_groups, components), block_size
    )
    return _find_components(
        links.union(_verify_tiles(tiles, sets, threshold, spanning=True))
    )


def find_verified_links(
    groups: DataFrame, sets: DataFrame, threshold: JaccardThreshold, block_size: int
) -> DataFrame:
    """Return distinct pairs of similar sets ``a`` and ``b`` with intersection size ``n_common``."""
    tiles = _build_cross_component_tiles(
        groups.withColumn("strays", lit(True)), block_size
    )
    return _verify_tiles(tiles, sets, threshold, spanning=False).distinct()


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links, "a", "b").toDF("set_id", "component")


def _assign_blocks(
    members: DataFrame, group_keys: list[str], block_size: int
) -> DataFrame:
    n_blocks = ceil(F.sum(greatest("size", lit(_MIN_CAPACITY))) / block_size)
    block_counts = store(members.groupBy(*group_keys).agg(n_blocks.alias("n_blocks")))
    block = pmod(xxhash64("leader", "set_id"), col("n_blocks"))
    return members.join(block_counts, group_keys).withColumn("block", block)


def _flag_outside_main_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    component_id = coalesce("component", "set_id")
    assigned = members.join(components, "set_id", "left").withColumn(
        "component", component_id
    )
    assigned = store(assigned)
    sizes = assigned.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(max_by("component", "count").alias("main"))
    return assigned.join(store(largest), "leader").withColumn(
        "strays", expr("component != main")
    )


def _build_cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles for all pairs where ``strays`` and ``probes`` each hold for at least one set."""
    block_key = struct("strays", "probes", "block").alias("own")
    blocked = _assign_blocks(members, ["leader", "strays", "probes"], block_size)
    blocked = store(blocked.select("leader", "set_id", block_key))
    blocks = blocked.select("leader", "own").distinct()
    tile_block = explode(array_distinct(array("own", "other"))).alias("own")
    tiles = (
        blocks.filter("own.strays")
        .join(blocks.toDF("leader", "other"), "leader")
        .filter("own >= other AND (own.probes OR other.probes)")
        .select("leader", xxhash64("own", "other").alias("tile"), tile_block)
    )
    return blocked.join(tiles, ["leader", "own"])


def _verify_tiles(
    tiled: DataFrame, sets: DataFrame, threshold: JaccardThreshold, spanning: bool
) -> DataFrame:
    elements = sets.select("set_id", "elements")
    tiles = tiled.select("leader", "tile", "set_id").join(elements, "set_id")
    return store(
        tiles.groupBy("leader", "tile").applyInArrow(
            lambda tile: _find_tile_links(tile, threshold, spanning),
            "a bigint, b bigint, n_common bigint",
        )
    )


def _find_tile_links(
    tile: pa.Table, threshold: JaccardThreshold, spanning: bool
) -> pa.Table:
    """Return all links within ``tile``, or only a spanning forest if ``spanning`` is set."""
    elements, bounds = tokens.unpack(tile["elements"], np.uint64)
    sizes = np.diff(bounds)
    set_ids = tile["set_id"].to_numpy()
    bitmaps = _build_bitmaps(elements, sizes)
    unvisited = np.arange(len(sizes))
    stack = []
    links = []
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        current = stack.pop()
        n_common = np.bitwise_count(bitmaps[unvisited] & bitmaps[current]).sum(
            1, dtype=np.int64
        )
        is_link = threshold.is_met(
            n_common, sizes[unvisited] + sizes[current] - n_common
        )
        endpoints = set_ids[unvisited[is_link]], set_ids[current]
        links.append(
            (np.minimum(*endpoints), np.maximum(*endpoints), n_common[is_link])
        )
        if spanning:
            stack += unvisited[is_link].tolist()
            unvisited = unvisited[~is_link]
    return pa.table(list(np.hstack(links)), ["a", "b", "n_common"])


def _build_bitmaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a bit for each element that occurs in at least two sets."""
    _, element_ids, n_sets = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    bit_indices = tokens.prefix_sums(n_sets > 1)
    is_shared = (n_sets > 1)[element_ids]
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bit = bit_indices[element_ids[is_shared]]
    width = bit_indices[-1] // 64 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(
        bitmaps, row * width + (bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64)
    )
    return bitmaps.reshape(len(sizes), width)
