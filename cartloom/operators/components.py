"""Connected components by randomized graph contraction.

Each iteration gives every node a pseudo-random rank and merges it into the lowest-ranked node
reachable within one batch of edges. This is at least as effective as merging into its lowest-ranked
neighbour, so each iteration removes a constant fraction of the nodes
(Bögeholz, Brand and Todor, 2020). A chain of any length converges in a logarithmic number of
iterations, on a shrinking edge set. No task needs all edges of a node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from cartloom.runtime.scratch import materialize
from cartloom.runtime.shipping import runs_in_tasks


def connected_components(
    edges: DataFrame, source_col: str, target_col: str, edges_per_batch: int = 500_000
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the id of an arbitrary member."""
    id_type = edges.schema[source_col].dataType.simpleString()
    remaining = materialize(
        edges.select(source_col, target_col).toDF("a", "b").filter("a != b")
    )
    merges = []
    while not remaining.isEmpty():
        ranks = {
            f"rank_{endpoint}": xxhash64(endpoint, lit(len(merges)))
            for endpoint in "ab"
        }
        proposals = remaining.withColumns(ranks).mapInArrow(
            lambda batches: _propose_merges(batches, edges_per_batch),
            f"node {id_type}, component {id_type}, rank bigint",
        )
        representative = min_by("component", "rank").alias("component")
        merges.append(materialize(proposals.groupBy("node").agg(representative)))
        contracted = _relabel_nodes(
            _relabel_nodes(remaining, "a", merges[-1]), "b", merges[-1]
        ).filter("a != b")
        undirected = contracted.select(least("a", "b"), greatest("a", "b")).toDF(
            "a", "b"
        )
        remaining = materialize(undirected.distinct())

    components = merges.pop() if merges else remaining.toDF("node", "component")
    for mapping in reversed(merges):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmatched ids unchanged."""
    joined = df.join(mapping.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, coalesce("_merged", column)).select(df.columns)


@runs_in_tasks
def _propose_merges(
    batches: Iterator[pa.RecordBatch], n_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_edges:
            yield _find_component_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_component_roots(pa.concat_batches(buffer))


def _find_component_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through ``edges``, using union-find."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)

    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]

    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "component": nodes.take(root), "rank": ranks[rank_order][root]}
    )
