"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new pseudo-random priorities and relabels every node with the top-priority
node it is known to reach. This shrinks the graph by a constant factor on average, so even a long
chain takes a logarithmic number of iterations. Each task runs union-find on a bounded number of
edges in memory, and iteration stops once the whole graph fits within that limit.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.joins import lookup
from loanbook.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    raw_edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Find the connected components of an edge list with string ID columns ``left`` and ``right``.

    Returns one row per connected ``node`` with its ``group_id`` (the minimum ID in its component) and
    ``group_size``. Self-loops and edges with a null endpoint are ignored.
    """
    edges = _distinct_edges(raw_edges)
    root_mappings = []
    while True:
        num_partitions = max(1, ceil(edges.count() / max_edges_in_memory))
        roots = materialize(
            _find_local_roots(
                edges.coalesce(num_partitions), len(root_mappings), max_edges_in_memory
            )
        )
        root_mappings.append(roots)
        if num_partitions == 1:
            break
        for endpoint in ("left", "right"):
            edges = lookup(edges, roots.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _distinct_edges(edges)

    # Compose the mappings in reverse so the large early ones are joined only once.
    members = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = lookup(
            mapping, members.toDF("leader", "later_leader"), "leader", "left"
        )
        members = joined.select(
            "node", F.coalesce("later_leader", "leader").alias("leader")
        )
    if root_mappings:
        members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, components, "leader").drop("leader")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("left") != F.col("right"))
    normalized = valid_edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(normalized.distinct())


def _find_local_roots(
    edges: DataFrame, seed: int, max_edges_in_memory: int
) -> DataFrame:
    """Map each node to the top-priority (lowest hash) node reachable within any single chunk of edges."""

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    # Nested functions are serialized by value, so executors don't need this package installed.
    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        left, right, left_priority, right_priority = pa.Table.from_batches(
            batches
        ).columns
        endpoints = pa.concat_arrays(left.chunks + right.chunks).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[codes] = np.concatenate(
            [left_priority.to_numpy(), right_priority.to_numpy()]
        )
        priority_order = np.argsort(priorities)
        ranks = np.argsort(priority_order)[codes].reshape(2, -1)
        parent = np.arange(len(priority_order))
        while ((roots := parent[ranks])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        nodes = endpoints.dictionary.take(priority_order)
        return pa.record_batch([nodes, nodes.take(parent)], names=["node", "leader"])

    def process_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges_in_memory:
                yield union_find(buffer)
                buffer = []
        if buffer:
            yield union_find(buffer)

    prioritized = edges.withColumns(
        {"left_priority": priority("left"), "right_priority": priority("right")}
    )
    local_roots = prioritized.mapInArrow(
        process_in_chunks, "node string, leader string"
    )
    return local_roots.groupBy("node").agg(
        F.min_by("leader", priority("leader")).alias("leader")
    )
