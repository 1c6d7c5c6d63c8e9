"""Connected components by iterative graph contraction.

Each task contracts its edges in chunks of bounded size. A node that appears in several chunks links their
local roots, and these links form the next, much smaller graph. Because no chunk needs all the edges of a
node, Spark is free to split the skewed partition of a high-degree node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areascope.operators.skew import skew_join
from areascope.runtime import materialize, rebalance

EDGES_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame, locality: str | None = None) -> DataFrame:
    """Label every `node` of the undirected edges (`src`, `dst`) with the lowest node ID in its `component`.

    `locality` optionally names a column whose value neighbouring edges tend to share. It only makes the first
    contraction more effective.
    """
    chunk_size = EDGES_PER_CHUNK
    levels = []
    while True:
        # Partition edges by the greater endpoint hash. Rehashing at each level shortens long chains evenly.
        level = F.lit(len(levels))
        partition_key = (
            F.col(locality)
            if locality
            else F.greatest(F.xxhash64("src", level), F.xxhash64("dst", level))
        )
        partitioned = rebalance(
            edges.select("src", "dst", partition_key.alias("owner")), "owner"
        )
        # Sorting keeps edges with the same key together and makes chunk boundaries deterministic on task retry.
        sorted_edges = partitioned.sortWithinPartitions("owner", "src", "dst").drop(
            "owner"
        )
        roots = sorted_edges.mapInArrow(
            lambda batches: _find_local_roots(batches, chunk_size),
            "node bigint, root bigint",
        )
        roots = materialize(
            roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(
            roots.filter("root = component").select("node", "component").distinct()
        )
        root_edges = roots.filter("root != component").selectExpr(
            "root AS src", "component AS dst"
        )
        if root_edges.isEmpty():
            break
        edges, locality = root_edges.distinct(), None

    components = levels.pop()
    for finer_level in reversed(levels):
        merged = skew_join(
            finer_level,
            components.toDF("component", "merged"),
            ["component"],
            "left",
            spread_by="node",
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(
            np.column_stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        )
        num_buffered += batch.num_rows
        while num_buffered >= chunk_size:
            edges = np.concatenate(buffer)
            yield _contract_edges(edges[:chunk_size])
            buffer = [edges[chunk_size:]]
            num_buffered = num_buffered - chunk_size
    if num_buffered:
        yield _contract_edges(np.concatenate(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to the lowest node ID reachable through the given edges."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
