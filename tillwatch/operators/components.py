"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns new random ranks, maps every node to the lowest-ranked node it is known to be connected
to, and contracts the graph accordingly. The graph shrinks by a constant factor per iteration regardless of
topology, so long chains and large hubs both take a logarithmic number of iterations. Each task first computes
local components within its partition, which makes that factor much larger.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tillwatch.operators.batches import map_batches
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint

# The number of Arrow batches of edges that a task holds in memory at once.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``a``-``b`` edges with its ``component`` (minimum node ID) and component ``size``."""
    *earlier_mappings, labels = _contract_edges(edges)
    for mapping in reversed(earlier_mappings):
        target_labels = labels.select(
            col("node").alias("target"), col("target").alias("onward")
        )
        final_target = coalesce("onward", "target").alias("target")
        labels = checkpoint(
            lookup_join(mapping, target_labels, ["target"]).select("node", final_target)
        )
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["target"], "inner").drop("target")


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the minimum index in its component. Runs inside a task."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Contract the graph until no edges remain, yielding each iteration's ``node`` to ``target`` mapping."""
    for seed in count():
        ranked = edges.hint("rebalance", "a").select(
            "a",
            "b",
            xxhash64(lit(seed), "a").alias("rank_a"),
            xxhash64(lit(seed), "b").alias("rank_b"),
        )
        local_roots = checkpoint(
            map_batches(ranked, _connect_locally, "node long, root long, rank long")
        )
        mapping = checkpoint(
            local_roots.groupBy("node").agg(min_by("root", "rank").alias("target"))
        )
        yield mapping

        # A node has at most one row per chunk, but the root join key can be heavily skewed.
        relabelled = lookup_join(
            local_roots, mapping.toDF("root", "b"), ["root"], "inner"
        ).join(mapping.toDF("node", "a"), "node")
        edges = checkpoint(
            relabelled.filter(col("a") != col("b")).select("a", "b").distinct()
        )
        if edges.isEmpty():
            return


def _connect_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-ranked node in its local component."""
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        endpoint_ranks = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        # Hashing a single 64-bit integer is collision-free, so the unique ranks index the nodes in rank order.
        ranks, first_indices, node_indices = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        root = label_local_components(len(ranks), *np.split(node_indices, 2))
        nodes = endpoints[first_indices]
        yield pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})
