"""Compute each item's link count and connected component from the similar pairs found in tiles.

Items that are equivalent in every comparison share a ``twin_key``. Only the minimum id of each such group, its
``node``, is compared, and it represents all ``copies`` items in the group. Pairs are aggregated within their tile
and never shuffled: a tile emits one row per node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from tillwatch.operators.components import connected_components, label_local_components
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint

TILE_LINKS_SCHEMA = "node long, root long, links long"


def summarise_links(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node in a tile with its number of linked items and the ``root`` of its local component.

    Both sides have ``id`` and ``copies`` columns. ``adjacency`` has a row per left node and a column per right node.
    """
    nodes, node_indices = np.unique(
        np.concatenate([left["id"], right["id"]]), return_inverse=True
    )
    rows, columns = np.nonzero(adjacency)
    left_indices = node_indices[rows]
    right_indices = node_indices[len(left) + columns]
    link_counts = np.bincount(
        left_indices, right["copies"].to_numpy()[columns], len(nodes)
    )
    link_counts += np.bincount(
        right_indices, left["copies"].to_numpy()[rows], len(nodes)
    )
    roots = nodes[label_local_components(len(nodes), left_indices, right_indices)]
    return pa.record_batch(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def with_components(
    items: DataFrame, representatives: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items``, which must have ``id`` and ``twin_key`` columns.

    ``representatives`` maps each ``twin_key`` to its node ``id`` and number of ``copies``. Items that share a key
    link to one another. Items with a null key have no links.
    """
    tile_links = checkpoint(tile_links)
    components = connected_components(
        tile_links.filter("node != root").selectExpr("root AS a", "node AS b")
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = representatives.select("twin_key", col("id").alias("node"), "copies")
    group_stats = (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "twin_key",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component_id"),
        )
    )
    joined = lookup_join(
        items, checkpoint(group_stats.filter("n_links > 0")), ["twin_key"]
    )
    return joined.withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )
