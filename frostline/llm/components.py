"""Connected components for distributed graphs in Spark and for small in-memory graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.sources.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each input edge must point from a ``node`` to a smaller ``peer``. A node's parent is its smallest peer. Each
    iteration redirects parent edges to the grandparent and all other edges to the parents of their endpoints, halving
    path lengths until every edge points to a root. A root can be a hot key; both joins are between materialized
    tables so that adaptive query execution can split skewed partitions.
    """
    node = F.col("node")
    peer = F.col("peer")
    parent = F.col("parent")
    while True:
        parents = workspace.keep(edges.groupBy(node).agg(F.min(peer).alias("parent")))
        joined_df = edges.join(parents, "node").join(
            parents.toDF("peer", "peer_parent"), "peer", "left"
        )
        new_src = F.when(peer == parent, node).otherwise(parent)
        new_dst = F.coalesce("peer_parent", peer)
        updated_edges = workspace.keep(
            joined_df.filter(new_src != new_dst).select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("peer"),
                ((new_src != node) | (new_dst != peer)).alias("moved"),
            )
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.distinct().withColumnRenamed("peer", "root")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between zero-based ``src`` and ``dst`` nodes."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
