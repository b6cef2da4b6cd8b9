"""Connected components by randomized star contraction.

Each round randomly marks every node as a centre or a satellite, and merges satellites into an adjacent centre. This
removes a constant expected fraction of the nodes regardless of topology, so both long chains and high-degree nodes
take O(log n) rounds. Once the remaining edge count is small enough, a single task finishes the computation.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.draws import random_key
from tallyworks.plans.groups import Arrays, map_groups, get_column_type
from tallyworks.plans.lineage import materialize

EDGES_PER_TASK = 2_000_000


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each, the smallest node in its component."""
    endpoints, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    endpoints = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        endpoints = labels[endpoints]
    return nodes, nodes[labels]


def spanning_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a ``left`` by ``right`` adjacency matrix to (node, root) edges with the same connected components.

    Components are built from each node's first edge, then merged along any edges that still cross between them.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    if not len(rows):
        return left[:0], left[:0]
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[rows][:, columns]
    left = left[rows]
    right = right[columns]
    first_edges = np.append(left, right), np.append(
        right[adjacency.argmax(axis=1)], left[adjacency.argmax(axis=0)]
    )
    nodes, roots = local_connected_components(*first_edges)
    left_root, right_root = (
        roots[np.searchsorted(nodes, side)] for side in (left, right)
    )
    left_idx, right_idx = np.nonzero(adjacency & (left_root[:, None] != right_root))
    return local_connected_components(
        np.append(nodes, left[left_idx]), np.append(roots, right[right_idx])
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target from ``mapping_df``, leaving unmapped nodes unchanged."""
    joined_df = df.join(mapping_df.toDF(column, "_into"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_into", column)).select(*df.columns)


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.union(edges.select("b", "a"))
    satellite_edges = directed_edges.where(
        (random_key(seed, "a") < 0) & (random_key(seed, "b") >= 0)
    )
    return materialize(
        satellite_edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
    )


def _label_components_locally(edges: Arrays) -> Arrays:
    return dict(
        zip(("node", "component"), local_connected_components(edges["a"], edges["b"]))
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the smallest node in its ``component``.

    Nodes that have only self-loops are excluded.
    """
    edges = _deduplicate_edges(edges)
    merge_history = []
    for seed in count():
        if edges.count() <= edges_per_task:
            break
        merge_history.append(_merges(edges, seed))
        edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", merge_history[-1]), "b", merge_history[-1]
            )
        )

    node_type = get_column_type(edges, "a")
    labels = materialize(
        map_groups(
            edges,
            [],
            [],
            _label_components_locally,
            f"node {node_type}, component {node_type}",
        )
    )
    if not merge_history:
        return labels
    for merges in reversed(merge_history):
        roots = (
            merges.selectExpr("component AS node", "component")
            .distinct()
            .join(labels, "node", "left_anti")
        )
        labels = materialize(
            labels.union(_relabel_nodes(merges, "component", labels)).union(roots)
        )
    return _relabel_nodes(
        labels, "component", labels.groupBy("component").agg(F.min("node"))
    )
