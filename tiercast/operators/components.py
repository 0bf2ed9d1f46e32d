"""Connected components of graphs given as ``(space, left, right)`` edges; each space is a separate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tiercast.functions.columns import seeded_hash
from tiercast.operators.blocks import to_numpy
from tiercast.operators.joins import join_lookup
from tiercast.session import materialize, ship_package, materialize_as_parquet

TASK_EDGES = 2_000_000


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node ID in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _label_components(edges: pa.Table) -> pa.Table:
    nodes, component_ids = local_components(
        to_numpy(edges["left"]), to_numpy(edges["right"])
    )
    return pa.table(
        {
            "space": pa.repeat(edges["space"][0], len(nodes)),
            "node": nodes,
            "component": component_ids,
        }
    )


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs, leaving unmatched nodes unchanged."""
    mapping = components.select(
        "space", col("node").alias(column), col("component").alias("_new")
    )
    joined = df.join(mapping.hint("merge"), ["space", column], "left")
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)


def connected_components(
    edges: DataFrame, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return ``(space, node, component)`` for every node with an edge to another node.

    A component is identified by its minimum node ID. While the graph has more than ``max_task_edges`` edges, it is
    reduced by random-mate contraction: each node is assigned heads or tails, and tails merge into an adjacent head,
    which removes at least a quarter of the nodes on average. The remaining graph is solved in memory.
    """
    ship_package(edges.sparkSession)
    merges = []
    while True:
        canonical_edges = edges.select(
            "space",
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        edges = materialize(
            canonical_edges.where(col("left") != col("right")).distinct()
        )
        if edges.count() <= max_task_edges:
            break
        symmetric_edges = edges.union(edges.select("space", "right", "left"))
        is_tail_to_head = (seeded_hash(len(merges), "left") < 0) & (
            seeded_hash(len(merges), "right") >= 0
        )
        merge_edges = symmetric_edges.where(is_tail_to_head).groupBy(
            "space", col("left").alias("node")
        )
        merges.append(materialize(merge_edges.agg(F.min("right").alias("component"))))
        edges = materialize_as_parquet(
            relabel_nodes(relabel_nodes(edges, "left", merges[-1]), "right", merges[-1])
        )

    labels = materialize(
        edges.groupBy("space").applyInArrow(
            _label_components, "space int, node bigint, component bigint"
        )
    )
    if not merges:
        return labels
    for merge_edges in reversed(merges):
        labels = materialize_as_parquet(
            labels.unionByName(relabel_nodes(merge_edges, "component", labels))
        )
    labels = labels.union(labels.select("space", "component", "component")).distinct()
    min_nodes = materialize(
        labels.groupBy("space", "component").agg(F.min("node").alias("lowest"))
    )
    return join_lookup(labels, min_nodes, ["space", "component"]).select(
        "space", "node", col("lowest").alias("component")
    )
