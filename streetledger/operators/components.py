"""Connected components by iterative local contraction.

Each pass sorts the edges by node, and every task merges the connected nodes within bounded chunks of edges.
The next pass contracts the remaining edges between merged nodes, until they fit into one chunk. Chunks hold
whole neighbourhoods and all choose their roots by the same hash, so even a long chain shrinks by a constant
factor per pass.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from streetledger.operators.joins import broadcast_if_small
from streetledger.sources.scratch import Materializer, materialize, workspace

CHUNK_EDGES = 2_000_000


def min_component_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``size`` - 1 with the smallest node ID in its component."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def _contract_edges(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    codes, nodes = pd.factorize(np.concatenate([edges["source"], edges["target"]]))
    hash_order = np.argsort(pd.util.hash_array(nodes + seed))
    sources, targets = np.split(np.argsort(hash_order)[codes], 2)
    nodes = nodes[hash_order]
    has_outgoing_edges = np.bincount(sources, minlength=len(nodes)) > 0
    roots = nodes[min_component_labels(len(nodes), sources, targets)]
    return pd.DataFrame({"node": nodes, "is_home": has_outgoing_edges, "root": roots})


def _local_components(edges: DataFrame, chunk_size: int, seed: int) -> DataFrame:
    """Return each chunk's nodes with their local ``root`` and whether they have outgoing edges in it (``is_home``)."""

    def contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk: list[pd.DataFrame] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _contract_edges(pd.concat(chunk), seed)
                chunk = []
        if chunk:
            yield _contract_edges(pd.concat(chunk), seed)

    return edges.mapInPandas(
        contract_chunks, "node bigint, is_home boolean, root bigint"
    )


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each ``component`` through the node ``labels``, leaving unmatched values unchanged."""
    label_lookup = labels.select(
        col("node").alias("component"), col("component").alias("label")
    )
    joined = df.join(broadcast_if_small(label_lookup), "component", "left")
    return joined.withColumn("component", coalesce("label", "component")).select(
        df.columns
    )


def _compute_labels(
    edges: DataFrame, materializer: Materializer, seed: int = 0
) -> DataFrame:
    edges = materializer(edges.select("source", "target"))
    if edges.count() <= CHUNK_EDGES:
        return _local_components(edges.coalesce(1), CHUNK_EDGES, seed).select(
            "node", col("root").alias("component")
        )
    symmetric_edges = edges.union(edges.select("target", "source"))
    local_roots = materializer(
        _local_components(
            symmetric_edges.orderBy("source", "target"), CHUNK_EDGES, seed
        )
    )
    # Label each node with its root from the chunk holding its outgoing edges, then link its other roots to that label.
    labels = materializer(
        local_roots.where("is_home")
        .groupBy("node")
        .agg(F.min("root").alias("component"))
    )
    root_edges = local_roots.join(broadcast_if_small(labels), "node").where(
        col("root") != col("component")
    )
    endpoints = least("root", "component").alias("source"), greatest(
        "root", "component"
    ).alias("target")
    return _relabel(
        labels,
        materializer(
            _compute_labels(
                root_edges.select(*endpoints).distinct(), materializer, seed + 1
            )
        ),
    )


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in an edge list with bigint ``source`` and ``target`` columns.

    The component ID is an arbitrary node of that component. Intermediate data is released, and only the result
    is persisted, using ``materializer``.
    """
    with workspace() as temp_materializer:
        return materializer(_compute_labels(edges, temp_materializer))


def with_component(
    df: DataFrame, node: str, edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Add the ``component`` of each row's node. A node without edges is its own component."""
    return _relabel(
        df.withColumn("component", col(node)), connected_components(edges, materializer)
    )
