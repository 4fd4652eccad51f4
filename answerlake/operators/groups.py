"""Group nodes that are connected, directly or transitively, by shared keys.

The groups are connected components, computed with the alternating large-star and small-star steps
of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the iteration count scales with the logarithm of the largest component's size, not with
its diameter. Between iterations each task contracts the edges in its own partition, which
resolves most small components without another shuffle.

An edge is a row of ``child`` and ``parent``, where the parent is the smaller id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from answerlake.operators.skew import skew_join
from answerlake.storage import materialize

_EDGE_SCHEMA = "child BIGINT, parent BIGINT"
_EDGES_PER_CHUNK = 1_000_000


def group_by_shared_key(pairs: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Return each node with ``group_id``, the smallest node id in its connected component.

    ``node_col`` holds integer ids. Nodes are connected if they share a non-null ``key_col`` value.
    Each is linked only to the smallest node for that key, so a key shared by *n* nodes produces
    *n* - 1 edges instead of one per pair of nodes. ``pairs`` is read several times.
    """
    min_nodes = pairs.groupBy(key_col).agg(F.min(node_col).alias("parent"))
    edges = skew_join(pairs, min_nodes, [key_col]).select(
        col(node_col).alias("child"), "parent"
    )
    roots = connected_components(edges.filter("child <> parent").distinct()).toDF(
        node_col, "root"
    )
    return (
        pairs.select(node_col)
        .distinct()
        .join(roots, node_col, "left")
        .select(node_col, coalesce("root", node_col).alias("group_id"))
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Contract ``edges`` until every child has one parent: the smallest node in its component."""
    edges = materialize(_contract_edges_locally(edges, edges_per_chunk))
    while not _is_star_forest(edges):
        edges = materialize(
            _contract_edges_locally(_small_star(_large_star(edges)), edges_per_chunk)
        )
    return edges.distinct()


def _get_min_parents(edges: DataFrame, child_alias: str) -> DataFrame:
    return edges.groupBy(col("child").alias(child_alias)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every child to the smallest neighbour of its parent."""
    joined = skew_join(edges, _get_min_parents(edges, "parent"), ["parent"], "left")
    return joined.select(
        "child", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every child, and its other parents, to its smallest parent."""
    joined = skew_join(edges, _get_min_parents(edges, "child"), ["child"])
    new_child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    return joined.select(
        new_child.alias("child"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has a single root, treating every parent as its own root."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    roots = with_self_loops.groupBy("child").agg(
        (F.min("parent") < F.max("parent")).alias("several")
    )
    return roots.filter("several").isEmpty()


def _contract_edges_locally(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each bounded chunk of a partition's edges into stars, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(
                np.stack([batch["child"].to_numpy(), batch["parent"].to_numpy()])
            )
            n_edges += batch.num_rows
            if n_edges >= edges_per_chunk:
                yield _to_star_edges(np.hstack(chunk))
                chunk, n_edges = [], 0
        if chunk:
            yield _to_star_edges(np.hstack(chunk))

    return edges.mapInArrow(contract_partition, _EDGE_SCHEMA)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes != nodes[root]
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root][is_child]})
