"""Compute the connected components of a distributed edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, greatest, least

from wardlens.llm.arrays import find_roots
from wardlens.llm.batches import Batches, map_batches
from wardlens.llm.documents import stored
from wardlens.operators.lookup import salted_left_join

EDGES_SCHEMA = "node long, parent long"
Edges = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_EDGES = 2**19


def _to_star_edges(edge_batches: list[Edges]) -> Edges:
    """Replace the edges with one from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = find_roots(roots)
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def compact_edges(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Reduce the edge count, preserving connectivity. Each output edge points to a smaller node."""
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += len(edges[0])
        if num_edges >= _MAX_BUFFERED_EDGES:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(buffer)


def _compact_edge_batches(batches: Batches) -> Iterator[Edges]:
    return compact_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    is_unresolved = F.max("is_child") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Run one iteration of hooking and pointer jumping.

    For each edge, take the minimum parent of each endpoint, then attach the edge's node and the
    larger of those parents to the smaller one.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("own"))
    joined = salted_left_join(
        edges, min_parents.toDF("parent", "next"), ["parent"]
    ).join(min_parents, "node")
    candidates = ["own", coalesce("next", "parent")]
    nodes = explode(array("node", greatest(*candidates)))
    new_edges = joined.select(nodes.alias("node"), least(*candidates).alias("parent"))
    return map_batches(
        new_edges.filter("node != parent").distinct(),
        _compact_edge_batches,
        EDGES_SCHEMA,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must match ``EDGES_SCHEMA`` and point to smaller nodes, as ``compact_edges`` ensures.
    Each iteration halves the path lengths and is materialized, so losing an executor recomputes at
    most part of one iteration.
    """
    edges = stored(edges)
    while not _has_converged(edges):
        edges = stored(_hook_and_jump(edges))
    return edges.withColumnRenamed("parent", "root")
