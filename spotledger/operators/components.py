"""Connected components: group records that are transitively linked by shared keys, at any path length.

The graph is contracted iteratively. Each task finds the local components of a bounded partition of the edges. Nodes
that appear in several partitions link those components, and these links form the next, smaller graph. Nodes are
relabelled pseudo-randomly in every iteration, so even a single long path shrinks geometrically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spotledger.operators.frames import extend, lookup, salted_lookup, total
from spotledger.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 250_000
# Spreads the nodes of a very large component across tasks to avoid skew.
_NODE_SALT = "pmod(xxhash64(node), 4096)"


def with_component(df: DataFrame, member_col: str, links: DataFrame) -> DataFrame:
    """Add a ``component`` label that rows share if and only if their ``member_col`` strings are connected.

    ``links`` contains ``member_col`` and ``link``. Members with the same ``link`` are connected. Each gets an edge only
    to the group's minimum node, so even a hot link costs one edge per member rather than one per pair.
    """
    links = materialize(links.selectExpr(f"md5({member_col}) AS node", "link"))
    return _propagate_labels(
        extend(df, component=f"md5({member_col})"),
        _compute_component_labels(_build_star_edges(links)),
        lookup,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` of the integer edges ``(a, b)``, with its minimum reachable node as ``least``."""
    labels = _compute_component_labels(
        edges.selectExpr(
            *(f"concat(md5(string({col})), ':', {col}) AS {col}" for col in "ab")
        )
    )
    labels = extend(labels, node="bigint(substring_index(node, ':', -1))")
    min_nodes = total(labels, ["component"], least="min(node)")
    return salted_lookup(labels, min_nodes, ["component"], _NODE_SALT).drop("component")


def local_connected_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each of the nodes 0 to ``size - 1``, computed in memory within one task."""
    root = np.arange(size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Build an edge ``(a, b)`` from each ``node`` to the minimum node with the same ``link``, which may be itself."""
    hubs = total(links, ["link"], hub="min(node)", holders="count(*)").filter(
        "holders > 1"
    )
    return salted_lookup(links, hubs, ["link"], _NODE_SALT).selectExpr(
        "node AS a", "coalesce(hub, node) AS b"
    )


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return the final ``component`` label of each ``node`` in the edges."""
    mappings = _contract_graph(edges)
    while len(mappings) > 1:
        next_mapping = mappings.pop()
        mappings[-1] = materialize(
            _propagate_labels(
                mappings[-1], next_mapping, partial(salted_lookup, salt=_NODE_SALT)
            )
        )
    return (
        mappings[0]
        if mappings
        else edges.selectExpr("a AS node", "b AS component").limit(0)
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the edges ``(a, b)``. Return each iteration's mapping from ``node`` to ``component`` in the next graph."""
    mappings = []
    while True:
        edges = materialize(edges.filter("a != b").select("a", "b").distinct())
        num_tasks = math.ceil(edges.count() / EDGES_PER_TASK)
        if num_tasks == 0:
            return mappings
        labels = edges.repartitionByRange(num_tasks, "b", "a").mapInArrow(
            _label_partition_nodes, "node string, root string"
        )
        labels = materialize(
            labels.selectExpr("node", f"concat(md5(root), ':{len(mappings)}') AS a")
        )
        if num_tasks == 1:
            return [*mappings, labels.toDF("node", "component")]
        min_labels = total(labels, ["node"], b="min(a)")
        mappings.append(min_labels.toDF("node", "component"))
        edges = lookup(labels, min_labels, ["node"], "inner")


def _propagate_labels(
    df: DataFrame, labels: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    joined = join_fn(
        df,
        labels.selectExpr("node AS component", "component AS _merged"),
        ["component"],
    )
    return extend(joined, component="coalesce(_merged, component)").drop("_merged")


def _label_partition_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the minimum node reachable through that partition's edges."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (pc.index_in(edges[col], nodes).to_numpy() for col in "ab")
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(local_connected_components(len(nodes), a, b)),
        }
    )
