"""Connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.skew import join_lookup
from newsloom.sources.scratch import MeasuredFrame, checkpoint, measure, write_and_read

EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes. While the graph has more than ``EDGES_PER_TASK``
    edges, each node is merged into the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of topology, so even a long chain
    takes a logarithmic number of iterations.
    """
    return _contract_graph(edges, depth=0).frame


def component_lookup(edges: DataFrame, n_edges: int) -> MeasuredFrame:
    """Return ``connected_components`` as a ``MeasuredFrame``, given at most ``n_edges`` edges."""
    return (
        _solve_in_single_partition(edges)
        if n_edges <= EDGES_PER_TASK
        else _contract_graph(edges, depth=0)
    )


def _contract_graph(edges: DataFrame, depth: int) -> MeasuredFrame:
    undirected = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    graph = measure(undirected, store=write_and_read if depth else checkpoint)
    if graph.rows <= EDGES_PER_TASK:
        return _solve_in_single_partition(graph.frame)

    candidates = graph.frame.selectExpr(
        "explode(array(a, b)) AS node", "a", "b"
    ).selectExpr("node", "explode(array(a, b)) AS choice")
    leader = F.expr(f"min_by(choice, xxhash64({depth}, choice)) AS leader")
    leaders = measure(candidates.groupBy("node").agg(leader))
    contracted = join_both_ends(graph.frame, leaders, "leader").filter(
        "leader_a != leader_b"
    )
    components = _contract_graph(
        contracted.selectExpr("leader_a AS a", "leader_b AS b"), depth + 1
    )
    components = replace(components, frame=components.frame.toDF("leader", "component"))
    labelled = join_lookup(
        leaders.frame, components, ["leader"], spread_by=["node"], how="left"
    )
    return measure(
        labelled.selectExpr("node", "coalesce(component, leader) AS component")
    )


def _solve_in_single_partition(edges: DataFrame) -> MeasuredFrame:
    return measure(
        edges.coalesce(1).mapInArrow(_label_components, "node bigint, component bigint")
    )


def join_both_ends(edges: DataFrame, nodes: MeasuredFrame, value_col: str) -> DataFrame:
    """Join ``nodes`` on ``node`` to each endpoint as ``<value_col>_a`` and ``<value_col>_b``."""
    for endpoint, other in (("a", "b"), ("b", "a")):
        renamed = nodes.frame.selectExpr(
            f"node AS {endpoint}", f"{value_col} AS {value_col}_{endpoint}"
        )
        edges = join_lookup(
            edges, replace(nodes, frame=renamed), [endpoint], [other], "left"
        )
    return edges


def union_nodes(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union node pairs in place. ``roots`` maps each node to the smallest node in its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_nodes(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
