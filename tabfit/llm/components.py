"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each step finds a node's minimum neighbour by partial aggregation and joins it back, so no task ever holds
all neighbours of a node. Materialising the aggregate first lets AQE split the skewed join on a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabfit.frames import aggregate, project
from tabfit.sources.scratch import Store, stored


def connected_components(raw_edges: DataFrame, store: Store = stored) -> DataFrame:
    """Return each `node` with its component's smallest node as `parent`; these root nodes get no row.

    `raw_edges` holds undirected edges in `node` and `parent`. Self-loops, duplicates and nulls are ignored.
    """
    oriented_edges = project(
        raw_edges.filter("node != parent"),
        high="greatest(node, parent)",
        low="least(node, parent)",
    )
    edges = store(oriented_edges.toDF("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, store), store)
    return edges


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = store(aggregate(edges, ["node"], least="min(parent)")).toDF(
        "parent", "least"
    )
    return store(
        project(
            edges.join(min_neighbours, "parent", "left"),
            "node",
            parent="coalesce(least, parent)",
        )
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(store(aggregate(edges, ["node"], least="min(parent)")), "node")
    return store(
        joined.selectExpr("if(parent = least, node, parent)", "least")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        not aggregate(
            endpoints, ["node"], tangled="bool_or(has_parent) AND count(*) > 1"
        )
        .filter("tangled")
        .count()
    )
