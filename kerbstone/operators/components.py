"""Connected components by iterative graph contraction.

Each pass merges every node into the neighbour with the lowest hash, which roughly halves even a long
chain. Passes repeat until the graph is small enough to solve with union-find. The method follows
Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from kerbstone.operators.joins import shuffle_lookup_join
from kerbstone.runtime.snapshots import Snapshot, create_local_table, snapshot

COMPONENTS_SCHEMA = "node bigint, component bigint"


def finish_in_application(edges: Snapshot) -> Snapshot | None:
    """Compute the components on the driver, or return None if the graph is too large to collect."""
    local_edges = edges.fetched()
    if local_edges is None:
        return None
    components = union_find(
        zip(local_edges["a"].to_pylist(), local_edges["b"].to_pylist())
    )
    return create_local_table(
        edges.rows.sparkSession, components.items(), COMPONENTS_SCHEMA
    )


def connected_components(
    edges: DataFrame,
    solve_if_small: Callable[[Snapshot], Snapshot | None] = finish_in_application,
    depth: int = 0,
) -> Snapshot:
    """Return (node, component) for the undirected `edges` between bigint nodes `a` and `b`.

    Each component is identified by one of its nodes. `solve_if_small` solves the graph once it is small
    enough. `depth` seeds the hash so that it differs on each pass.
    """
    edges_snapshot = snapshot(edges)
    if (components := solve_if_small(edges_snapshot)) is not None:
        return components

    edges = edges_snapshot.rows
    leaders = snapshot(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(min_by("neighbour", xxhash64(lit(depth), "neighbour")).alias("leader"))
    ).rows
    contracted = edges
    for endpoint in ("a", "b"):
        joined = shuffle_lookup_join(
            contracted,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            keys_from=edges,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)

    leader_components = connected_components(
        contracted.filter("a != b").distinct(), solve_if_small, depth + 1
    ).rows
    node_components = shuffle_lookup_join(
        leaders, leader_components.withColumnRenamed("node", "leader"), ["leader"]
    )
    return snapshot(
        node_components.selectExpr("node", "ifnull(component, leader) AS component")
    )


def union_find(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node of an in-memory graph to the root node of its component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parent}
