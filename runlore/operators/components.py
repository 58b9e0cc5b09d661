"""Connected components of undirected graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import materialize_with_count, stage
from runlore.operators.joins import lookup_join

# Once the graph has contracted to this many edges (8 MB), a single task processes the rest.
LINKS_PER_TASK = 500_000
_LABELS_SCHEMA = "node bigint, component bigint"


def links_by_shared_key(members: DataFrame, key: list[str], node_col: str) -> DataFrame:
    """Build edges ``(a, b)`` connecting all nodes that share a key.

    Each node is connected to the minimum node for its key. This yields the same components as
    connecting every pair, with only one edge per member.
    """
    min_nodes = (
        members.groupBy(key)
        .agg(F.expr(f"min({node_col}) AS a"), F.expr(f"max({node_col}) AS highest"))
        .filter("a < highest")
        .drop("highest")
    )
    joined = lookup_join(members, stage(min_nodes), key, spread_by=node_col)
    return joined.selectExpr("a", f"{node_col} AS b").filter("a != b")


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a member node.

    Each task first reduces its own edges to one per node. Randomised contraction
    (Bögeholz, Brand and Todor, 2018) then merges each node into its lowest-hash neighbour.
    Each iteration shrinks the graph by a constant factor regardless of topology, so even a long
    chain takes a logarithmic number of iterations.
    """
    star_edges = edges.mapInArrow(_label_partition_components, _LABELS_SCHEMA).toDF(
        "a", "b"
    )
    edges, edge_count = materialize_with_count(_deduplicate_links(star_edges))
    # Stage each iteration as a table: a checkpoint retains the size estimate of its joins, which
    # would be cubed in every iteration until query planning stalls.
    parent_mappings: list[DataFrame] = []
    while edge_count > edges_per_task:
        parent_mappings.append(stage(_choose_parents(edges, seed=len(parent_mappings))))
        edges = stage(_deduplicate_links(_contract_links(edges, parent_mappings[-1])))
        edge_count = edges.count()

    labels = stage(
        edges.coalesce(1).mapInArrow(_label_partition_components, _LABELS_SCHEMA)
    )
    for parents in reversed(parent_mappings):
        parent_labels = labels.withColumnRenamed("node", "parent")
        labelled = lookup_join(
            parents, parent_labels, ["parent"], spread_by="node", how="left"
        )
        labels = stage(
            labelled.selectExpr("node", "coalesce(component, parent) AS component")
        )
    return labels


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent as the lowest-hash node among itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS parent")
    )


def _contract_links(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their parents."""
    for endpoint, other in (("a", "b"), ("b", "a")):
        joined = lookup_join(
            edges,
            parents.withColumnRenamed("node", endpoint),
            [endpoint],
            spread_by=other,
        )
        edges = joined.selectExpr(f"parent AS {endpoint}", other)
    return edges


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        yield pa.record_batch(
            list(local_connected_components(np.hstack(edge_arrays))),
            ["node", "component"],
        )


def local_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a small graph and the minimum node in each one's component.

    ``edges`` is a (2, n) array of endpoints. Uses union-find, attaching each root to a smaller one
    until no edge spans two trees.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]
