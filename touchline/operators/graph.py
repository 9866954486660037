"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import lookup_join
from touchline.session import hot_key_rows, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given undirected, non-null edges `(a, b)`.

    Each component is labelled with one of its nodes. Use a self-loop to include an isolated node.

    Each iteration maps every node to its minimum-hash neighbour (including itself) and relabels the edges.
    This shrinks the graph by a constant factor, so even a long chain needs only O(log n) iterations.
    Neighbours of high-degree nodes are partially aggregated, never collected into a list. Iteration stops
    once the remaining edge count is too small to justify a shuffle.
    """
    mappings = []
    remaining_edges = materialize(_normalize_edges(edges))
    while not mappings or remaining_edges.count() > hot_key_rows(edges.sparkSession):
        mappings.append(
            materialize(_min_hash_neighbours(remaining_edges, seed=len(mappings)))
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining_edges, "a", mappings[-1]), "b", mappings[-1]
        )
        remaining_edges = materialize(_normalize_edges(relabelled.where("a != b")))

    labels = remaining_edges.coalesce(1).mapInPandas(
        _label_with_union_find, mappings[0].schema
    )
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lesser"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint_sql)
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(lesser, xxhash64({seed}, lesser)) AS component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` using `mapping`, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "moved_to"), [column])
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")


def _label_with_union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label the components of the remaining edges with an in-memory union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
