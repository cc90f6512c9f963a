"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.columns import project, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.session import materialize, materialize_to_parquet


def symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a (node, neighbour) row for each direction of every edge. The first two columns are the endpoints."""
    src, dst = edges.columns[:2]
    edge_structs = f"named_struct('node', {src}, 'neighbour', {dst}), named_struct('node', {dst}, 'neighbour', {src})"
    return edges.selectExpr(f"inline(array({edge_structs}))", *extra_columns)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node within two hops, so a hub and all its neighbours merge at once."""
    adjacency = symmetrize_edges(edges)
    hash_structs = ", ".join(
        f"named_struct('draw', xxhash64({seed}, {endpoint}), 'id', {endpoint})"
        for endpoint in ("node", "neighbour")
    )
    one_hop_min = summarize(
        adjacency, "neighbour", lowest=f"min(least({hash_structs}))"
    )
    return summarize(
        join_skewed(adjacency, one_hop_min, "neighbour"),
        "node",
        component="min(lowest).id",
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in ("one", "other"):
        edges = join_skewed(
            edges, representatives.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    cross_edges = edges.filter("new_one <> new_other")
    return project(
        cross_edges,
        one="least(new_one, new_other)",
        other="greatest(new_one, new_other)",
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node of an edge list, identifying each component by one of its nodes.

    Each iteration merges nearby nodes and drops the resulting self-loops. The graph shrinks by a constant factor on
    average, so even a long chain takes a logarithmic number of iterations. Each iteration is materialized, which keeps
    query plans short and lets the job survive executor loss. ``edges`` should be materialized.
    """
    edges = edges.toDF("one", "other")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize_to_parquet(_choose_representatives(edges, seed=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_skewed(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = project(joined, "node", component="coalesce(final, component)")
    return labels
