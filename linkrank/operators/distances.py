"""Hop distances from vertex sets, using simultaneous multi-source breadth-first searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import GraphWithStats, to_simple_edges
from linkrank.operators.vertex_sets import compute_per_set
from linkrank.plans.loop import Loop, SparseState


def _search(
    graph: GraphWithStats, members: DataFrame, set_cols: list[str]
) -> DataFrame:
    """Return ``id`` and its distance from each set flagged by the ``set_cols`` of ``members``."""
    initial_distances = [f"if({name}, 0, null) AS {name}" for name in set_cols]
    distance_aggs = [F.expr(f"min({name}) + 1 AS offer_{name}") for name in set_cols]
    updates = {name: F.coalesce(name, f"offer_{name}") for name in set_cols}
    is_newly_reached = " OR ".join(
        f"{name} IS NULL AND offer_{name} IS NOT NULL" for name in set_cols
    )

    vertices = graph.degrees.select("id").join(members, "id", "full")
    initial_state = vertices.selectExpr(
        "id", *initial_distances, f"({' OR '.join(set_cols)}) IS TRUE AS fresh"
    )
    with Loop(graph.spark, graph.edge_count) as loop:
        edges = loop.pin(graph.edges, graph.hubs)
        state = SparseState(loop, initial_state, F.col("fresh"))
        while state.active_count:
            state.step(
                edges.send(state.active),
                distance_aggs,
                {**updates, "fresh": F.expr(is_newly_reached)},
            )
        return state.result().drop("fresh")


def compute_hops_from_sets(edges: DataFrame, vertex_sets: DataFrame) -> DataFrame:
    """Return ``set_name, id, hops``: the shortest distance from each set to every reachable id.

    Members are at distance 0, even if they have no edges.
    """
    graph = GraphWithStats(to_simple_edges(edges))
    members = vertex_sets.select("set_name", "id").dropna()
    return compute_per_set(
        members, lambda flags, set_cols: _search(graph, flags, set_cols), "hops", "INT"
    )
