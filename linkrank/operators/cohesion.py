"""Triangle counts, clustering coefficients and the truss of the undirected follower graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ties import TrioSearch, sort_triple, to_undirected_edges
from linkrank.plans.loop import Loop, SparseState, with_bounded_partitions

_EDGE_KEY = ("low_id", "high_id")

# Memory per edge, in row equivalents, for sorting a neighbor list and counting triangle edges.
_ROWS_PER_EDGE = 32


def count_triangles_per_vertex(triangle_search: TrioSearch) -> DataFrame:
    """Return ``id, triangles`` for the vertices that belong to at least one triangle."""
    triangle_vertices = triangle_search.trios().select(
        F.explode(F.array("x", "y", "z")).alias("id")
    )
    return triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles"))


def compute_clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return ``id, degree, triangles, coefficient`` with the local clustering coefficient.

    The coefficient is the fraction of a vertex's neighbor pairs that are connected by an edge.
    """
    triangle_search = TrioSearch(to_undirected_edges(edges))
    triangle_counts = count_triangles_per_vertex(triangle_search)
    vertices = triangle_search.graph.degrees.join(triangle_counts, "id", "left").fillna(
        0, ["triangles"]
    )
    neighbor_pairs = F.col("degree") / 2 * (F.col("degree") - 1)
    coefficient = F.coalesce(F.try_divide("triangles", neighbor_pairs), F.lit(0.0))
    return vertices.select(
        "id", "degree", "triangles", coefficient.alias("coefficient")
    )


def _explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    return triangles.selectExpr(
        "stack(3, x, y, z, x, z, y, y, z, x) AS (low_id, high_id, third)"
    )


def compute_triangle_truss(edges: DataFrame) -> DataFrame:
    """Return ``low_id, high_id, support`` for the edges of the 4-truss.

    This is the largest subgraph in which every edge belongs to at least two triangles. Edges with
    a support of 1 are peeled until none remain. Each edge stores the XOR of the third vertices of
    its triangles, which identifies the last triangle once only one is left. Triangles are therefore
    enumerated once and never materialized.
    """
    triangle_search = TrioSearch(
        to_undirected_edges(with_bounded_partitions(edges, _ROWS_PER_EDGE))
    )
    support = F.col("support")
    third_vertex_xor = F.col("thirds")
    initial_state = (
        _explode_triangle_edges(triangle_search.trios())
        .groupBy(*_EDGE_KEY)
        .agg(F.count("*").alias("support"), F.bit_xor("third").alias("thirds"))
    )
    removal_aggs = F.count("*").alias("lost"), F.bit_xor("third").alias("lost_thirds")
    updates = {
        "support": support - F.zeroifnull("lost"),
        "thirds": third_vertex_xor.bitwiseXOR(F.zeroifnull("lost_thirds")),
    }
    triangle_vertices = sort_triple(F.col("low_id"), F.col("high_id"), third_vertex_xor)
    with Loop(
        edges.sparkSession, triangle_search.graph.edge_count * _ROWS_PER_EDGE
    ) as loop:
        state = SparseState(loop, initial_state, support == 1, _EDGE_KEY)
        while state.active_count:
            removed_triangles = (
                state.active.select(*triangle_vertices).toDF("x", "y", "z").distinct()
            )
            state.step(
                _explode_triangle_edges(removed_triangles), removal_aggs, updates
            )
        return state.result().filter(support > 0).drop("thirds")
