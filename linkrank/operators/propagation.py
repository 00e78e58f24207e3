"""The individual steps of one PageRank iteration, for inspecting intermediate results.

With N vertices, teleport probability alpha and dangling mass m (the total rank of vertices
without out-edges)::

    new_rank = alpha / N + (1 - alpha) * (incoming + m / N)

Multi-iteration runs use :mod:`linkrank.operators.surfer`, which partitions the graph only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import DEFAULT_ALPHA, compute_damped_rank
from linkrank.operators.graph import (
    rename_for_endpoint,
    drop_null_edges,
    count_edges_by_endpoint,
    has_no_neighbors,
    find_dangling_vertices,
)
from linkrank.operators.surfer import validate_alpha, validate_contribution
from linkrank.plans.checkpoints import checkpoint_and_count
from linkrank.plans.skew import lookup
from linkrank.session import literal_frame


def drop_sink_vertex(vertices: DataFrame, sink_id: int | None) -> DataFrame:
    """Filter out the sink vertex, if any, leaving the vertices that count towards N."""
    return vertices if sink_id is None else vertices.filter(F.col("id") != sink_id)


def add_sink_vertex(ranks: DataFrame, sink_id: int | None) -> DataFrame:
    """Append a row with rank 0 for the sink vertex, if there is one."""
    if sink_id is None:
        return ranks
    return ranks.union(
        literal_frame(ranks.sparkSession, [(sink_id, 0.0)], "id BIGINT, rank DOUBLE")
    )


def uniform_ranks(vertices: DataFrame, sink_id: int | None = None) -> DataFrame:
    """Assign rank 1/N to each of the N vertices, and 0 to the sink."""
    non_sink_vertices = drop_sink_vertex(vertices, sink_id)
    initial_rank = 1.0 / max(non_sink_vertices.count(), 1)
    return add_sink_vertex(
        non_sink_vertices.select("id", F.lit(initial_rank).alias("rank")), sink_id
    )


def dangling_vertices(
    adjacency: DataFrame, dangling: Column | None = None
) -> DataFrame:
    """Return ``id, rank`` for records matching ``dangling``, by default those with no neighbors."""
    condition = has_no_neighbors() if dangling is None else dangling
    return adjacency.filter(condition).select("id", "rank")


def total_rank(ranks: DataFrame) -> DataFrame:
    """Sum the ranks into a single ``total_rank`` row, which is 1 if the run conserved rank."""
    return ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"))


def dangling_mass(adjacency: DataFrame, dangling: Column | None = None) -> DataFrame:
    """Sum the ranks of :func:`dangling_vertices` into a single ``dangling_mass`` row."""
    return total_rank(dangling_vertices(adjacency, dangling)).toDF("dangling_mass")


def edge_contributions(
    edges: DataFrame, ranks: DataFrame, contribution: str = "split"
) -> DataFrame:
    """Return ``src, dst, whole_rank, contribution`` for every edge whose source has a rank.

    Args:
        contribution: ``split`` divides the source's rank among its out-edges. ``copy`` sends the
            full rank along each edge.
    """
    validate_contribution(contribution)
    valid_edges = drop_null_edges(edges).select("src", "dst")
    sources = ranks.filter(F.col("rank").isNotNull()).join(
        count_edges_by_endpoint(valid_edges, "src", "links"), "id"
    )
    rank_per_edge = (
        F.col("rank") / F.col("links") if contribution == "split" else F.col("rank")
    )
    sources, source_count = checkpoint_and_count(
        sources.select("id", "rank", rank_per_edge.alias("share"))
    )
    contributions = lookup(
        valid_edges, rename_for_endpoint(sources, "src"), "src", table_rows=source_count
    )
    return contributions.toDF("src", "dst", "whole_rank", "contribution")


def incoming_rank(contributions: DataFrame) -> DataFrame:
    """Sum contributions per destination into ``id, incoming``, with map-side aggregation."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(
        F.sum("contribution").alias("incoming")
    )


def attach_incoming(vertices: DataFrame, incoming: DataFrame) -> DataFrame:
    """Left join ``incoming`` onto the vertices, defaulting to 0. Rank sent to other ids is lost."""
    joined = vertices.join(incoming, "id", "left")
    return joined.withColumn("incoming", F.coalesce("incoming", F.lit(0.0)))


def restore_sources(incoming: DataFrame, sources: DataFrame) -> DataFrame:
    """Append the vertices without in-edges to ``id, incoming``, with an incoming rank of 0."""
    return incoming.unionByName(sources.select("id", F.lit(0.0).alias("incoming")))


def spread_dangling_mass(state: DataFrame, mass: DataFrame, n: int) -> DataFrame:
    """Add ``dangling_share``: the single-row ``mass`` divided evenly among ``n`` vertices."""
    return state.withColumn("dangling_share", mass.select("dangling_mass").scalar() / n)


def damped_update(
    state: DataFrame, n: int, alpha: float = DEFAULT_ALPHA, sink_id: int | None = None
) -> DataFrame:
    """Compute ``rank`` from ``incoming`` and ``dangling_share``. The sink is reset to 0."""
    validate_alpha(alpha)
    rank = compute_damped_rank(
        alpha, F.lit(1.0 / n), F.col("incoming"), F.col("dangling_share")
    )
    return state.withColumn(
        "rank", F.when(F.col("id") == F.lit(sink_id), 0.0).otherwise(rank)
    )


def pagerank_step(
    edges: DataFrame,
    ranks: DataFrame,
    *,
    alpha: float = DEFAULT_ALPHA,
    contribution: str = "split",
    num_vertices: int | None = None,
) -> DataFrame:
    """Run one iteration from ``ranks`` and return ``id, incoming, dangling_share, rank``."""
    n = num_vertices or max(ranks.count(), 1)
    incoming = incoming_rank(edge_contributions(edges, ranks, contribution))
    mass = total_rank(find_dangling_vertices(ranks, edges)).toDF("dangling_mass")
    state = spread_dangling_mass(attach_incoming(ranks.select("id"), incoming), mass, n)
    return damped_update(state, n, alpha)
