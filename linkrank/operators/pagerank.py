"""PageRank over an edge list or adjacency records.

The rank of dangling vertices is redistributed uniformly in every iteration. Common options:

* ``alpha``: the teleport probability, 0.15 by default.
* ``contribution``: ``split`` divides a vertex's rank among its out-edges. ``copy`` sends the full
  rank along each edge, which conserves total rank only if no vertex has an out-degree above 1.
* ``num_vertices``: overrides the vertex count N, which is otherwise computed from the input.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import DEFAULT_ALPHA
from linkrank.operators import propagation
from linkrank.operators.graph import (
    adjacency_to_edges,
    get_vertex_ids,
    has_no_neighbors,
)
from linkrank.operators.surfer import (
    DEFAULT_ITERATIONS,
    IterationReport,
    PropagationRules,
    RankVectorSpec,
    validate_iterations,
    run_power_iteration,
)
from linkrank.plans.checkpoints import checkpoint_and_measure
from linkrank.session import literal_frame
from linkrank.sources.chains import is_chain_end

log = logging.getLogger(__name__)

FIXED_CHAIN_LENGTH = 1000
"""Chain length k of the chain benchmark, which the fixed rules assume for every input."""


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    sink_id: int | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
    contribution: str = "split",
    num_vertices: int | None = None,
) -> DataFrame:
    """Run PageRank on an edge list from uniform initial ranks and return ``id, rank``.

    Args:
        vertices: Defaults to the ids that appear in ``edges``. Rank sent to any other id is lost.
        sink_id: A sentinel vertex meaning "no destination". It does not count towards N, its
            incoming rank is redistributed as dangling mass, and its own rank is 0.
    """
    rules = PropagationRules(contribution, num_vertices=num_vertices, sink_id=sink_id)
    vertex_ids = get_vertex_ids(edges) if vertices is None else vertices.select("id")
    vertex_ids = propagation.drop_sink_vertex(vertex_ids, sink_id)
    result = run_power_iteration(
        edges, vertex_ids, [RankVectorSpec(alpha=alpha)], rules, iterations=iterations
    )
    return propagation.add_sink_vertex(result.ranks, sink_id)


def pagerank_undamped(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run :func:`pagerank` without teleportation, which reveals where rank gets trapped."""
    return pagerank(edges, vertices, iterations, alpha=0.0)


def pagerank_adjacency(
    adjacency: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    dangling: Column | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
    contribution: str = "split",
    num_vertices: int | None = None,
) -> DataFrame:
    """Run PageRank on adjacency records from their stored ranks, so a run can resume from output.

    Args:
        dangling: A predicate on the input records that identifies dangling vertices. Defaults to
            having no neighbors.
    """
    dangling = has_no_neighbors() if dangling is None else dangling
    vertices = adjacency.select("id", "rank", dangling.alias("dangling"))
    spec = RankVectorSpec(alpha=alpha, start="rank")
    rules = PropagationRules(contribution, "dangling", num_vertices)
    result = run_power_iteration(
        adjacency_to_edges(adjacency), vertices, [spec], rules, iterations=iterations
    )
    return with_ranks(adjacency, result.ranks)


def with_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the adjacency records with their ranks replaced by ``ranks``."""
    return adjacency.select("id", "neighbors").join(ranks.select("id", "rank"), "id")


def pagerank_fixed_rules(
    raw_records: DataFrame,
    deduplicated_records: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    alpha: float = DEFAULT_ALPHA,
    k: int = FIXED_CHAIN_LENGTH,
) -> DataFrame:
    """Run PageRank as if the input were k chains of k vertices, to reproduce legacy rank files.

    N is k², ids that are multiples of k are dangling, and every neighbor receives the full rank.

    Args:
        raw_records: All input records, including duplicate ids. Each one contributes rank in the
            first iteration.
        deduplicated_records: One record per id, used for the remaining iterations.
    """
    validate_iterations(iterations)
    if iterations == 0:
        return deduplicated_records.select("id", "neighbors", "rank")
    n = k * k
    dangling_rank_sum = F.sum(F.when(is_chain_end(k), F.col("rank")))
    raw_records, metrics = checkpoint_and_measure(
        raw_records, mass=F.coalesce(dangling_rank_sum, F.lit(0.0))
    )
    log.info("iteration 1: dangling mass %r", metrics["mass"])
    contributions = raw_records.select(
        F.explode("neighbors").alias("dst"), F.col("rank").alias("contribution")
    )
    state = propagation.attach_incoming(
        deduplicated_records.select("id"), propagation.incoming_rank(contributions)
    )
    state = state.withColumn("dangling_share", F.lit(metrics["mass"] / n))
    first_iteration_ranks = propagation.damped_update(state, n, alpha)
    result = run_power_iteration(
        adjacency_to_edges(deduplicated_records),
        first_iteration_ranks.select("id", "rank", is_chain_end(k).alias("dangling")),
        [RankVectorSpec(alpha=alpha, start="rank")],
        PropagationRules("copy", "dangling", n),
        iterations=iterations,
        completed=1,
    )
    return with_ranks(deduplicated_records, result.ranks)


def dangling_mass_trace(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Return ``iteration, dangling_mass, total_rank, movement`` for each PageRank iteration."""
    vertex_ids = get_vertex_ids(edges) if vertices is None else vertices.select("id")
    history = run_power_iteration(
        edges, vertex_ids, [RankVectorSpec(alpha=alpha)], iterations=iterations
    ).history
    schema = "iteration INT, dangling_mass DOUBLE, total_rank DOUBLE, movement DOUBLE, drift DOUBLE"
    return literal_frame(edges.sparkSession, history, schema).drop("drift")


def pagerank_converged(
    edges: DataFrame,
    vertices: DataFrame,
    tolerance: float = 1e-6,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Iterate until the L1 rank change is below ``tolerance``; return ``id, rank, iterations``."""
    if not tolerance > 0:
        raise ValueError(f"the tolerance must be above 0, not {tolerance}")
    result = run_power_iteration(
        edges,
        vertices.select("id"),
        [RankVectorSpec(alpha=alpha)],
        iterations=None,
        until=lambda report: report.movement < tolerance,
    )
    return result.ranks.withColumn("iterations", F.lit(len(result.history)))


def approximate_pagerank(
    edges: DataFrame,
    vertices: DataFrame,
    max_error: float = 0.025,
    top_vertex_error: float = 0.15,
    *,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Return ``id, rank`` with an L1 error of at most ``max_error`` against the converged ranks.

    Each iteration changes the ranks by at most 1 - alpha times the previous change. The remaining
    error is therefore at most (1 - alpha) / alpha times the latest change, and the run stops as
    soon as that guarantees the bound.

    Args:
        top_vertex_error: The relative error allowed for each top-ranked vertex, extrapolated the
            same way. It prevents stopping while a closed cycle is still accumulating rank.
    """
    if not min(max_error, top_vertex_error) > 0:
        raise ValueError("the allowed errors must be above 0")

    def is_within_error_bounds(report: IterationReport) -> bool:
        return (1 - alpha) * max(
            report.movement / max_error, report.drift / top_vertex_error
        ) <= alpha

    result = run_power_iteration(
        edges,
        vertices.select("id"),
        [RankVectorSpec(alpha=alpha)],
        iterations=None,
        until=is_within_error_bounds,
    )
    # Round to single precision to drop the last digits, which depend on task completion order.
    return result.ranks.withColumn("rank", F.col("rank").cast("float").cast("double"))
