"""Approximate follower triangle counting from a sample of the undirected edges.

Edges are sampled during the scan, so only the sample is shuffled, stored and searched. Each
triangle found is weighted by the inverse of its sampling probability (Tsourakakis et al., "DOULION:
Counting Triangles in Massive Graphs with a Coin", 2009).

Dropping an edge loses every triangle that contains it. Only an edge between two hubs can be in
enough triangles to matter, so those edges are always kept. The error contributed by the other
edges is estimated from the sample.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import rename_for_endpoint, to_simple_edges
from linkrank.operators.ties import TrioSearch, direction_bits, to_undirected_edges
from linkrank.operators.triangles import cycle_count, triangle_count
from linkrank.plans.checkpoints import checkpoint_and_count, checkpoint_scope
from linkrank.plans.skew import lookup

log = logging.getLogger(__name__)

_STANDARD_DEVIATIONS = 4

# Used for the initial estimate, which only affects the number of sampling rounds.
_EDGES_PER_TRIANGLE = 10

# Minimum expected number of edges sampled from any set whose triangles add up to the allowed error.
_MIN_SAMPLES = 10

# Expected number of a hub's edges in the sample used for hub detection.
_HUB_SAMPLE_HITS = 64

# Extra label bit for an edge that connects two hubs and therefore bypasses sampling.
_ALWAYS_SAMPLED_BIT = 4


def _is_sampled(inverse_rate: int, salt: str) -> Column:
    """Return a predicate that keeps all edges of about one in ``inverse_rate`` vertex pairs."""
    edge_hash = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"), F.lit(salt))
    return F.pmod(edge_hash, F.lit(inverse_rate)) == 0


def _find_hubs(edges: DataFrame, min_degree: float) -> DataFrame:
    """Return ``id, is_hub`` for vertices of at least ``min_degree``, with some false positives."""
    inverse_rate = max(int(min_degree / _HUB_SAMPLE_HITS), 1)
    endpoints = edges.filter(_is_sampled(inverse_rate, "hubs")).select(
        F.explode(F.array("src", "dst"))
    )
    hubs = (
        endpoints.toDF("id")
        .groupBy("id")
        .count()
        .filter(F.col("count") >= min_degree / inverse_rate / 2)
    )
    return hubs.select("id", F.lit(True).alias("is_hub"))


def _sample_edges(edges: DataFrame, inverse_rate: int, hub_degree: float) -> DataFrame:
    """Sample one in ``inverse_rate`` undirected edges, keeping and flagging all between hubs."""
    hubs, hub_count = checkpoint_and_count(_find_hubs(edges, hub_degree))
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            rename_for_endpoint(hubs, endpoint),
            endpoint,
            "left",
            table_rows=hub_count,
        )
    is_hub_edge = F.col("src_is_hub") & F.col("dst_is_hub")
    label = F.bit_or(
        (direction_bits() + F.when(is_hub_edge, _ALWAYS_SAMPLED_BIT).otherwise(0)).cast(
            "tinyint"
        )
    )
    return to_undirected_edges(
        edges.filter(is_hub_edge | _is_sampled(inverse_rate, "triangles")), label
    )


def _estimate_count_and_variance(
    sample: DataFrame, inverse_rate: int
) -> tuple[int, float]:
    """Return unbiased Horvitz-Thompson estimates of the triangle count and its variance."""
    side_weights = {
        side: F.when(F.col(side).bitwiseAND(_ALWAYS_SAMPLED_BIT) != 0, 1)
        .otherwise(inverse_rate)
        .cast("long")
        for side in ("xy", "xz", "yz")
    }
    triangle_weight = math.prod(side_weights.values())
    sides = (
        F.struct(
            F.array(*side).alias("ends"), (1 - 1 / side_weight).alias("side_missed")
        )
        for side, side_weight in side_weights.items()
    )
    weighted = (
        TrioSearch(sample)
        .trios()
        .select(
            # Integer weights make the estimate independent of summation order.
            (cycle_count() * triangle_weight).alias("weight"),
            (1 - 1 / triangle_weight).alias("trio_missed"),
            F.inline(F.array(*sides)),
        )
    )
    weight = F.col("weight")
    # Each triangle adds its own variance, plus its covariance with triangles that share an edge.
    variance_term = F.sum(F.col("trio_missed") * weight**2) / 3
    covariance_term = F.col("side_missed") * (F.sum(weight) ** 2 - F.sum(weight**2))
    by_side = (
        weighted.filter(weight > 0)
        .groupBy("ends", "side_missed")
        .agg(
            F.sum(weight).alias("weight"),
            (variance_term + covariance_term).alias("variance"),
        )
    )
    total_side_weight, variance = by_side.agg(
        F.sum("weight"), F.sum("variance")
    ).first()
    return (total_side_weight or 0) // 3, variance or 0.0


def approximate_triangle_count(
    edges: DataFrame, relative_error: float = 0.05, root_error: float = 10.0
) -> DataFrame:
    """Return one row with the exact ``edges`` count and a sampled estimate of ``triangles``.

    For a true count T, the error stays within ``relative_error * T`` or ``root_error * sqrt(T)``,
    whichever is larger, at four standard deviations. The sampling rate is at least doubled each
    round until the estimated error meets this bound. The required rate falls with the cube root
    of T, and a graph with too few triangles for sampling is counted exactly.
    """
    if min(relative_error, root_error) < 0:
        raise ValueError("an allowed error cannot be negative")

    def allowed_error(triangles: float) -> float:
        return max(relative_error * triangles, root_error * math.sqrt(triangles))

    def max_inverse_rate(triangles: float) -> int:
        """Return the inverse rate at which edge-disjoint triangles use half the variance budget."""
        variance = (allowed_error(triangles) / _STANDARD_DEVIATIONS) ** 2
        return int((variance / max(triangles, 1) / 2) ** (1 / 3))

    valid_edges = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    initial_estimate = edges.count() / _EDGES_PER_TRIANGLE
    inverse_rate = max_inverse_rate(initial_estimate)
    lower_bound = initial_estimate / 2
    while inverse_rate > 1:
        # An undirected edge is in at most two triangles per neighbor of its lower-degree endpoint.
        hub_degree = allowed_error(lower_bound) / (2 * inverse_rate * _MIN_SAMPLES)
        with checkpoint_scope(edges.sparkSession):
            estimate, variance = _estimate_count_and_variance(
                _sample_edges(valid_edges, inverse_rate, hub_degree), inverse_rate
            )
        margin = _STANDARD_DEVIATIONS * math.sqrt(variance)
        log.info(
            "one tie in %d gives %d triangles, give or take %d",
            inverse_rate,
            estimate,
            margin,
        )
        if estimate - margin >= lower_bound and margin <= allowed_error(
            estimate - margin
        ):
            edge_count = F.count("*").alias("edges")
            return to_simple_edges(valid_edges).agg(
                edge_count, F.lit(float(estimate)).alias("triangles")
            )
        inverse_rate = min(inverse_rate // 2, max_inverse_rate(estimate))
        lower_bound = min(lower_bound, estimate / 2)
    return triangle_count(valid_edges).withColumn(
        "triangles", F.col("triangles").cast("double")
    )
