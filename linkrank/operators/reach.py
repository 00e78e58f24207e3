"""Neighborhood size estimation by merging HyperLogLog sketches along edges.

Sketches have a fixed size, so no vertex's reachable set is ever materialized (Boldi, Rosa and
Vigna, "HyperANF", 2011).
"""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import (
    GraphWithStats,
    rename_for_endpoint,
    to_simple_edges,
)
from linkrank.plans.loop import Loop, PartitionedEdges
from linkrank.plans.skew import lookup
from linkrank.session import literal_frame

SKETCH_BYTES_PER_SLICE = 4 << 30
"""Byte budget for the sketches in one shuffle. At least one sketch per vertex is always allowed."""


def _with_self_loops(graph: GraphWithStats) -> DataFrame:
    return graph.edges.union(graph.degrees.select("id", "id"))


def _sketch_followers(edges: DataFrame, precision: int) -> DataFrame:
    by_destination = edges.groupBy(F.col("dst").alias("id"))
    return by_destination.agg(F.hll_sketch_agg("src", precision).alias("sketch"))


def _estimate_count_excluding_self(sketch_column: str) -> Column:
    """Estimate the number of distinct ids in a vertex's sketch, excluding the vertex itself."""
    # A sketch's running estimate depends on insertion order. A self-union discards it, leaving a
    # deterministic estimate that depends only on the set of ids.
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column)) - 1


def estimate_two_hop_audience(edges: DataFrame, precision: int = 13) -> DataFrame:
    """Return ``id, followers, audience``: exact follower counts and estimated two-hop audiences.

    The audience consists of a vertex's followers and their followers.

    Args:
        precision: Each sketch has 2^precision registers. The default is exact for small audiences
            and has a standard error of about 1% for large ones.
    """
    graph = GraphWithStats(to_simple_edges(edges))
    edges_with_self_loops = _with_self_loops(graph)
    two_hop_sketches = (
        lookup(
            edges_with_self_loops,
            rename_for_endpoint(
                _sketch_followers(edges_with_self_loops, precision), "src"
            ),
            "src",
            hot=graph.hubs,
        )
        .groupBy(F.col("dst").alias("id"))
        .agg(
            (F.count("*") - 1).alias("followers"),
            F.hll_union_agg("src_sketch").alias("sketch"),
        )
    )
    audience = F.greatest("followers", _estimate_count_excluding_self("sketch")).alias(
        "audience"
    )
    return two_hop_sketches.filter(F.col("followers") > 0).select(
        "id", "followers", audience
    )


def _choose_slice_count(graph: GraphWithStats, precision: int) -> int:
    """Return the number of slices needed to keep each shuffle within the sketch budget.

    Every slice scans all sketches, so slices with fewer messages than vertices are not worthwhile.
    """
    messages_per_slice = max(SKETCH_BYTES_PER_SLICE >> precision, graph.vertex_count, 1)
    return max(
        1, math.ceil((graph.edge_count + graph.vertex_count) / messages_per_slice)
    )


def _pin_slice(
    loop: Loop, graph: GraphWithStats, slice_index: int, slice_count: int
) -> PartitionedEdges:
    """Partition and store the edges whose destination hashes to the given slice."""
    slice_edges = _with_self_loops(graph).filter(
        F.pmod(F.xxhash64("dst"), F.lit(slice_count)) == slice_index
    )
    partitioned_edges = loop.pin(slice_edges, graph.hubs)
    # Build the hash join on the much smaller edges so the sketches are streamed without a sort.
    return replace(
        partitioned_edges, ordinary=partitioned_edges.ordinary.hint("shuffle_hash")
    )


def compute_hop_plot(
    edges: DataFrame, max_hops: int = 10, precision: int = 11
) -> DataFrame:
    """Estimate ``hops, pairs``: the number of ordered pairs of distinct ids within that many hops.

    On large graphs, each hop processes one slice of the destination vertices at a time, so a
    sketch for every edge is never on disk at once. Slicing does not affect the result.

    Args:
        precision: Each sketch has 2^precision registers. The default has a standard error of 2.3%.
    """
    graph = GraphWithStats(to_simple_edges(edges))
    pair_counts = [float(graph.edge_count)]
    slice_count = _choose_slice_count(graph, precision)
    sketch_union = F.hll_union_agg("sketch").alias("sketch")
    reachable_pairs = F.sum(
        _estimate_count_excluding_self("sketch").cast("decimal(28)")
    )
    # Sketch messages are much larger than regular rows, so each partition must hold fewer of them.
    with Loop(
        graph.spark, graph.edge_count * 2**precision // (16 * slice_count)
    ) as loop:
        slices = [
            _pin_slice(loop, graph, index, slice_count) for index in range(slice_count)
        ]
        current_slots, next_slots = (
            [loop.new_slot() for _ in slices] for _ in range(2)
        )
        state, _ = loop.store(
            current_slots[0], _sketch_followers(_with_self_loops(graph), precision)
        )
        while len(pair_counts) < max_hops:
            hub_state = (
                loop.advance(state.filter(graph.hubs.match("id")))[0]
                if graph.hubs
                else None
            )
            slice_states, total_pairs = [], 0
            for slice_edges, slot in zip(slices, next_slots):
                merged_sketches = (
                    slice_edges.send(state, hub_state).groupBy("id").agg(sketch_union)
                )
                slice_state, metrics = loop.store(
                    slot, merged_sketches, pairs=reachable_pairs
                )
                slice_states.append(slice_state)
                total_pairs += int(metrics["pairs"] or 0)
            for slot in current_slots:
                slot.discard()
            state, current_slots, next_slots = (
                reduce(DataFrame.union, slice_states),
                next_slots,
                current_slots,
            )
            pair_counts.append(max(pair_counts[-1], float(total_pairs)))
    return literal_frame(
        graph.spark,
        list(enumerate(pair_counts[:max_hops], 1)),
        "hops INT, pairs DOUBLE",
    )
