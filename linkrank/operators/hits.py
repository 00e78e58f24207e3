"""HITS hub and authority scores.

See Kleinberg, "Authoritative Sources in a Hyperlinked Environment", 1999.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import GraphWithStats, to_simple_edges
from linkrank.operators.surfer import DEFAULT_ITERATIONS
from linkrank.plans.blocks import BLOCK_ROW_WEIGHT, BlockedGraph, BlockState
from linkrank.plans.loop import Loop
from linkrank.plans.skew import HotKeys

_SCORE_COLUMNS = ["hub", "authority"]


def compute_hits(edges: DataFrame, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Return ``id, hub, authority`` over the distinct edges, each score normalized to sum to 1.

    A good authority is followed by good hubs, and a good hub follows good authorities.
    """
    if iterations < 1:
        raise ValueError(f"scores need at least one iteration, not {iterations}")
    backward_flags = [False, True] * iterations

    def init_block(columns):
        return BlockState(np.ones((1, len(columns["id"]))), len(columns["id"]))

    def update_block(columns, step, incoming):
        # Normalization commutes with summation, so it is deferred until all block totals are known.
        scores = incoming.vectors / incoming.totals
        if step < len(backward_flags):
            return BlockState(
                scores,
                scores.sum(),
                scores if step == len(backward_flags) - 1 else None,
            )
        final_scores = np.vstack([scores, incoming.kept])
        return BlockState(final_scores, kept=final_scores.sum(axis=1).tolist())

    graph = GraphWithStats(to_simple_edges(edges))
    with Loop(graph.spark, graph.edge_count * BLOCK_ROW_WEIGHT) as loop:
        blocks = BlockedGraph(
            loop, graph.edges, HotKeys.of(graph.edges, "src", graph.edge_count)
        )
        scores, block_sums = blocks.run(
            init_block, update_block, backward_flags, _SCORE_COLUMNS
        )
        normalized = {
            name: F.col(name) / sum(partial_sums)
            for name, partial_sums in zip(_SCORE_COLUMNS, zip(*block_sums))
        }
        return loop.result(scores.withColumns(normalized))
