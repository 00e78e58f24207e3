"""Tests that block-based PageRank produces the same ranks and metrics as the row-based version."""

from datetime import date

import pytest

from linkrank.operators.pagerank_variants import pagerank_by_quarter
from linkrank.operators.surfer import run_power_iteration
from linkrank.plans import packed
from linkrank.plans.loop import PartitionedEdges
from tests.support import (
    assert_same_table,
    edge_table,
    random_pairs,
    table,
    vertex_table,
)

PAIRS = [*random_pairs(3, 50, 200), (None, 2), (2, None), (7, 7), (-4, 3), (3, -4)]


@pytest.fixture
def in_blocks_and_rows(monkeypatch):
    """Run a computation row-based, then force the block path. Return (block result, row result)."""

    def run_both(compute):
        row_result = compute()
        monkeypatch.setattr(packed, "PACKED_FROM_MESSAGES", 0)
        monkeypatch.setattr("linkrank.plans.loop.partitions_for", lambda spark, rows: 5)
        monkeypatch.delattr(PartitionedEdges, "send")
        return compute(), row_result

    return run_both


def assert_same_run(actual, expected):
    assert_same_table(actual.ranks.toArrow(), expected.ranks.toArrow())
    assert actual.history == [
        pytest.approx(metrics, rel=1e-10) for metrics in expected.history
    ]


@pytest.mark.parametrize("pairs, ids", [([(1, 2)], [1, 2, 3]), ([], [1, 2]), ([], [])])
def test_blocks_match_rows_on_sparse_and_empty_graphs(
    spark, in_blocks_and_rows, pairs, ids
):
    edges = edge_table(spark, pairs)
    vertices = vertex_table(spark, ids)
    assert_same_run(
        *in_blocks_and_rows(lambda: run_power_iteration(edges, vertices, iterations=4))
    )
