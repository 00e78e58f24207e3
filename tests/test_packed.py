"""Tests that packed edges produce the same sums as row-based edges, without one row per message."""

import pytest
from linkrank.plans import packed
from linkrank.plans.loop import Loop, PartitionedEdges
from linkrank.plans.skew import HotKeys
from tests.support import collect_by_id, edge_table, table


@pytest.fixture
def packed_and_plain(monkeypatch):
    """Run a computation row-based, then force packed edges. Return (packed result, row result)."""

    def run_both(compute):
        row_result = compute()
        monkeypatch.setattr(packed, "PACKED_FROM_MESSAGES", 0)
        monkeypatch.setattr("linkrank.plans.loop.partitions_for", lambda spark, rows: 5)
        monkeypatch.delattr(PartitionedEdges, "send")
        return compute(), row_result

    return run_both


def test_iteration_does_not_shuffle_edges_or_source_vertices(spark):
    with Loop(spark, 100_000) as loop:
        edges = edge_table(spark, [(1, 2), (1, 2), (3, 2), (3, 1)])
        packed_edges = packed.PackedEdges(loop, edges, HotKeys(), {"rank": None})
        ranks = loop.adopt(spark.range(9).selectExpr("id", "double(id) AS rank"))
        sums = packed_edges.sums(
            loop.advance(ranks.repartition(loop.partitions, "id"))[0]
        )
        assert collect_by_id(sums) == {1: 3.0, 2: 5.0}
        assert (
            sums._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        )
