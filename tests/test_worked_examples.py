"""Tests for reports and edge-case records on inputs small enough to verify by hand."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

import linkrank
from linkrank.operators import components, hits, rank_reports, rank_runs
from linkrank.plans.checkpoints import get_shared_dir
from linkrank.queries.adjacency_files import adjacency_file_pagerank_restart
from linkrank.sources.adjacency import read_written_adjacency
from tests.made_up_tables import write_tables
from tests.support import (
    adjacency_table,
    collect_by_id,
    edge_table,
    rank_table,
    collect_sorted,
    table,
    write_text_files,
)

TOPICS = [(1, "art"), (2, "art"), (3, None), (4, "law")]


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_hits_scores_converge_to_golden_ratio(spark):
    low, high = (3 - 5**0.5) / 2, (5**0.5 - 1) / 2
    scores = hits.compute_hits(edge_table(spark, [(1, 3), (2, 3), (2, 4)]))
    assert collect_sorted(scores) == approx_rows(
        [(1, low, 0), (2, high, 0), (3, 0, high), (4, 0, low)]
    )


def test_only_cycles_without_outgoing_edges_are_rank_traps(spark):
    edges = edge_table(
        spark, [(1, 2), (2, 1), (2, 5), (1, 6), (5, 6), (6, 7), (7, 5), (9, 9)]
    )
    traps = components.find_rank_traps(
        edges, rank_table(spark, {1: 0.5, 5: 0.25, 6: 0.125})
    )
    assert collect_sorted(traps) == [(5, 3, 2, 0.375)]


def test_rank_concentration_of_four_vertices(spark):
    ranks = rank_table(spark, {1: 1.0, 2: 4.0, 3: 1.0, 4: 2.0, 5: None})
    assert collect_sorted(rank_reports.compute_rank_concentration(ranks)) == [
        (1, 1, 4.0, 4.0, 4.0, 0.5),
        (26, 1, 2.0, 2.0, 2.0, 0.75),
        (51, 1, 1.0, 1.0, 1.0, 0.875),
        (76, 1, 1.0, 1.0, 1.0, 1.0),
    ]


def test_position_changes_between_two_runs(spark):
    old_date = date(2024, 1, 1)
    new_date = date(2024, 1, 8)
    rows = [(old_date, 1, 0.5), (old_date, 2, 0.3), (old_date, 3, 0.2)]
    rows += [(new_date, 2, 0.6), (new_date, 4, 0.3), (new_date, 1, 0.1)]
    changes = rank_runs.compute_position_changes(
        table(spark, rows, "run_date DATE, id BIGINT, rank DOUBLE")
    )
    assert collect_sorted(changes) == [
        (new_date, 1, 1, 3, -2),
        (new_date, 2, 2, 1, 1),
        (new_date, 3, 3, None, None),
        (new_date, 4, None, 2, None),
    ]


def test_rank_flow_and_top_ranked_accounts_by_topic(spark):
    accounts = table(spark, TOPICS, "id BIGINT, topic STRING")
    ranks = rank_table(spark, {1: 0.75, 2: 0.25, 4: 0.5})
    edges = edge_table(spark, [(1, 2), (1, 3), (1, 99), (2, 1), (3, 4)])
    flows = rank_reports.compute_topic_rank_flow(accounts, edges, ranks)
    assert collect_sorted(flows) == [
        (None, "law", 1, 0.0),
        ("art", None, 1, 0.25),
        ("art", "art", 2, 0.5),
    ]
    top_ranked = rank_reports.get_top_ranked_per_topic(accounts, ranks, count=1)
    assert collect_sorted(top_ranked) == [
        ("art", 1, 1, 0.75, 0.75),
        ("law", 1, 4, 0.5, 1.0),
    ]


def test_duplicate_edge_contributes_twice(spark):
    edges = edge_table(spark, [(1, 3), (1, 3), (1, 4), (2, 3)])
    contributors = rank_reports.get_top_rank_contributors(
        edges, rank_table(spark, {1: 0.9, 2: 0.4})
    )
    assert collect_sorted(contributors) == approx_rows(
        [(3, 1, 1, 0.6, 0.6), (3, 2, 2, 0.4, 0.4), (4, 1, 1, 0.3, 1)]
    )


def test_vertex_with_null_neighbors_is_dangling(spark):
    adjacency = adjacency_table(spark, {1: [2], 2: None})
    assert collect_by_id(linkrank.dangling_vertices(adjacency)) == {2: 0.5}
    assert collect_by_id(linkrank.pagerank_adjacency(adjacency, 1)) == pytest.approx(
        {1: 0.2875, 2: 0.7125}
    )


@pytest.mark.parametrize(
    "write", [linkrank.write_adjacency, linkrank.write_rank_tuples]
)
@pytest.mark.parametrize(
    "vertex, rank", [(1, None), (1, "inf"), (1, "nan"), (None, "0.5")]
)
def test_writers_reject_null_and_non_finite_values(
    spark, tmp_path, write, vertex, rank
):
    schema = "id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE"
    with pytest.raises(Exception, match="cannot write id"):
        write(
            table(spark, [(vertex, [], rank and float(rank))], schema),
            str(tmp_path / "out"),
        )


def test_read_written_adjacency_rejects_corrupt_output(spark, tmp_path):
    # The second line is corrupted on purpose.
    output_dir = write_text_files(tmp_path, part=["1:2:0.5", "2::Infinity"])
    with pytest.raises(Exception, match="invalid adjacency line: 2::Infinity"):
        read_written_adjacency(spark, output_dir).select("id").collect()


def test_resumed_pagerank_retains_only_final_iteration_snapshot(spark, tmp_path):
    checkpoint_dir = Path(urlparse(get_shared_dir(spark)).path)
    state_dirs_before = set(checkpoint_dir.glob("ranking-state-*"))
    data_dir = write_tables(tmp_path, adjacency_lines=[("a", "1:2:1"), ("a", "2:1:0")])
    ranks = adjacency_file_pagerank_restart(spark, data_dir)
    assert collect_sorted(ranks)[0] == pytest.approx(
        (1, 0.5 + 0.85**4 / 2, 0.5 + 0.85**10 / 2)
    )
    (state_dir,) = set(checkpoint_dir.glob("ranking-state-*")) - state_dirs_before
    assert [version_dir.name for version_dir in state_dir.glob("ranks/version=*")] == [
        "version=10"
    ]
