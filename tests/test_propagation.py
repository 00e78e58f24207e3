"""Tests for the individual steps of a PageRank iteration and related graph conversions."""

import pytest
from pyspark.sql import functions as F

import linkrank
from tests import brute_force
from tests.support import (
    adjacency_table,
    collect_by_id,
    edge_table,
    random_pairs,
    rank_table,
    collect_sorted,
    table,
    vertex_table,
)


def test_chain_edges_with_and_without_sink(spark):
    chain_pairs = [(1, 2), (2, 3), (4, 5), (5, 6), (7, 8), (8, 9)]
    assert collect_sorted(linkrank.chain_edges(spark, 3)) == chain_pairs
    assert collect_sorted(linkrank.chain_edges(spark, 3, 0)) == sorted(
        chain_pairs + [(3, 0), (6, 0), (9, 0)]
    )


def test_chains_exceeding_int32_range_are_generated_lazily(spark):
    first_row = linkrank.chain_adjacency(spark, 50_000, initial_rank=0.5).first()
    assert tuple(first_row) == (1, [2], 0.5)


@pytest.mark.parametrize("generate", [linkrank.chain_adjacency, linkrank.chain_edges])
def test_chain_generators_reject_zero_length(spark, generate):
    with pytest.raises(ValueError):
        generate(spark, 0)


def test_uniform_ranks_assign_zero_to_sink(spark):
    vertices = vertex_table(spark, [0, 1, 2, 3, 4])
    assert set(collect_by_id(linkrank.uniform_ranks(vertices)).values()) == {0.2}
    assert collect_by_id(linkrank.uniform_ranks(vertices, 0)) == {
        0: 0,
        1: 0.25,
        2: 0.25,
        3: 0.25,
        4: 0.25,
    }


def test_adjacency_to_edges_preserves_neighbor_order(spark):
    edges = linkrank.adjacency_to_edges(adjacency_table(spark, {1: [3, 1, 3], 2: []}))
    assert collect_sorted(edges) == [(1, 1, 3), (1, 2, 1), (1, 3, 3)]


def test_dangling_vertices_and_dangling_mass(spark):
    adjacency = adjacency_table(spark, {1: [2], 2: [1], 3: [], 4: [4]})
    assert collect_sorted(linkrank.dangling_vertices(adjacency)) == [(3, 0.25)]
    assert collect_sorted(linkrank.dangling_mass(adjacency, F.col("id") % 2 == 0)) == [
        (0.5,)
    ]
    assert collect_sorted(linkrank.dangling_mass(adjacency, F.col("id") > 9)) == [
        (0.0,)
    ]


def test_edge_contributions_in_split_and_copy_modes(spark):
    edges = edge_table(spark, [(1, 2), (1, 2), (2, 1), (3, 1), (1, None)])
    ranks = rank_table(spark, {1: 0.5, 2: None})
    assert (
        collect_sorted(linkrank.edge_contributions(edges, ranks))
        == [(1, 2, 0.5, 0.25)] * 2
    )
    assert (
        collect_sorted(linkrank.edge_contributions(edges, ranks, "copy"))
        == [(1, 2, 0.5, 0.5)] * 2
    )


def test_source_vertices_are_restored_with_zero_incoming_rank(spark):
    vertices = vertex_table(spark, range(1, 5))
    edges = linkrank.chain_edges(spark, 2)
    sources = linkrank.source_vertices(vertices, edges)
    contributions = linkrank.edge_contributions(edges, linkrank.uniform_ranks(vertices))
    incoming = linkrank.incoming_rank(contributions)
    expected = [(1, 0.0), (2, 0.25), (3, 0.0), (4, 0.25)]
    assert collect_sorted(sources) == [(1,), (3,)]
    assert collect_sorted(linkrank.restore_sources(incoming, sources)) == expected
    assert collect_sorted(linkrank.attach_incoming(vertices, incoming)) == expected


def test_damped_update_redistributes_dangling_mass_and_resets_sink(spark):
    state = table(spark, [(0, 0.5), (1, 0.0), (2, 0.25)], "id BIGINT, incoming DOUBLE")
    state = linkrank.spread_dangling_mass(
        state, table(spark, [(0.5,)], "dangling_mass DOUBLE"), 4
    )
    ranks = collect_by_id(linkrank.damped_update(state, 4, sink_id=0))
    assert ranks == pytest.approx({0: 0.0, 1: 0.14375, 2: 0.35625})


def test_two_pagerank_steps_match_two_reference_iterations(spark):
    pairs = random_pairs(3, 30, 60)
    edges = edge_table(spark, pairs)
    ranks = linkrank.uniform_ranks(vertex_table(spark, range(28)))
    result = linkrank.pagerank_step(edges, linkrank.pagerank_step(edges, ranks))
    assert collect_by_id(result) == pytest.approx(
        brute_force.pagerank(pairs, range(28), 2)
    )


def test_rank_lookups_and_total_rank(spark):
    ranks = rank_table(spark, {-5: 0.5, 0: None, 100: 0.25, 101: 0.125})
    assert collect_sorted(linkrank.lookup_rank(ranks, [0, 101, 101, 7])) == [
        (0, None),
        (101, 0.125),
    ]
    assert collect_sorted(linkrank.lookup_rank(ranks, [])) == []
    assert sorted(collect_by_id(linkrank.ranks_up_to(ranks))) == [-5, 0, 100]
    assert collect_sorted(linkrank.total_rank(ranks)) == [(0.875,)]
