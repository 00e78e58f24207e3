"""Tests for PageRank against exact reference values and its invariants."""

import logging

import pytest
from pyspark.sql import functions as F

import linkrank
from linkrank.operators import vertex_sets
from linkrank.operators.pagerank import approximate_pagerank, pagerank_fixed_rules
from linkrank.operators.pagerank_variants import personalized_pagerank
from linkrank.operators.surfer import run_power_iteration
from tests import brute_force
from tests.support import (
    adjacency_table,
    collect_by_id,
    edge_table,
    random_pairs,
    collect_sorted,
    table,
    vertex_table,
)

FAN_GRAPH = {1: [2, 3], 2: [3], 3: [1, 4], 4: []}
UNKNOWN_TARGET_GRAPH = {1: [2], 2: [9]}
DUPLICATE_EDGES_GRAPH = {0: [0, 1, 1], 1: [0], 2: [], 3: []}


def approx_strict(expected):
    return pytest.approx(expected, rel=1e-12, abs=0)


@pytest.mark.parametrize(
    "k, alpha, iterations, by_position",
    [
        (1, 0.15, 10, [1]),
        (2, 0.15, 1, [0.14375, 0.35625]),
        (3, 0.15, 2, [0.0570679012345679, 0.0979938271604938, 0.178271604938272]),
        (3, 0.15, 10, [0.0614325667348974, 0.113733063434488, 0.158167703163948]),
        (3, 0.0, 10, [0.0553288135465649, 0.111152507992421, 0.166852011794348]),
    ],
)
def test_chain_ranks_depend_only_on_position(spark, k, alpha, iterations, by_position):
    ranks_df = linkrank.pagerank_adjacency(
        linkrank.chain_adjacency(spark, k), iterations, alpha=alpha
    )
    assert collect_by_id(ranks_df) == approx_strict(dict(enumerate(by_position * k, 1)))


def test_pagerank_on_100_chains_with_sink(spark):
    ranks = collect_by_id(
        linkrank.pagerank(linkrank.chain_edges(spark, 100, sink_id=0), sink_id=0)
    )
    assert len(ranks) == 100 * 100 + 1
    assert [ranks[vertex] for vertex in (0, 1, 202, 9910, 11, 10000)] == approx_strict(
        [0, 1.58881257356108e-05, 2.93912205233444e-05, 8.5013258862623e-05]
        + [1.04700699296695e-04] * 2
    )
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize(
    "lists, contribution, iterations, expected",
    [
        (FAN_GRAPH, "split", 1, [0.196875, 0.196875, 0.409375, 0.196875]),
        (
            FAN_GRAPH,
            "copy",
            10,
            [5.76987288083988, 4.6177494964397, 7.55884323492023, 5.76987288083988],
        ),
        (UNKNOWN_TARGET_GRAPH, "split", 10, [0.075, 0.13875]),
        (
            DUPLICATE_EDGES_GRAPH,
            "split",
            1,
            [0.427083333333333, 0.285416666666667, 0.14375, 0.14375],
        ),
        (DUPLICATE_EDGES_GRAPH, "copy", 1, [0.56875, 0.56875, 0.14375, 0.14375]),
        (DUPLICATE_EDGES_GRAPH, "split", 0, [0.25] * 4),
    ],
)
def test_pagerank_on_general_graphs(spark, lists, contribution, iterations, expected):
    adjacency = adjacency_table(spark, lists)
    ranks_df = linkrank.pagerank_adjacency(
        adjacency, iterations, contribution=contribution
    )
    assert collect_by_id(ranks_df) == approx_strict(dict(zip(lists, expected)))
    assert collect_by_id(ranks_df, "neighbors") == lists


def test_trace_and_log_report_dangling_mass_per_iteration(spark, caplog):
    with caplog.at_level(logging.INFO, "linkrank"):
        trace = collect_sorted(
            linkrank.dangling_mass_trace(linkrank.chain_edges(spark, 3), iterations=4)
        )
    expected_masses = [0.333333333333, 0.427777777778, 0.534814814815, 0.451415123457]
    assert [row[0] for row in trace] == [1, 2, 3, 4]
    assert [row[1] for row in trace] == pytest.approx(expected_masses, abs=1e-11)
    assert [row[2] for row in trace] == pytest.approx([1] * 4)
    assert "iteration 3: dangling mass 0.5348148" in caplog.text


def test_pagerank_resumes_from_previous_output(spark):
    intermediate_df = linkrank.pagerank_adjacency(adjacency_table(spark, FAN_GRAPH), 4)
    expected = [
        0.234005874741486,
        0.186550284404539,
        0.345437966112489,
        0.234005874741486,
    ]
    assert collect_by_id(
        linkrank.pagerank_adjacency(intermediate_df, 6)
    ) == approx_strict(dict(zip(FAN_GRAPH, expected)))


def test_edge_to_sink_is_equivalent_to_edges_to_all_vertices(spark):
    pairs = [(1, 2), (1, -1), (2, 3), (3, 1)]
    expanded_pairs = [(1, 2)] * 3 + [(1, 1), (1, 2), (1, 3), (2, 3), (3, 1)]
    ranks = linkrank.pagerank(
        edge_table(spark, pairs + [(-1, 2)]), iterations=3, sink_id=-1
    )
    assert collect_by_id(ranks) == approx_strict(
        {-1: 0, **brute_force.pagerank(expanded_pairs, [1, 2, 3], 3)}
    )


def test_fixed_rules_match_explicit_overrides(spark, caplog):
    adjacency = adjacency_table(spark, FAN_GRAPH)
    overridden_df = linkrank.pagerank_adjacency(
        adjacency, 2, F.col("id") % 3 == 0, contribution="copy", num_vertices=9
    )
    step1_ranks = {
        v: 0.15 / 9 + 0.85 * (in_degree * 0.25 + 0.25 / 9)
        for v, in_degree in zip(FAN_GRAPH, (1, 1, 2, 1))
    }
    assert collect_by_id(overridden_df)[2] == approx_strict(
        0.15 / 9 + 0.85 * (step1_ranks[1] + step1_ranks[3] / 9)
    )
    with caplog.at_level(logging.INFO, "linkrank"):
        caplog.clear()
        fixed_rules_df = pagerank_fixed_rules(adjacency, adjacency, 2, k=3)
    assert collect_by_id(fixed_rules_df) == approx_strict(collect_by_id(overridden_df))
    assert (
        len(caplog.messages) == 2
        and caplog.messages[0] == "iteration 1: dangling mass 0.25"
    )


def test_power_iteration_recovers_from_executor_data_loss(spark):
    def drop_cached_blocks_and_shuffle_outputs(iteration, ranks):
        spark_env = spark.sparkContext._jsc.sc().env()
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    pairs = random_pairs(2, 40, 120)
    edges = edge_table(spark, pairs)
    vertices = vertex_table(spark, range(40))
    result = run_power_iteration(
        edges,
        vertices,
        iterations=4,
        after_iteration=drop_cached_blocks_and_shuffle_outputs,
    )
    assert collect_by_id(result.ranks) == approx_strict(
        brute_force.pagerank(pairs, range(40), 4)
    )


def test_empty_graph_returns_no_ranks(spark):
    assert linkrank.pagerank(edge_table(spark, []), iterations=2).collect() == []


@pytest.mark.parametrize(
    "options",
    [
        {"alpha": -0.1},
        {"alpha": 1.1},
        {"alpha": float("nan")},
        {"iterations": -1},
        {"contribution": "share"},
        {"num_vertices": 0},
    ],
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        linkrank.pagerank(edge_table(spark, [(1, 2)]), **options)


def test_rejects_duplicate_vertices(spark):
    with pytest.raises(ValueError, match="2 is repeated"):
        linkrank.pagerank(edge_table(spark, [(1, 2)]), vertex_table(spark, [1, 2, 2]))


def test_pagerank_converged_rejects_zero_teleport_probability(spark):
    with pytest.raises(ValueError):
        linkrank.pagerank_converged(
            edge_table(spark, [(1, 2)]), vertex_table(spark, [1, 2]), alpha=0
        )


def test_approximate_pagerank_meets_error_bound_on_slowly_converging_graph(spark):
    pairs = [(vertex, (vertex + 1) % 20) for vertex in range(20)] + [
        (0, 20),
        (20, 21),
        (21, 20),
    ]
    estimate = approximate_pagerank(
        edge_table(spark, pairs), vertex_table(spark, range(22)), 0.05
    )
    converged_ranks = brute_force.pagerank(pairs, range(22), 200)
    assert (
        sum(
            abs(rank - converged_ranks[vertex])
            for vertex, rank in collect_by_id(estimate).items()
        )
        <= 0.05
    )


def test_approximate_pagerank_is_accurate_for_small_high_rank_trap(spark):
    pairs = [(vertex, (vertex + 1) % 3000) for vertex in range(3000)]
    pairs += [(vertex, 3000) for vertex in range(0, 3001, 300)]
    estimate = approximate_pagerank(
        edge_table(spark, pairs), vertex_table(spark, range(3001))
    )
    converged_ranks = brute_force.pagerank(pairs, range(3001), 100)
    assert converged_ranks[3000] >= 20 / 3001
    assert collect_by_id(estimate)[3000] == pytest.approx(
        converged_ranks[3000], rel=0.15
    )


def test_personalized_pagerank_ranks_seed_sets_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(vertex_sets, "COLUMNS_PER_PASS", 2)
    cycle_edges = edge_table(spark, [(vertex, (vertex + 1) % 4) for vertex in range(4)])
    seed_sets = table(
        spark,
        [(f"s{vertex}", vertex) for vertex in range(4)],
        "set_name STRING, id BIGINT",
    )
    ranks = personalized_pagerank(
        cycle_edges, vertex_table(spark, range(4)), seed_sets, iterations=1
    )
    expected = [
        (f"s{v}", (v + step) % 4, rank)
        for v in range(4)
        for step, rank in enumerate((0.15, 0.85))
    ]
    assert collect_sorted(ranks) == sorted(expected)
