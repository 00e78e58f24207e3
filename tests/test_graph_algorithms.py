"""Tests for triangles, components, dangling vertices and similarity on worst-case graphs."""

import itertools
import random

import pytest

import linkrank
from linkrank.operators import cohesion, components, dead_ends, triangles
from linkrank.operators.similarity import find_similar_followee_lists
from linkrank.plans.loop import Loop
from tests import brute_force
from tests.support import collect_by_id, edge_table, collect_sorted, vertex_table


@pytest.fixture
def loop_steps(monkeypatch):
    """Record one entry per `Loop.store` call, across all loops."""
    steps, original_store = [], Loop.store

    def spy_store(loop, slot, state, **metrics):
        steps.append(loop)
        return original_store(loop, slot, state, **metrics)

    monkeypatch.setattr(Loop, "store", spy_store)
    return steps


@pytest.mark.parametrize(
    "count", [linkrank.triangle_count, linkrank.triangle_count_broadcast]
)
def test_both_join_strategies_count_directed_cycles(spark, count):
    bidirectional = list(itertools.permutations([1, 2, 3], 2))
    acyclic = [(4, 5), (5, 6), (4, 6)]
    dirty_edges = [(7, 8), (8, 9), (9, 7), (7, 8), (7, 7), (None, 7)]
    assert collect_sorted(
        count(edge_table(spark, bidirectional + acyclic + dirty_edges))
    ) == [(12, 3)]
    assert collect_sorted(count(edge_table(spark, []))) == [(0, 0)]


def test_triangle_census_classifies_all_27_orientations(spark):
    pairs = []
    for i, directions in enumerate(itertools.product(["up", "down", "both"], repeat=3)):
        for (low, high), direction in zip(
            itertools.combinations(range(3 * i, 3 * i + 3), 2), directions
        ):
            pairs += [(low, high)] * (direction != "down") + [(high, low)] * (
                direction != "up"
            )
    counts = dict(collect_sorted(triangles.triangle_census(edge_table(spark, pairs))))
    assert [counts[triangle_type] for triangle_type in triangles.TRIANGLE_TYPES] == [
        2,
        6,
        3,
        3,
        6,
        6,
        1,
    ]


def test_truss_prunes_triangle_strip_and_keeps_clique(spark):
    clique = list(itertools.combinations(range(4), 2))
    strip = [(vertex - offset, vertex) for vertex in range(4, 10) for offset in (1, 2)]
    truss = cohesion.compute_triangle_truss(edge_table(spark, clique + strip))
    assert collect_sorted(truss) == [(*edge, 2) for edge in clique]


def test_components_of_long_cycle_and_path_converge_in_few_iterations(
    spark, loop_steps
):
    cycle = list(itertools.pairwise([*range(2000), 0]))
    strong_df = components.find_strong_components(edge_table(spark, cycle + [(5, -1)]))
    assert collect_sorted(strong_df) == [(-1, -1, 1)] + [
        (vertex, 0, 2000) for vertex in range(2000)
    ]
    weak_df = components.find_weak_components(
        vertex_table(spark, range(2001)), edge_table(spark, cycle[:-1])
    )
    assert collect_sorted(weak_df) == [(vertex, 0, 2000) for vertex in range(2000)] + [
        (2000, 2000, 1)
    ]
    assert len(loop_steps) < 60


def test_strong_components_match_brute_force_on_sparse_random_graph(spark):
    rng = random.Random(6)
    pairs = [(vertex, vertex + rng.randint(-3, 4)) for vertex in list(range(60)) * 2]
    components_df = components.find_strong_components(edge_table(spark, pairs))
    assert collect_by_id(components_df, "component") == brute_force.strong_components(
        pairs
    )


def test_long_dangling_chains_are_peeled_in_few_iterations(spark, loop_steps):
    pairs = [
        *itertools.pairwise(range(300)),
        (100, 1000),
        (200, 250),
        (-1, -1),
        (-2, -1),
        (-2, 5),
    ]
    peeled_df = dead_ends.dangling_peel(edge_table(spark, pairs))
    assert collect_by_id(peeled_df, "removed_in") == brute_force.peel(pairs)
    assert len(loop_steps) < 20


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(8)
    followees = {
        100 + n: set(rng.sample(range(14), rng.randint(2, 12))) | {-n}
        for n in range(70)
    }
    followees.update({200: set(range(7)), 201: set(range(10))})
    edges = edge_table(
        spark, [(src, dst) for src, targets in followees.items() for dst in targets]
    )
    eligible = [
        (src, targets) for src, targets in followees.items() if len(targets) >= 5
    ]
    pairs = [
        (low, high, len(a & b), len(a & b) / len(a | b))
        for (low, a), (high, b) in itertools.combinations(eligible, 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert threshold in [pair[3] for pair in expected]
    assert (
        collect_sorted(find_similar_followee_lists(edges, threshold, min_followees=5))
        == expected
    )
