"""Tests for approximate triangle counting, with an error tolerance loose enough to sample small graphs."""

import itertools
import math

import pytest

from linkrank.operators import triangle_estimate
from tests.support import edge_table

ERROR = 0.3
TRIANGLE_EDGES = [
    (-3 * n - k, -3 * n - (k + 1) % 3) for n in range(1, 30_001) for k in range(3)
]
EDGE_CASE_ROWS = [(None, 1), (1, None), (2, 2), *TRIANGLE_EDGES[:50]]


@pytest.fixture
def samples(monkeypatch):
    """Record the number of undirected edges in each sample."""
    sample_sizes = []
    original_search_cls = triangle_estimate.TrioSearch

    def search_spy(undirected_edges):
        search = original_search_cls(undirected_edges)
        sample_sizes.append(search.graph.edge_count)
        return search

    monkeypatch.setattr(triangle_estimate, "TrioSearch", search_spy)
    return sample_sizes


def run_estimate(spark, pairs):
    return triangle_estimate.approximate_triangle_count(
        edge_table(spark, pairs), ERROR
    ).first()


def test_one_third_sample_is_accurate_when_one_edge_is_in_half_of_triangles(
    spark, samples
):
    book_graph = [(0, 1)] + [
        pair for vertex in range(2, 30_002) for pair in ((1, vertex), (vertex, 0))
    ]
    edge_count, triangle_count = run_estimate(
        spark, TRIANGLE_EDGES + book_graph + EDGE_CASE_ROWS
    )
    assert (edge_count, triangle_count) == (
        len(TRIANGLE_EDGES + book_graph),
        pytest.approx(60_000, rel=0.1),
    )
    assert samples == [pytest.approx(edge_count / 3, rel=0.05)]


def test_falls_back_to_exact_count_when_sample_has_too_few_triangles(spark, samples):
    path_graph = list(itertools.pairwise(range(60_000)))
    assert run_estimate(spark, path_graph + TRIANGLE_EDGES[:30]) == (
        len(path_graph) + 30,
        10.0,
    )
    assert len(samples) == 1
