"""Tests that compare the approximate analyses with exact brute-force results."""

import bisect
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from linkrank.operators.rank_reports import compute_rank_quantiles
from linkrank.operators.triangle_estimate import approximate_triangle_count
from linkrank.queries import catalog
from tests import brute_force
from tests.support import (
    collect_by_id,
    connect_database,
    edge_table,
    collect_sorted,
    read_distinct_edges,
)

EDGE_CASE_ROWS = [(None, 1), (1, None), (2, 2), (777, 777)]


def test_approx_pagerank_is_close_to_converged_ranks(spark, small_data):
    connection = connect_database(small_data)
    accounts = [row[0] for row in connection.sql("SELECT id FROM accounts").fetchall()]
    edges = connection.sql(
        "SELECT src, dst FROM follows WHERE dst IS NOT NULL"
    ).fetchall()
    converged = brute_force.pagerank(edges, accounts, 150)
    estimate = collect_by_id(catalog.ANALYSES["approx_pagerank"](spark, small_data))
    assert (
        sum(abs(estimate[account] - converged[account]) for account in accounts)
        <= 0.025
    )
    top_ranks = {
        account: rank
        for account, rank in converged.items()
        if rank >= 20 / len(accounts)
    }
    assert top_ranks and {
        account: estimate[account] for account in top_ranks
    } == pytest.approx(top_ranks, 0.2)


def test_approx_triangle_count_is_close_to_exact_count(spark, medium_data):
    pairs = read_distinct_edges(medium_data)
    estimate = catalog.ANALYSES["approx_triangle_count"](spark, medium_data).first()
    assert estimate.edges == len(pairs)
    assert estimate.triangles == pytest.approx(
        len(brute_force.triangles(pairs)), rel=0.05
    )


def test_approx_triangle_count_when_all_triangles_share_one_edge(spark):
    book_graph = [(0, 1)] + [
        pair for vertex in range(2, 5002) for pair in ((1, vertex), (vertex, 0))
    ]
    estimate = approximate_triangle_count(
        edge_table(spark, book_graph + EDGE_CASE_ROWS)
    ).first()
    assert abs(estimate.triangles - 5000) <= 10 * 5000**0.5
    assert collect_sorted(
        approximate_triangle_count(edge_table(spark, book_graph[1:]))
    ) == [(10000, 0.0)]


def test_quantiles_are_within_error_bound_for_large_topic(spark):
    size = 50_000
    accounts = spark.range(size + 3).withColumn(
        "topic", F.when(F.col("id") != size, "")
    )
    ranks = spark.range(size + 2).withColumn(
        "rank", F.when(F.col("id") <= size, F.col("id") + 1.0)
    )
    quantiles = collect_sorted(compute_rank_quantiles(accounts, ranks))
    assert [row[:3] for row in quantiles] == [
        ("", permille, size) for permille in (500, 900, 990, 999)
    ]
    assert all(
        abs(rank - permille * size / 1000) <= size / 10_000 + 1
        for _, permille, _, rank in quantiles
    )


def test_approx_quantiles_of_stored_ranks_match_exact_positions(spark, medium_data):
    from_clause = """accounts JOIN stored_ranks USING (id)
              WHERE topic IS NOT NULL AND rank_value IS NOT NULL"""
    query = f"SELECT topic, list(rank_value ORDER BY rank_value) FROM {from_clause} GROUP BY topic"
    ranks_by_topic = dict(connect_database(medium_data).sql(query).fetchall())
    rows = catalog.ANALYSES["approx_rank_quantiles"](spark, medium_data).collect()
    assert len(rows) == 4 * len(ranks_by_topic)
    for topic, permille, num_vertices, rank in rows:
        values = ranks_by_topic[topic]
        assert num_vertices == len(values) and rank in values
        first = bisect.bisect_left(values, rank) + 1
        last = bisect.bisect_right(values, rank)
        assert first - 1 <= permille * num_vertices / 1000 <= last + 1


def build_absorbing_cycles_graph():
    """Build sources whose random walks end in one of two cycles, plus a path into a third cycle."""
    rng = random.Random(0)
    pairs = [
        (src, dst) for src in range(200) for dst in rng.sample(range(1000, 1600), 300)
    ]
    pairs += [
        (intermediate, 2000 + 2 * (intermediate % 2))
        for intermediate in range(1000, 1600)
    ]
    pairs += [(vertex, vertex ^ 1) for vertex in range(2000, 2004)]
    return pairs + [*itertools.pairwise(range(3000, 3020)), (3019, 3018)]
