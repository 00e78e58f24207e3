import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from linkrank.llm import queries
from linkrank.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    normalize_vectors,
    find_similar_node_pairs,
)
from linkrank.llm.embedding_duplicates import mark_embedding_duplicates
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted, table

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def generate_clustered_points(seed, count, dimension):
    """Generate points with a third in one tight cluster and the rest in looser clusters."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(1, 12, count) * (np.arange(count) % 3 > 0)
    noise = rng.normal(size=(count, dimension)) * (0.01 + 0.03 * cluster_ids[:, None])
    return np.random.default_rng(0).normal(size=(12, dimension))[cluster_ids] + noise


def get_node_points(tree, node):
    return tree.order[tree.starts[node] : tree.starts[node] + tree.sizes[node]]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = generate_clustered_points(1, 600, 3)
    tree = CoverTree(vectors)
    points = normalize_vectors(vectors)
    for node in np.flatnonzero(tree.sizes > 16):
        children, members = tree.children(np.array([node])), get_node_points(tree, node)
        assert cosine_to_distance(
            points[members] @ points[members[0]]
        ).max() == pytest.approx(tree.radii[node])
        assert (
            np.concatenate([get_node_points(tree, c) for c in children]).tolist()
            == members.tolist()
        )
        cover_radius = 2 ** np.floor(np.log2(0.99 * tree.radii[node]))
        distances = cosine_to_distance(
            tree.centres(children) @ tree.centres(children).T
        )
        assert (
            tree.radii[children].max()
            <= cover_radius
            < distances[np.triu_indices(len(children), 1)].min()
        )


@pytest.mark.parametrize(
    "dimension, threshold", [(2, 0.999), (3, 0.98), (64, 0.98), (8, -0.2)]
)
def test_dual_tree_traversal_finds_each_pair_once(dimension, threshold):
    x = generate_clustered_points(1, 300, dimension)
    y = generate_clustered_points(2, 200, dimension)
    left = CoverTree(x)
    right = CoverTree(y)
    match_counts = np.zeros((300, 200), int)
    n_node_pairs = 0
    for batch in find_similar_node_pairs(left, right, threshold):
        for a, b in zip(*batch):
            match_counts[
                np.ix_(get_node_points(left, a), get_node_points(right, b))
            ] += 1
            n_node_pairs += 1
    assert (
        match_counts == (normalize_vectors(x) @ normalize_vectors(y).T >= threshold)
    ).all()
    assert n_node_pairs < match_counts.sum(), "close balls must be reported whole"


def test_invalid_vectors_are_not_marked_as_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
    ]
    unmatched_rows += [(23, [1.0, 0.0, 0.0], 1)]
    duplicate_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 0.0], 1),
        (None, [1e-40, 0], 1),
    ]
    df = with_conflicting_columns(
        table(spark, unmatched_rows + duplicate_rows, SCHEMA),
        "id",
        "vector",
        "kept",
        "n_links",
    )
    assert collect_sorted(mark_embedding_duplicates(df, group_column="label")) == [
        (None, 3, 30, False),
        *((row[0], 0, row[0], True) for row in unmatched_rows),
        *((vec_id, 3, 30, vec_id == 30) for vec_id in (30, 30, 31)),
    ]


def test_empty_input_returns_empty_result(spark):
    assert mark_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []
