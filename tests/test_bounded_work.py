"""Tests that work stays proportional to input and output size on worst-case graphs."""

import itertools
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from linkrank.operators import (
    cohesion,
    components,
    dead_ends,
    distances,
    similarity,
    triangles,
)
from linkrank.plans import checkpoints, skew
from linkrank.plans.loop import Loop
from linkrank.sources import bucketed
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming import new_triangles
from linkrank.streaming.events import read_events_stream
from linkrank.streaming.follow_activity import FollowBursts
from linkrank.streaming.job import StreamJob
from tests import brute_force
from tests.made_up_tables import BASE_TIME
from tests.support import collect_by_id, edge_table, collect_sorted, table


@pytest.fixture
def rows_made(monkeypatch):
    """Spy on a function that returns a DataFrame or (DataFrame, metrics) and record row counts."""

    def spy_on(target, name):
        counts, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            counts.append((result[0] if isinstance(result, tuple) else result).count())
            return result

        monkeypatch.setattr(target, name, wrapper)
        return counts

    return spy_on


@pytest.fixture
def rows_joined(monkeypatch):
    """Spy on a module's lookup joins and record the input row count of each call."""

    def spy_on(module):
        counts = []

        def wrapper(df, *args, **kwargs):
            counts.append(df.count())
            return skew.lookup(df, *args, **kwargs)

        monkeypatch.setattr(f"{module}.lookup", wrapper)
        return counts

    return spy_on


def follow_events(spark, first_id, follows):
    rows = [
        (n, *pair, "follow", time, time)
        for n, (*pair, time) in enumerate(follows, first_id)
    ]
    return table(spark, rows, SCHEMAS["follow_events"])


def test_similarity_deduplicates_identical_followee_lists(spark, rows_made):
    join_counts = rows_made(similarity, "balanced_join")
    lookup_counts = rows_made(similarity, "lookup")
    pairs = list(itertools.product(range(500), range(1000, 1050)))
    actual = collect_sorted(
        similarity.find_similar_followee_lists(edge_table(spark, pairs))
    )
    assert actual == [
        (*pair, 50, 1.0) for pair in itertools.combinations(range(500), 2)
    ]
    assert sum(join_counts + lookup_counts) <= 2 * (len(pairs) + len(actual))


def test_similarity_compares_long_lists_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_PIECE_SIZE", 4)
    pairs = [
        (src, dst)
        for src, size in ((-1, 30), (-2, 40), (-3, 70))
        for dst in range(size)
    ]
    similar_df = similarity.find_similar_followee_lists(edge_table(spark, pairs))
    assert collect_sorted(similar_df) == [(-2, -1, 30, 0.75)]


def test_long_path_does_not_rewrite_all_distances(spark, rows_made):
    write_counts = rows_made(Loop, "store")
    pairs = [(0, -n) for n in range(1, 20_000)] + [*itertools.pairwise(range(101))]
    seed_sets = table(spark, [("start", 0)], SCHEMAS["teleport_sets"])
    hops = collect_by_id(
        distances.compute_hops_from_sets(edge_table(spark, pairs), seed_sets), "hops"
    )
    assert hops == {
        vertex: vertex if vertex >= 0 else 1 for vertex in range(-19_999, 101)
    }
    assert len(write_counts) > 100 and sum(write_counts) < 5 * len(hops)


def test_peeling_does_not_rewrite_all_vertices_each_iteration(spark, rows_made):
    write_counts = rows_made(Loop, "store")
    pairs = [(-1, -n) for n in range(1, 5000)] + [
        (n, n + k) for n in range(20) for k in (1, 2)
    ]
    peeled = collect_by_id(
        dead_ends.dangling_peel(edge_table(spark, pairs)), "removed_in"
    )
    assert peeled == brute_force.peel(pairs)
    assert len(write_counts) > 20 and sum(write_counts) < 6 * len(peeled)


def test_truss_pruning_does_not_rewrite_all_edges_each_iteration(spark, rows_made):
    write_counts = rows_made(Loop, "store")
    clique = list(itertools.combinations(range(1000, 1060), 2))
    strip = [*itertools.pairwise(range(40)), *itertools.product((-1, -2), range(40))]
    truss = collect_sorted(
        cohesion.compute_triangle_truss(edge_table(spark, clique + strip[1:-1]))
    )
    assert [row[:2] for row in truss] == clique
    assert len(write_counts) > 20 and sum(write_counts) < 6 * len(clique)


def test_new_edge_to_hub_does_not_look_up_its_other_followers(
    spark, rows_made, tmp_path
):
    stored_edges = [(n, 0) for n in range(10, 5000)] + [(0, 2), (2, 1), (3, 1)]
    job = new_triangles.NewTriangles(
        spark, str(tmp_path), edge_table(spark, stored_edges)
    )
    lookup_counts = rows_made(bucketed, "lookup")
    job.process(follow_events(spark, 0, [(1, 0, BASE_TIME)]), 0)
    assert collect_sorted(job.result().drop("closed_at")) == [(0, 2, 1)]
    assert sum(lookup_counts) < 10


def test_resumed_triangle_stream_reads_only_required_buckets(spark, tmp_path):
    stored_edges = edge_table(
        spark, [(n, 0) for n in range(10, 5000)] + [(0, 2), (2, 1)]
    )
    new_triangles.NewTriangles(spark, str(tmp_path), stored_edges, buckets=32)
    hub_bucket_file = max(
        tmp_path.glob("graph/*/*/*/*.parquet"), key=lambda f: f.stat().st_size
    )
    assert pq.read_metadata(hub_bucket_file).num_rows >= 4990
    hub_bucket_file.write_text(
        "corrupted on purpose, so that reading this bucket fails"
    )
    job = new_triangles.NewTriangles(spark, str(tmp_path), stored_edges, buckets=5)
    job.process(follow_events(spark, 0, []), 0)
    job.process(follow_events(spark, 0, [(1, 0, BASE_TIME)]), 1)
    assert collect_sorted(job.result().drop("closed_at")) == [(0, 2, 1)]


def test_late_event_merges_bursts_without_reading_unrelated_partitions(spark, tmp_path):
    def make_follows(day, minutes):
        return [
            (1, 100 + n, BASE_TIME + timedelta(days=day, minutes=n)) for n in minutes
        ]

    job = FollowBursts(spark, str(tmp_path))
    history = (
        make_follows(1, range(-14, -4))
        + make_follows(1, range(5, 9))
        + make_follows(5, range(60, 70))
    )
    job.process(follow_events(spark, 0, history), 0)
    unrelated_partition = f"event_date={(BASE_TIME + timedelta(days=5)).date()}"
    (partition_dir,) = tmp_path.glob(f"events/*/*/{unrelated_partition}")
    for file in partition_dir.glob("*.parquet"):
        file.write_text("corrupted on purpose, so that reading this day fails")
    job.process(
        follow_events(spark, 100, make_follows(1, [0]) + make_follows(9, [0])), 1
    )
    assert collect_sorted(job.result().select("follow_count")) == [(10,), (15,)]


def test_checkpoints_are_cleaned_up_after_each_batch(spark, tmp_path):
    checkpoint_dir = Path(urlparse(checkpoints.get_shared_dir(spark)).path)
    observations = []
    initial_paths = set(checkpoint_dir.iterdir())

    class CheckpointCountingJob(StreamJob):
        def process(self, batch, batch_id):
            observations.append(
                (
                    checkpoints.checkpoint(batch),
                    len(set(checkpoint_dir.iterdir()) - initial_paths),
                )
            )

        def result(self):
            return [count for _, count in observations]

    (tmp_path / "inbox").mkdir()
    event = follow_events(spark, 0, [(1, 2, BASE_TIME)]).toArrow()
    for i in range(20):
        pq.write_table(event, tmp_path / "inbox" / f"{i}.parquet")
    job = CheckpointCountingJob(spark, str(tmp_path / "job"))
    job.drain(read_events_stream(spark, str(tmp_path / "inbox"), files_per_batch=1))
    assert job.result() == [1] * 20
    assert set(checkpoint_dir.iterdir()) <= initial_paths


def test_large_batch_does_not_shuffle_stored_graph(
    spark, monkeypatch, rows_joined, tmp_path
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 90)
    stored_edges = [*itertools.pairwise(range(5001))]
    start_ids = range(0, 5000, 50)
    job = new_triangles.NewTriangles(
        spark, str(tmp_path), edge_table(spark, stored_edges)
    )
    join_counts = rows_joined("linkrank.sources.bucketed")
    job.process(follow_events(spark, 0, [(n + 2, n, BASE_TIME) for n in start_ids]), 0)
    assert collect_sorted(job.result().drop("closed_at")) == [
        (n, n + 1, n + 2) for n in start_ids
    ]
    assert sum(join_counts) < len(stored_edges) / 3


def test_giant_component_is_traversed_once_per_direction(
    spark, monkeypatch, rows_made, rows_joined
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    giant_component = [(n, (6 * n + k) % 216) for n in range(216) for k in range(6)]
    pairs = giant_component + [
        (5, -1),
        (6, -1),
        (-1, -2),
        (-2, -1),
        (-3, -4),
        (-4, -3),
        (-4, 7),
    ]
    message_counts = rows_made(components, "_neighbor_offers")
    join_counts = rows_joined("linkrank.operators.graph")
    ranks = table(spark, [(-1, 0.25)], "id BIGINT, rank DOUBLE")
    assert collect_sorted(
        components.find_rank_traps(edge_table(spark, pairs), ranks)
    ) == [(-2, 2, 2, 0.25)]
    assert sum(message_counts) < 2.1 * len(pairs)
    assert sum(join_counts) < len(pairs) / 4


def test_triangles_by_month_encodes_edge_label_as_single_bigint(spark, monkeypatch):
    label_types = []
    original_search = triangles.TrioSearch

    def spy_search(labeled_edges):
        label_types.append(dict(labeled_edges.dtypes)["tie"])
        return original_search(labeled_edges)

    monkeypatch.setattr(triangles, "TrioSearch", spy_search)
    epoch, far_future = (
        datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1970, 9999)
    )
    pre_epoch = epoch - timedelta(microseconds=1)
    rows = [(1, 2, pre_epoch), (2, 3, pre_epoch), (3, 1, pre_epoch), (3, 1, far_future)]
    rows += [
        (2, 1, epoch),
        (3, 2, far_future),
        (1, 3, pre_epoch),
        (2, 4, epoch),
        (4, 1, epoch),
        (1, 4, None),
    ]
    monthly_counts = collect_sorted(
        triangles.triangles_by_month(table(spark, rows, SCHEMAS["follows"]))
    )
    assert monthly_counts == [
        (date(1969, 12, 1), 1, 1),
        (epoch.date(), 1, 2),
        (far_future.date(), 1, 3),
    ]
    assert label_types == ["bigint"]


def test_peeling_joins_edges_of_branching_vertices_once(
    spark, monkeypatch, rows_joined
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 20)
    pairs = [
        *itertools.permutations(range(30), 2),
        (0, -1),
        (-1, -2),
        (-2, -3),
        (-4, -1),
        (-4, -3),
    ]
    join_counts = rows_joined("linkrank.operators.graph")
    peeled = collect_by_id(
        dead_ends.dangling_peel(edge_table(spark, pairs)), "removed_in"
    )
    assert peeled == brute_force.peel(pairs)
    assert sum(join_counts) < 1.2 * len(pairs)
