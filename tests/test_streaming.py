"""Tests that streaming results are unaffected by out-of-order events and crash recovery."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkrank.queries.catalog import SPECIFICATIONS
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.sources.text import read_lines_stream
from linkrank.streaming.adjacency_load import AdjacencyLoad
from linkrank.streaming.events import read_events_stream
from linkrank.streaming.follow_activity import (
    DailyFollowerChange,
    FollowBacks,
    FollowBursts,
)
from linkrank.streaming.follow_state import FollowState, TrendingRanks
from linkrank.streaming.new_triangles import NewTriangles
from tests.made_up_tables import BASE_TIME, write_edge_case_tables
from tests.support import (
    assert_same_table,
    connect_database,
    collect_sorted,
    table,
    write_text_files,
)

EVENT_JOBS = {
    "stream_follow_state": FollowState,
    "stream_daily_follower_change": DailyFollowerChange,
    "stream_follow_backs": FollowBacks,
    "stream_follow_bursts": FollowBursts,
    "stream_new_triangles": NewTriangles,
    "stream_pagerank_refresh": TrendingRanks,
}


def run_with_crash_and_restart(create_job, stream):
    """Crash after writing the second micro-batch but before its offsets commit, then restart."""
    job = create_job()
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain(stream)
    restarted_job = create_job()
    restarted_job.drain(stream)
    return restarted_job


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module")
def finished_jobs(spark, data_dir, tmp_path_factory):
    """Run every job on three micro-batches of out-of-order events, with cross-batch duplicates."""
    input_dir = tmp_path_factory.mktemp("inbox")
    jobs_dir = tmp_path_factory.mktemp("jobs")
    events = pq.read_table(f"{data_dir}/follow_events.parquet")
    shuffled_indices = random.Random(0).sample(range(events.num_rows), events.num_rows)
    for part in range(3):
        pq.write_table(
            events.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )

    def run_job(name, job_cls):
        extra_args = (
            [read_table(spark, data_dir, "follows")] if job_cls is NewTriangles else []
        )
        stream = read_events_stream(spark, str(input_dir), files_per_batch=1)
        return run_with_crash_and_restart(
            lambda: job_cls(spark, str(jobs_dir / name), *extra_args), stream
        )

    with ThreadPoolExecutor(len(EVENT_JOBS)) as pool:
        return {
            name: pool.submit(run_job, name, job_cls)
            for name, job_cls in EVENT_JOBS.items()
        }


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_matches_specification_after_out_of_order_events_and_crash(
    finished_jobs, data_dir, name
):
    expected = connect_database(data_dir).sql(SPECIFICATIONS[name]).to_arrow_table()
    assert_same_table(finished_jobs[name].result().result().toArrow(), expected)


def test_invalid_and_late_events_are_routed_to_separate_tables(finished_jobs, data_dir):
    valid_predicate = """kind IN ('follow', 'unfollow')
                AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL"""
    conn = connect_database(data_dir)
    expected_invalid = conn.sql(
        f"SELECT event_id FROM follow_events WHERE ({valid_predicate}) IS NOT TRUE"
    )
    expected_late = conn.sql(f"""SELECT DISTINCT event_id FROM follow_events
            WHERE {valid_predicate} AND received_at > event_time + INTERVAL 24 HOUR""")
    quarantine = finished_jobs["stream_follow_state"].result().quarantine
    late_events = finished_jobs["stream_daily_follower_change"].result().late_events
    assert collect_sorted(quarantine.read().select("event_id")) == sorted(
        expected_invalid.fetchall()
    )
    assert collect_sorted(late_events.read().select("event_id")) == sorted(
        expected_late.fetchall()
    )


def test_late_event_merges_two_bursts(spark, tmp_path):
    def make_follow_events(minute_offsets):
        rows = [
            (m, 1, 100 + m, "follow", BASE_TIME + timedelta(minutes=m), BASE_TIME)
            for m in minute_offsets
        ]
        return table(spark, rows, SCHEMAS["follow_events"])

    job = FollowBursts(spark, str(tmp_path))
    job.process(make_follow_events([*range(-100, 0, 5), *range(5, 55, 5)]), 0)
    assert collect_sorted(job.result().select("follow_count")) == [(10,), (20,)]
    job.process(make_follow_events([0]), 1)
    assert collect_sorted(job.result().select("follow_count", "targets")) == [(31, 31)]


def test_landing_files_are_loaded_exactly_once(spark, tmp_path):
    # The lines are synthetic, and two of them are intentionally malformed.
    input_dir = write_text_files(
        tmp_path / "inbox", a=["1:2,3:0.5", "2::0.25", "oops"], b=["1:2,3:0.5"], c=[""]
    )
    stream = read_lines_stream(spark, input_dir, files_per_batch=1)
    job = run_with_crash_and_restart(
        lambda: AdjacencyLoad(spark, str(tmp_path / "job")), stream
    )
    write_text_files(tmp_path / "inbox", d=["4::1"])
    job.drain(stream)
    assert collect_sorted(job.result()) == [
        ("a", 2, 1, 2, 1, 0.75),
        ("b", 1, 0, 2, 0, 0.5),
        ("c", 0, 1, 0, 0, 0.0),
        ("d", 1, 0, 0, 1, 1.0),
    ]
    assert collect_sorted(job.records.read().select("file_name", "id")) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("d", 4),
    ]
    assert collect_sorted(job.quarantine.read()) == [
        ("a", "oops", "fields"),
        ("c", "", "fields"),
    ]
