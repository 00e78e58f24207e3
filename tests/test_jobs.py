"""Tests for batch job output, input validation and recovery, partly run through the CLI."""

import logging
from datetime import date, datetime, timezone
from unittest.mock import Mock

import pytest

from linkrank import cli, read_adjacency, read_rank_tuples
from linkrank.jobs import edge_tables, file_ranking, loading, table_ranking
from linkrank.queries import chains
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versioned import SnapshotTable
from tests import brute_force
from tests.made_up_tables import BASE_TIME, write_edge_case_tables
from tests.support import (
    collect_by_id,
    edge_table,
    rank_table,
    collect_sorted,
    table,
    write_text_files,
    vertex_table,
    read_output_lines,
)

FAN_LINES = ["1:2,3:0.25", "2:3:0.25", "3:1,4:0.25", "4::0.25"]
FAN_PAIRS = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4)]
FAN_IDS = [1, 2, 3, 4]


@pytest.fixture
def run(spark, caplog):
    """Run a CLI command in the test Spark session and return its exit code."""
    caplog.set_level(logging.INFO, "linkrank")
    return lambda *args: cli.main([str(arg) for arg in args])


def test_rank_files_accepts_generated_chains_and_its_own_output(run, spark, tmp_path):
    assert run("generate-chains", 2, tmp_path / "0") == 0
    assert run("rank-files", tmp_path / "0", tmp_path / "1", "--iterations", 1) == 0
    assert run("rank-files", tmp_path / "1", tmp_path / "2", "--iterations", 1) == 0
    expected = brute_force.pagerank([(1, 2), (3, 4)], FAN_IDS, 2)
    assert collect_by_id(read_adjacency(spark, str(tmp_path / "2"))) == pytest.approx(
        expected
    )


def test_rank_chains_command_writes_single_file_and_logs_rank_sum(
    run, tmp_path, caplog
):
    assert (
        run("rank-chains", 2, tmp_path / "out", "--iterations", 1, "--alpha", 0.5) == 0
    )
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    expected_lines = ["(0,0.0)", "(1,0.1875)", "(2,0.3125)", "(3,0.1875)", "(4,0.3125)"]
    assert read_output_lines(tmp_path / "out") == expected_lines
    assert "sum of the ranks: 1.0" in caplog.text


def test_rank_chains_writes_one_file_per_partition_by_default(
    spark, tmp_path, monkeypatch
):
    ranks = spark.range(0, 8, 1, 4).selectExpr("id", "0.125D AS rank")
    monkeypatch.setattr(table_ranking, "pagerank", Mock(return_value=ranks))
    assert table_ranking.rank_chains(spark, 2, str(tmp_path / "out")) == 1
    assert len(list((tmp_path / "out").glob("part-*"))) == 4


def test_chain_sink_pagerank_writes_single_file(spark, small_data, monkeypatch):
    ranks = spark.range(0, 8, 1, 4).selectExpr("id", "0.125D AS rank")
    monkeypatch.setattr(table_ranking, "pagerank", Mock(return_value=ranks))
    assert len(chains.chain_sink_pagerank(spark, small_data).inputFiles()) == 1


def test_rank_network_writes_parquet_table_and_text_tuples(run, spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("vertices", "edges", "out")]
    vertex_table(spark, FAN_IDS).write.parquet(paths[0])
    edge_table(spark, FAN_PAIRS).write.parquet(paths[1])
    assert run("rank-network", *paths, "--alpha", 1.5) == 1
    assert run("rank-network", *paths, "--iterations", -1) == 1
    assert run("rank-network", *paths, "--alpha", 0.3, "--iterations", 2) == 0
    expected = pytest.approx(brute_force.pagerank(FAN_PAIRS, FAN_IDS, 2, 0.3))
    assert collect_by_id(spark.read.parquet(f"{paths[2]}/table")) == expected
    assert collect_by_id(read_rank_tuples(spark, f"{paths[2]}/tuples")) == expected


def test_failed_commands_exit_nonzero_and_write_nothing(run, tmp_path):
    # The last line is intentionally malformed.
    input_dir = write_text_files(tmp_path / "in", a=[*FAN_LINES, "5:x:1"])
    existing_dir = write_text_files(tmp_path / "taken", keep=["precious"])
    assert run("rank-files", input_dir, tmp_path / "out") == 1
    assert run("rank-files", input_dir, tmp_path / "out", "--fixed-rules") == 1
    assert run("rank-files", tmp_path / "missing", tmp_path / "out") == 1
    assert (
        run("rank-files", input_dir, existing_dir, "--quarantine", tmp_path / "bad")
        == 1
    )
    assert run("load-adjacency", input_dir, tmp_path / "out") == 1
    assert run("generate-chains", 0, tmp_path / "out") == 1
    assert run("generate-chains", 2, existing_dir) == 1
    assert run("rank-chains", 2, existing_dir) == 1
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "a",
        "in",
        "keep",
        "taken",
    ]


def test_invalid_follower_lines_are_logged_and_quarantined(
    run, spark, tmp_path, caplog
):
    # The header row and the truncated line are intentionally invalid.
    input_dir = write_text_files(
        tmp_path / "in", a=["follower,followee", "1,2", "2, 3", "03,1", "1,2", "4"]
    )
    assert run("count-triangles", input_dir, tmp_path / "count", "--broadcast") == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "count"))) == [(3, 1)]
    assert "2 invalid lines" in caplog.text
    assert run("load-followers", input_dir, tmp_path / "edges", tmp_path / "bad") == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "bad"))) == [
        ("a", "4"),
        ("a", "follower,followee"),
    ]


def test_cli_runs_analysis_and_streaming_job_by_name(run, spark, small_data, tmp_path):
    assert run("analyze", "total_rank", small_data, tmp_path / "total") == 0
    assert spark.read.parquet(str(tmp_path / "total")).columns == ["total_rank"]
    events = table(
        spark, [(1, 1, 2, "follow", BASE_TIME, BASE_TIME)], SCHEMAS["follow_events"]
    )
    events.write.parquet(str(tmp_path / "inbox"))
    assert run("stream-events", "state", tmp_path / "inbox", tmp_path / "job") == 0
    assert (tmp_path / "job" / "state" / "version=0").exists()


@pytest.mark.parametrize(
    "command, third_table, cutoff, score",
    [
        ("score-spam", "account_reviews", "2024-01-01", "spam_score"),
        ("score-follow-backs", "follow_events", "2024-01-21T01:00+01:00", "score"),
    ],
)
def test_scoring_commands_save_model_and_scores(
    run, spark, tmp_path, command, third_table, cutoff, score
):
    data_dir = write_edge_case_tables(tmp_path)
    table_paths = [
        f"{data_dir}/{name}.parquet" for name in ("accounts", "follows", third_table)
    ]
    assert run(command, *table_paths, "last week", tmp_path / "out") == 1
    assert run(command, *table_paths, cutoff, tmp_path / "out") == 0
    assert (tmp_path / "out" / "model" / "metadata").exists()
    assert 0 <= spark.read.parquet(str(tmp_path / "out" / "scores")).first()[score] <= 1


def test_ranking_restarts_after_failure_during_load(spark, tmp_path, monkeypatch):
    # The last line is intentionally malformed.
    input_dir = write_text_files(tmp_path / "in", a=[*FAN_LINES, "5:x:1"])
    output_dir, state_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("out", "state", "bad")
    )
    run_ranking = file_ranking.rank_adjacency_files_resumably
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            SnapshotTable, "publish", Mock(side_effect=RuntimeError("made-up crash"))
        )
        run_ranking(
            spark, input_dir, output_dir, state_dir, quarantine_dir, iterations=0
        )
    run_ranking(spark, input_dir, output_dir, state_dir, quarantine_dir, iterations=0)
    assert read_output_lines(output_dir) == FAN_LINES
    assert spark.read.parquet(quarantine_dir).count() == 1


def test_ranking_resumes_from_saved_state_without_input_files(spark, tmp_path, caplog):
    input_dir = write_text_files(tmp_path / "in", a=FAN_LINES)
    output_dir = str(tmp_path / "out")
    state_dir = tmp_path / "state"
    run_ranking = file_ranking.rank_adjacency_files_resumably
    run_ranking(
        spark, input_dir, output_dir, str(state_dir), iterations=5, stop_after=2
    )
    assert not (tmp_path / "out").exists()

    # Simulate uncommitted output from an interrupted third iteration.
    write_text_files(
        state_dir / "ranks" / "version=3" / "attempt=cut",
        **{"part-0.parquet": ["garbage"]},
    )
    with pytest.raises(ValueError, match="teleport probability"):
        run_ranking(
            spark, input_dir, output_dir, str(state_dir), iterations=5, alpha=0.5
        )
    with caplog.at_level(logging.INFO, "linkrank"):
        caplog.clear()
        run_ranking(
            spark, str(tmp_path / "gone"), output_dir, str(state_dir), iterations=5
        )

    iterations = [
        message.split(":")[0]
        for message in caplog.messages
        if message.startswith("iteration")
    ]
    assert iterations == ["iteration 3", "iteration 4", "iteration 5"]
    expected = brute_force.pagerank(FAN_PAIRS, FAN_IDS, 5)
    assert collect_by_id(read_adjacency(spark, output_dir)) == pytest.approx(expected)
    committed_versions = sorted(
        marker.parent.parent.name for marker in state_dir.glob("ranks/*/*/_COMMITTED")
    )
    assert committed_versions == ["version=2", "version=5"]


def test_reloading_run_overwrites_only_its_partition(spark, tmp_path):
    history_dir = str(tmp_path / "history")
    quarantine_dir = str(tmp_path / "quarantine")
    # The truncated lines are intentional.
    write_text_files(tmp_path / "first" / "run_date=2024-01-01", a=["(1,0.5)", "(1,0"])
    write_text_files(
        tmp_path / "first" / "run_date=2024-01-08", a=["(1,0.5)", "(2,0.5)", "(2,0"]
    )
    write_text_files(
        tmp_path / "again" / "run_date=2024-01-08", a=["(3,1.0)", "(0,0.0)"]
    )
    loading.load_rank_runs(spark, str(tmp_path / "first"), history_dir, quarantine_dir)
    loaded_df = loading.load_rank_runs(
        spark, str(tmp_path / "again"), history_dir, quarantine_dir
    )
    assert collect_sorted(loaded_df) == [
        (date(2024, 1, 1), 1, 0.5),
        (date(2024, 1, 8), 3, 1.0),
    ]
    assert collect_sorted(
        loading.get_rank_quarantine_table(spark, quarantine_dir).read()
    ) == [(date(2024, 1, 1), "(1,0")]


def test_merge_follow_changes_is_idempotent(spark, tmp_path):
    follows = table(spark, [(1, 2, None), (1, 3, None)], SCHEMAS["follows"])
    changes = [(1, 1, 2, "unfollow"), (2, 5, 6, "follow"), (3, 7, 8, "unfollow")]
    events = table(
        spark,
        [(*row, BASE_TIME, BASE_TIME) for row in changes],
        SCHEMAS["follow_events"],
    )
    first_result = collect_sorted(
        edge_tables.merge_follow_changes(events, str(tmp_path), follows)
    )
    assert [row[:2] for row in first_result] == [(1, 3), (5, 6)]
    assert (
        collect_sorted(edge_tables.merge_follow_changes(events, str(tmp_path), follows))
        == first_result
    )


def test_merge_fresh_ranks_is_idempotent(spark, tmp_path):
    target_table = table_ranking.rank_table(spark, str(tmp_path))
    target_table.publish(rank_table(spark, {1: None, 9: 0.5}))
    graph = vertex_table(spark, [1, 2]), edge_table(spark, [(1, 2), (2, 1)])
    for expected in (
        {1: "updated", 2: "inserted", 9: "deleted"},
        {1: "updated", 2: "updated"},
    ):
        assert (
            collect_by_id(
                table_ranking.merge_fresh_ranks(*graph, str(tmp_path)), "change"
            )
            == expected
        )
        assert collect_by_id(target_table.read()) == {1: 0.5, 2: 0.5}


def test_restarted_backfill_skips_completed_quarters(spark, tmp_path, monkeypatch):
    times = [datetime(2023, month, 1, tzinfo=timezone.utc) for month in (1, 7)]
    follows = table(spark, [(1, 1, times[0]), (2, 2, times[1])], SCHEMAS["follows"])
    attempted_months = []
    original_pagerank = table_ranking.pagerank_by_quarter

    def fail_on_second_call(edges, quarters):
        attempted_months.append(quarters[0].month)
        if len(attempted_months) == 2:
            raise RuntimeError("made-up crash")
        return original_pagerank(edges, quarters, iterations=1)

    monkeypatch.setattr(table_ranking, "pagerank_by_quarter", fail_on_second_call)
    with pytest.raises(RuntimeError):
        table_ranking.backfill_quarters(follows, str(tmp_path), quarters_per_pass=1)
    history_df = table_ranking.backfill_quarters(
        follows, str(tmp_path), quarters_per_pass=1
    )
    assert attempted_months == [1, 7, 7]
    q1_start, q3_start = (time.date() for time in times)
    assert collect_sorted(history_df) == [
        (q1_start, 1, 1.0),
        (q3_start, 1, 0.5),
        (q3_start, 2, 0.5),
    ]


def test_sink_id_collision_is_logged(spark, tmp_path, caplog):
    vertices = vertex_table(spark, [0, 1])
    edges = edge_table(spark, [(1, 0)])
    edges_with_sink = edge_tables.add_sink_edges(
        vertices, edges, str(tmp_path / "free")
    )
    assert collect_sorted(edges_with_sink) == [(0, -1, True), (1, 0, False)]
    assert "already in use" not in caplog.text
    edge_tables.add_sink_edges(vertices, edges, str(tmp_path / "used"), sink_id=0)
    assert "sink id 0 is already in use" in caplog.text


def test_peeling_writes_only_edges_between_non_dangling_vertices(spark, tmp_path):
    core_edges = [(0, 1), (1, 2), (1, 2), (2, 1)]
    edges = edge_table(spark, core_edges + [(2, 3), (3, 4), (1, None)])
    edge_tables.peel_dangling_vertices(edges, str(tmp_path / "core"))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "core"))) == core_edges
