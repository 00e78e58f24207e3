"""Tests for checkpointing, skew handling, ordering, and physical plans that matter at scale."""

import itertools
import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import linkrank
from linkrank.operators import cohesion, degrees, pagerank_variants
from linkrank.plans import checkpoints, skew
from linkrank.plans.loop import Loop
from linkrank.queries import steps
from linkrank.session import clone_session
from tests.support import (
    collect_by_id,
    edge_table,
    executed_plan,
    random_pairs,
    collect_sorted,
    table,
)

PAIRS = random_pairs(4, 60, 600)


@pytest.fixture
def unassisted(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, settings)


@pytest.fixture
def checkpointed_plans(monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed with metrics collection."""
    plans = []
    original_checkpoint = checkpoints.checkpoint

    def checkpoint_spy(df):
        plans.append(executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(checkpoints, "checkpoint", checkpoint_spy)
    return plans


def largest_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def fake_cluster_session(checkpoint_dir):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={checkpoints.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.get_shared_dir(fake_cluster_session(None))


def test_checkpoint_dir_is_read_from_session_config():
    session = fake_cluster_session("hdfs:///shared")
    checkpoints.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_loop_cleans_up_all_but_final_checkpoint(spark):
    checkpoint_dir = Path(urlparse(checkpoints.get_shared_dir(spark)).path)
    files_before = set(checkpoint_dir.iterdir())
    settings_before = spark.conf.getAll
    with Loop(spark, 10) as loop:
        cached_df = loop.cached(spark.range(10), "id")
        state, _ = loop.keep(cached_df)
        for _ in range(3):
            state, _ = loop.advance(state.select((F.col("id") + 1).alias("id")))
        result = loop.result(state)
    assert collect_sorted(result) == [(value,) for value in range(3, 13)]
    assert len(set(checkpoint_dir.iterdir()) - files_before) == 1
    assert not cached_df.storageLevel.useMemory
    assert result.sparkSession is spark
    assert spark.conf.getAll == settings_before


def test_loop_resets_size_estimates_to_prevent_unbounded_growth(spark):
    digit_counts = []
    with Loop(spark, 10) as loop:
        state = spark.range(10)
        for _ in range(20):
            state, _ = loop.advance(state.join(state, "id"))
            digit_counts.append(len(str(skew.estimated_bytes(state))))
    assert max(digit_counts) < 1000
    assert min(digit_counts[10:]) < 20


def test_clone_session_handles_config_set_by_second_builder(spark):
    SparkSession.builder.config(
        map={"spark.task.cpus": "1", "made.up.key": "1"}
    ).getOrCreate()
    assert clone_session(spark, {}).conf.get("made.up.key") == "1"


def test_iteration_shuffles_only_partially_aggregated_messages(
    spark, checkpointed_plans, monkeypatch
):
    monkeypatch.setattr("linkrank.plans.loop.partitions_for", lambda spark, rows: 4)
    linkrank.pagerank(edge_table(spark, PAIRS), iterations=4)
    normalized_plans = {
        re.sub(r"Metrics.*|\d+|\[.*|\(\D.*", "", plan)
        for plan in checkpointed_plans[-3:]
    }
    assert len(normalized_plans) == 1
    assert re.findall(
        r"hashpartitioning\((\w+).*ENSURE_REQ", checkpointed_plans[-1]
    ) == ["id"]
    assert "partial_sum" in checkpointed_plans[-1]
    assert "InMemoryTableScan" in checkpointed_plans[-1]
    assert "Broadcast" not in checkpointed_plans[-1]


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    high_partition_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": "300000"}
    )
    assert (skew.hot_key_limit(spark), skew.hot_key_limit(high_partition_session)) == (
        4096,
        300_000,
    )


@pytest.mark.parametrize("value", ["name", "array(name)", "struct(id, name)"])
def test_lookup_checks_byte_size_before_broadcasting_strings(
    unassisted, monkeypatch, value
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    for length, should_broadcast in ((10, True), (200, False)):
        lookup_df = unassisted.range(10).withColumn("name", F.lit("x" * length))
        lookup_df = lookup_df.selectExpr("id AS src", f"{value} AS value")
        joined_df = skew.lookup(
            edge_table(unassisted, PAIRS), lookup_df, "src", table_rows=10
        )
        assert ("Broadcast" in executed_plan(joined_df)) == should_broadcast


def test_metrics_are_computed_from_checkpoint_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "METRICS_WAIT_SECONDS", 0)
    assert checkpoints.checkpoint_and_measure(spark.range(5), total=F.sum("id"))[1] == {
        "total": 10
    }


def test_broadcast_triangle_count_respects_size_limit(unassisted):
    edges = edge_table(unassisted, PAIRS)
    assert "BroadcastHashJoin" in executed_plan(
        linkrank.triangle_count_broadcast(edges)
    )
    assert "Broadcast" not in executed_plan(
        linkrank.triangle_count_broadcast(edges, max_ties=10)
    )
    assert "Broadcast" not in executed_plan(linkrank.triangle_count(edges))


def test_dangling_mass_is_redistributed_without_cross_join(spark, small_data):
    plan = executed_plan(steps.pagerank_step(spark, small_data))
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_vertex_degree_partitions_scale_with_edge_count(
    spark, checkpointed_plans, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "_LARGEST_PARTITION_ROWS", 1600)
    monkeypatch.setattr(degrees, "checkpoint", checkpoints.checkpoint)
    for size in (200, 2000):
        path = str(tmp_path / str(size))
        cycle_edges = spark.range(size).selectExpr(
            "id AS src", f"(id + 1) % {size} AS dst"
        )
        cycle_edges.withColumn("followed_at", F.timestamp_seconds("src")).write.parquet(
            path
        )
        degrees_df = degrees.compute_vertex_degrees(spark.read.parquet(path))
        assert collect_sorted(degrees_df) == [
            (vertex, 1, 1, 0, 1) for vertex in range(size)
        ]
        assert largest_partition_share(degrees_df) * size < 150
        assert "followed_at" not in checkpointed_plans[-1]


def test_truss_uses_more_partitions_than_edge_count_alone_requires(spark, monkeypatch):
    monkeypatch.setattr(skew, "_LARGEST_PARTITION_ROWS", 4000)
    clique = list(itertools.combinations(range(50), 2))
    truss = cohesion.compute_triangle_truss(edge_table(spark, clique))
    assert collect_sorted(truss) == [(*edge, 48) for edge in clique]
    assert largest_partition_share(truss) < 0.2


def test_teleport_sweep_propagates_single_rank_vector(spark, checkpointed_plans):
    edges = edge_table(spark, PAIRS + [(3, 99)])
    vertices = spark.range(65)
    sweep_df = pagerank_variants.run_teleport_sweep(
        edges, vertices, [30, 5, 90], iterations=3
    )
    assert checkpointed_plans[-1].count("partial_sum") == 1
    for percent in (30, 5, 90):
        expected = collect_by_id(
            linkrank.pagerank(edges, vertices, 3, alpha=percent / 100)
        )
        actual = collect_by_id(sweep_df.filter(F.col("teleport_percent") == percent))
        assert actual == pytest.approx(expected, rel=1e-12, abs=0)
