"""Tests for versioned snapshot, append, history, and upsert tables."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from linkrank.sources import versioned
from linkrank.sources.versioned import (
    AppendTable,
    HistoryTable,
    SnapshotTable,
    UpsertTable,
)
from tests.support import collect_sorted, table, vertex_table


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    assert (snapshot_table.latest_version(), collect_sorted(snapshot_table.read())) == (
        None,
        [],
    )
    snapshot_table.publish(vertex_table(spark, [1]))
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, 2).otherwise(F.raise_error("stop")).alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        snapshot_table.publish(failing_df)
    assert collect_sorted(snapshot_table.read()) == [(1,)]
    snapshot_table.publish(vertex_table(spark, [3]))
    assert (snapshot_table.latest_version(), collect_sorted(snapshot_table.read())) == (
        1,
        [(3,)],
    )


def test_retention_deletes_only_snapshots_written_by_same_instance(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").publish(vertex_table(spark, [0]))
    reopened_table = SnapshotTable(spark, str(tmp_path), "id BIGINT", keep=1)
    for version in (1, 2, 10):
        reopened_table.publish(vertex_table(spark, [version]), version)
    assert sorted(version_dir.name for version_dir in tmp_path.iterdir()) == [
        "version=0",
        "version=10",
    ]
    assert collect_sorted(reopened_table.read()) == [(10,)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "id BIGINT")
    for version, vertex in ((0, 1), (1, 2), (1, 99)):
        append_table.append(vertex_table(spark, [vertex]), version)
    assert collect_sorted(append_table.read()) == [(1,), (2,)]
    assert collect_sorted(append_table.read(before=1)) == [(1,)]
    assert collect_sorted(append_table.read_version(1)) == [(2,)]


def test_appends_are_compacted_into_fewer_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGED_VERSIONS", 3)
    schema = "id BIGINT, day DATE"
    append_table = AppendTable(spark, str(tmp_path), schema, "day")
    rows = [(version, date(2024, 1, 1 + version % 2)) for version in range(10)]
    for version in (*range(10), 8):
        append_table.append(table(spark, [rows[version]], schema), version)
    assert collect_sorted(append_table.read()) == rows
    assert len(append_table.read().inputFiles()) == 3
    assert all(
        collect_sorted(append_table.read(before)) == rows[:before]
        for before in (0, 2, 3, 8, 9)
    )
    assert collect_sorted(append_table.read_version(4)) == [rows[4]]


def test_interrupted_compaction_is_retried_on_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGED_VERSIONS", 2)
    append_table = AppendTable(spark, str(tmp_path), "id BIGINT")
    for vertex in (0, 1):
        append_table.append(vertex_table(spark, [vertex]))
    (commit_marker,) = tmp_path.glob("merged/*/*/_COMMITTED")
    commit_marker.unlink()
    assert collect_sorted(append_table.read()) == [(0,), (1,)]
    append_table.append(vertex_table(spark, [99]), version=1)
    assert collect_sorted(append_table.read()) == [(0,), (1,)]
    assert all("/merged/" in path for path in append_table.read().inputFiles())


def test_history_overwrites_date_partitions_even_without_new_rows(spark, tmp_path):
    schema = "day DATE, id BIGINT"
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    history_table = HistoryTable(spark, str(tmp_path), schema, "day")
    history_table.replace(table(spark, [(day, 1) for day in days], schema), days)
    history_table.replace(table(spark, [(days[1], 2)], schema), days[1:])
    assert collect_sorted(history_table.read()) == [(days[0], 1), (days[1], 2)]
    assert history_table.dates() == days


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "id BIGINT, value STRING", ["id"], compact_every=2
    )
    batches = [
        [(1, "a", False), (2, "z", False), (3, "a", False)],
        [(2, "b", False)],
        [(3, None, True)],
        [(1, None, True), (3, "d", False)],
    ]
    for version, rows in enumerate(batches):
        upsert_table.upsert(
            table(spark, rows, "id BIGINT, value STRING, deleted BOOLEAN"), version
        )
    assert collect_sorted(upsert_table.read()) == [(2, "b"), (3, "d")]
    assert collect_sorted(upsert_table.read(before=2)) == [(1, "a"), (2, "b"), (3, "a")]
    assert not any("version=0" in path for path in upsert_table.read().inputFiles())
