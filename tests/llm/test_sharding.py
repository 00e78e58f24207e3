from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from linkrank.llm import queries
from linkrank.llm.sharding import (
    ShardTable,
    assign_shards,
    generate_shard_names,
    write_shards,
)
from tests.llm.support import (
    connect_corpus_database,
    document_table,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted, table

SMALL_TABLE = ShardTable(["a", "b", "007"], slots=307)


def test_slot_assignment_is_balanced_and_order_independent():
    names = generate_shard_names(50)
    owners = ShardTable(names).owners
    assert set(Counter(owners).values()) == {65_537 // 50, 65_537 // 50 + 1}
    assert ShardTable(reversed(names)).owners == owners


def test_adding_shard_reassigns_few_slots():
    before, after = (
        ShardTable(generate_shard_names(count)).owners for count in (50, 51)
    )
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * len(before) / 51


@pytest.mark.parametrize(
    "shards, slots", [([], None), ([""], None), (["a"], 100), ("abc", 2)]
)
def test_shard_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_assigns_rows_to_slot_owner_without_shuffle(spark):
    assigned_df = assign_shards(spark.range(3000), SMALL_TABLE, "id")
    rows = assigned_df.collect()
    assert all(row.shard == SMALL_TABLE.owners[row.slot] for row in rows)
    assert all(
        900 < count < 1100 for count in Counter(row.shard for row in rows).values()
    )
    assert "BroadcastHashJoin" in executed_plan(assigned_df)
    assert "hashpartitioning" not in executed_plan(assigned_df)


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    edge_case_rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "long " * 500_000),
        (4, "x"),
        (4, "x"),
    ]
    df = with_conflicting_columns(
        table(spark, edge_case_rows, "doc_id BIGINT, text STRING"),
        "shard",
        "table_slot",
    )
    written_df = write_shards(df, SMALL_TABLE, str(tmp_path / "out"))
    assigned_df = assign_shards(df, SMALL_TABLE)
    assert collect_sorted(written_df.select(*assigned_df.columns)) == collect_sorted(
        assigned_df
    )
    assert collect_sorted(
        written_df.select("doc_id", "text", "table_slot")
    ) == collect_sorted(df.drop("shard"))
    assert written_df.select("doc_id", "shard").distinct().count() == 5
    with pytest.raises(AnalysisException):
        write_shards(df, SMALL_TABLE, str(tmp_path / "out"))
    assert (
        write_shards(
            document_table(spark, []), SMALL_TABLE, str(tmp_path / "none")
        ).collect()
        == []
    )


def test_document_shards_query_assigns_each_document_to_one_shard(spark, small_data):
    expected = connect_corpus_database(small_data).sql(
        "SELECT doc_id, strlen(text) FROM documents"
    )
    sharded_df = queries.document_shards(spark, small_data).select("doc_id", "n_bytes")
    assert collect_sorted(sharded_df) == sorted(expected.fetchall())
