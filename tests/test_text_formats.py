"""Tests for text readers and writers. All lines are synthetic; some are intentionally malformed."""

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

import linkrank
from linkrank.sources.adjacency import AdjacencyFiles, parse_adjacency
from linkrank.sources.text import read_lines, write_lines
from tests.support import (
    collect_by_id,
    rank_table,
    collect_sorted,
    table,
    write_text_files,
    read_output_lines,
)

VALID_LINES = {
    "1:2,3:0.5": (1, [2, 3], 0.5),
    "3::0.000001": (3, [], 1e-6),
    "4:5:1.0E-6": (4, [5], 1e-6),
    "5:6,7,:0.1": (5, [6, 7], 0.1),
    "6:7,,8:0.1": (6, [7, 8], 0.1),
    "7:8:0.1:extra": (7, [8], 0.1),
    "01:+2:-.5": (1, [2], -0.5),
    "3000000000::0.1": (3000000000, [], 0.1),
    "-9223372036854775808:9223372036854775807:1": (-(2**63), [2**63 - 1], 1.0),
}
INVALID_LINES = {
    "": "fields",
    "8:9": "fields",
    "a:x:y": "id",
    "9223372036854775808::1": "id",
    "2:x:y": "neighbor",
    "2:3,9223372036854775808:1": "neighbor",
    "2:3,-:1": "neighbor",
    "8:9:": "rank",
    "8:9:NaN": "rank",
    "8:9:1e400": "rank",
    "8:9:1f": "rank",
    "8:9:1\u2028": "rank",
}


def parse(spark, lines):
    return parse_adjacency(
        table(spark, [(line,) for line in lines], "line STRING")
    ).collect()


def test_parses_valid_adjacency_lines(spark):
    parsed = parse(spark, VALID_LINES)
    assert {
        row.line: (row.id, row.neighbors, row.rank) for row in parsed
    } == VALID_LINES
    assert {row.reason for row in parsed} == {None}


def test_invalid_adjacency_lines_report_first_error(spark):
    assert {
        row.line: row.reason for row in parse(spark, INVALID_LINES)
    } == INVALID_LINES


def test_reads_long_line_without_truncation(spark, tmp_path):
    neighbors = list(range(200_000, 0, -1))
    input_dir = write_text_files(tmp_path, a=[f"1:{','.join(map(str, neighbors))}:1"])
    assert collect_sorted(linkrank.read_adjacency(spark, input_dir)) == [
        (1, neighbors, 1.0)
    ]


def test_write_adjacency_always_emits_both_delimiters(spark, tmp_path):
    linkrank.write_adjacency(linkrank.chain_adjacency(spark, 2), str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "1:2:0.25",
        "2::0.25",
        "3:4:0.25",
        "4::0.25",
    ]


def test_adjacency_round_trip_is_lossless(spark, tmp_path):
    rows = [(-1, [5, -1, 5], 1 / 3), (0, [], 5e-324), (2**63 - 1, [2**53 + 1], 1e300)]
    adjacency = table(
        spark,
        rows + [(3, None, 0.1)],
        "id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE",
    )
    path = str(tmp_path / "out")
    linkrank.write_adjacency(adjacency, path)
    assert collect_sorted(linkrank.read_adjacency(spark, path)) == sorted(
        rows + [(3, [], 0.1)]
    )
    with pytest.raises(AnalysisException):
        linkrank.write_adjacency(adjacency, path)
    with pytest.raises(ValueError):
        linkrank.write_adjacency(adjacency, path, mode="overwrite")


@pytest.mark.parametrize(
    "extra, complaint", [("2:x:1", "invalid.*in b"), ("01::9", "repeated.* 1")]
)
def test_strict_read_raises_descriptive_error(spark, tmp_path, extra, complaint):
    input_dir = write_text_files(tmp_path, a=["1::0.5"], b=[extra])
    with pytest.raises(linkrank.MalformedInputError, match=complaint):
        linkrank.read_adjacency(spark, input_dir)
    assert linkrank.read_adjacency(spark, input_dir, on_error="drop").count() == 1


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", a=["1::1", "1::1", "1::2", "2::1"], b=["1::1", "1:x:1", ""]
    )
    files = AdjacencyFiles(spark, input_dir)
    files.screen(str(tmp_path / "quarantine"))
    assert collect_sorted(files.records()) == [(1, [], 1.0, 4), (2, [], 1.0, 1)]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("a", "1::1", "repeated_id", 1),
        ("a", "1::2", "repeated_id", 1),
        ("b", "", "fields", 1),
        ("b", "1::1", "repeated_id", 1),
        ("b", "1:x:1", "neighbor", 1),
    ]


def test_read_lines_preserves_special_characters_in_file_names(spark, tmp_path):
    input_dir = write_text_files(tmp_path, **{"a+b 100%.txt": ["x"]})
    assert collect_sorted(read_lines(spark, input_dir)) == [("a+b 100%.txt", "x")]


def test_lines_round_trip_through_text_files(spark, tmp_path):
    rows = [
        ("", ""),
        ("007", " a\t"),
        ("007", "\ufeffb"),
        ("_x/y=1+é", '"c\\'),
        ("_x/y=1+é", ""),
    ]
    write_lines(
        table(spark, rows[::-1], "file_name STRING, line STRING").coalesce(1),
        str(tmp_path / "out"),
    )
    assert collect_sorted(read_lines(spark, str(tmp_path / "out"))) == sorted(rows)


def test_rank_tuples_round_trip_through_single_file(spark, tmp_path):
    ranks = {0: 0.0, 7: 1e-6, -3: 0.25}
    linkrank.write_rank_tuples(
        rank_table(spark, ranks).repartition(3), str(tmp_path / "out"), True
    )
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert read_output_lines(tmp_path / "out") == ["(-3,0.25)", "(0,0.0)", "(7,1.0E-6)"]
    assert (
        collect_by_id(linkrank.read_rank_tuples(spark, str(tmp_path / "out"))) == ranks
    )


def test_read_rejects_truncated_rank_tuple(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="invalid rank line"):
        linkrank.read_rank_tuples(
            spark, write_text_files(tmp_path, a=["(1,0.5"])
        ).collect()
