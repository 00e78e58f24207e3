"""Test helpers for building small DataFrames and comparing results."""

import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from linkrank.sources.tables import SCHEMAS


def table(spark, rows, schema):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def edge_table(spark, pairs):
    return table(spark, pairs, "src BIGINT, dst BIGINT")


def vertex_table(spark, ids):
    return table(spark, [(vertex,) for vertex in ids], "id BIGINT")


def rank_table(spark, ranks):
    return table(spark, ranks.items(), "id BIGINT, rank DOUBLE")


def adjacency_table(spark, adjacency):
    rows = [
        (vertex, neighbors, 1 / len(adjacency))
        for vertex, neighbors in adjacency.items()
    ]
    return table(spark, rows, "id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE")


def random_pairs(seed, num_vertices, num_edges):
    """Generate skewed random edges: about a third have src 0 and about a third have dst 1."""
    rng = random.Random(seed)

    def sample_endpoint(hub):
        return hub if rng.random() < 1 / 3 else rng.randrange(num_vertices)

    return [(sample_endpoint(0), sample_endpoint(1)) for _ in range(num_edges)]


def collect_sorted(df):
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def collect_by_id(df, column="rank"):
    rows = df.select("id", column).collect()
    values = {row[0]: row[1] for row in rows}
    assert len(values) == len(rows)
    return values


def write_text_files(directory: Path, **files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def read_output_lines(output_dir):
    part_files = Path(output_dir).glob("part-*")
    return sorted(line for path in part_files for line in path.read_text().splitlines())


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_database(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_distinct_edges(data_dir):
    return (
        connect_database(data_dir)
        .sql("SELECT DISTINCT src, dst FROM follows WHERE src <> dst")
        .fetchall()
    )


def _sort_key(row):
    """Sort nulls first and compare floats last, since rounding may differ between results."""
    exact_key = [
        (False,) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def assert_same_table(actual: pa.Table, expected: pa.Table):
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sorted_rows = (
        sorted((tuple(r.values()) for r in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
