"""Queries that load, validate, export and rank adjacency list text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs import file_ranking, loading
from linkrank.operators import propagation
from linkrank.plans.checkpoints import checkpoint, new_work_dir
from linkrank.queries import sql
from linkrank.queries.staging import read_adjacency_output, stage_source_files
from linkrank.sources.adjacency import (
    format_neighbors,
    read_adjacency,
    read_written_adjacency,
)
from linkrank.sources.tables import read_network

PAUSE_AFTER_ITERATIONS = 4

_RECORDS_CTE = f"""{sql.PARSED_ADJACENCY_CTE},
vertices AS (
    SELECT id, neighbors, rank, count(*) OVER (PARTITION BY id) AS valid_lines,
           coalesce(array_to_string(neighbors, ','), '') AS neighbor_text
    FROM parsed WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line) = 1
),
links AS (
    SELECT id AS src, generate_subscripts(neighbors, 1)::INT AS position, unnest(neighbors) AS dst
    FROM vertices
)"""


def adjacency_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load adjacency files into a typed table with one record per vertex."""
    records = loading.load_adjacency_files(
        spark, *stage_source_files(spark, data_dir, "adjacency_lines")
    )
    out_degree = F.size("neighbors").cast("bigint").alias("out_degree")
    return records.select(
        "id", format_neighbors().alias("neighbors"), out_degree, "rank", "valid_lines"
    )


ADJACENCY_FILE_LOAD_SQL = sql.build_statement(
    _RECORDS_CTE,
    """
    SELECT id, neighbor_text AS neighbors, len(vertices.neighbors) AS out_degree, rank, valid_lines
    FROM vertices""",
)


def adjacency_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the adjacency lines that would fail a strict run, with their file names and reasons."""
    paths = stage_source_files(spark, data_dir, "adjacency_lines")
    return loading.validate_adjacency_files(spark, paths.source, paths.quarantine)


ADJACENCY_FILE_VALIDATION_SQL = sql.build_statement(
    sql.PARSED_ADJACENCY_CTE,
    """
    checked AS (
        SELECT file_name, line,
               CASE WHEN reason IS NOT NULL THEN reason
                    WHEN count(*) OVER (PARTITION BY id, reason) > 1 THEN 'repeated_id' END AS fault
        FROM parsed
    )""",
    """
    SELECT file_name, line, fault AS reason, count(*) AS copies
    FROM checked WHERE fault IS NOT NULL GROUP BY ALL""",
)


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert adjacency files to an edge table that records each neighbor's list position."""
    return loading.convert_adjacency_files(
        spark, *stage_source_files(spark, data_dir, "adjacency_lines")
    )


ADJACENCY_TO_EDGES_SQL = sql.build_statement(
    _RECORDS_CTE, "SELECT src, position, dst FROM links"
)


def edges_to_adjacency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the follower network as adjacency files with uniform initial ranks."""
    output_dir = new_work_dir(spark, "adjacency-export")
    loading.export_adjacency_files(*read_network(spark, data_dir), output_dir)
    return read_adjacency_output(spark, output_dir)


EDGES_TO_ADJACENCY_FILES_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE,
    """
    SELECT id, coalesce(string_agg(dst, ',' ORDER BY dst), '') AS neighbors, rank
    FROM vertices LEFT JOIN links ON src = id GROUP BY id, rank""",
)


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the initial rank of the dangling vertices (no outgoing edges) in adjacency files."""
    paths = stage_source_files(spark, data_dir, "adjacency_lines")
    return propagation.dangling_mass(
        read_adjacency(spark, paths.source, on_error="drop")
    )


DANGLING_MASS_SQL = sql.build_statement(
    _RECORDS_CTE,
    "SELECT coalesce(sum(rank), 0) AS dangling_mass FROM vertices WHERE len(neighbors) = 0",
)


def adjacency_file_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on any directed graph in adjacency files, writing output in the same format."""
    paths = stage_source_files(spark, data_dir, "adjacency_lines")
    file_ranking.rank_adjacency_files(spark, *paths)
    return read_adjacency_output(spark, paths.output)


ADJACENCY_FILE_PAGERANK_SQL = sql.build_statement(
    _RECORDS_CTE,
    sql.PAGERANK_CTE,
    "SELECT id, neighbor_text AS neighbors, ranks.rank FROM ranks JOIN vertices USING (id)",
)


def adjacency_file_pagerank_fixed_rules(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank adjacency files using the hard-coded rules of the million-vertex chain benchmark."""
    paths = stage_source_files(spark, data_dir, "adjacency_lines")
    file_ranking.rank_adjacency_files(spark, *paths, fixed_rules=True)
    return read_adjacency_output(spark, paths.output)


ADJACENCY_FILE_PAGERANK_FIXED_RULES_SQL = sql.build_statement(
    _RECORDS_CTE,
    """
    steps AS (
        SELECT 0 AS iteration, id, neighbors, rank FROM parsed WHERE reason IS NULL
        UNION ALL
        SELECT iteration + 1, id, vertices.neighbors,
               0.15 / 1e6 + 0.85 * (coalesce(received, 0) + coalesce(
                   (SELECT sum(rank) FROM steps WHERE id % 1000 = 0), 0) / 1e6)
        FROM (SELECT DISTINCT iteration, id FROM steps WHERE iteration < 10)
        JOIN vertices USING (id)
        LEFT JOIN (
            SELECT id, sum(rank) AS received
            FROM (SELECT unnest(neighbors) AS id, rank FROM steps) GROUP BY id
        ) USING (id)
    )""",
    """
    SELECT id, neighbor_text AS neighbors, steps.rank
    FROM steps JOIN vertices USING (id) WHERE iteration = 10""",
)


def adjacency_file_pagerank_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a file ranking job after four iterations, then resume it using only its saved state."""
    source_dir, output_dir, quarantine_dir = stage_source_files(
        spark, data_dir, "adjacency_lines"
    )
    state = file_ranking.ResumableRanking(spark, new_work_dir(spark, "ranking-state"))
    file_ranking.rank_adjacency_files_resumably(
        spark,
        source_dir,
        output_dir,
        state,
        quarantine_dir,
        stop_after=PAUSE_AFTER_ITERATIONS,
    )
    paused_ranks = checkpoint(
        state.adjacency().select("id", F.col("rank").alias("rank_at_stop"))
    )
    file_ranking.rank_adjacency_files_resumably(
        spark, source_dir, output_dir, state, quarantine_dir
    )
    final_ranks = read_written_adjacency(spark, output_dir).select("id", "rank")
    return paused_ranks.join(final_ranks, "id")


ADJACENCY_FILE_PAGERANK_RESTART_SQL = sql.build_statement(
    _RECORDS_CTE,
    sql.PAGERANK_CTE,
    f"""
    SELECT id, max(rank) FILTER (iteration = {PAUSE_AFTER_ITERATIONS}) AS rank_at_stop,
           max(rank) FILTER (iteration = 10) AS rank
    FROM steps GROUP BY id""",
)
