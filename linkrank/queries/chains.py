"""Queries on the chain benchmark (scaled to the number of accounts) and on input chain graphs."""

import math

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import file_ranking, table_ranking
from linkrank.operators import dead_ends
from linkrank.plans.checkpoints import new_work_dir
from linkrank.queries import sql
from linkrank.queries.staging import read_adjacency_output, new_job_paths
from linkrank.sources import chains
from linkrank.sources.rank_tuples import read_rank_tuples
from linkrank.sources.tables import read_table

_CHAINS_CTE = """
chains AS (
    SELECT k, unnest(range(1, k * k + 1)) AS id
    FROM (SELECT floor(sqrt(count(*)))::BIGINT AS k FROM accounts)
),
vertices AS (
    SELECT id, if(id % k = 0, '', (id + 1)::VARCHAR) AS neighbors, 1 / (k * k) AS rank FROM chains
),
links AS (SELECT id AS src, id + 1 AS dst FROM chains WHERE id % k <> 0)"""

_RANKS_WITH_SINK_SELECT = "SELECT id, rank FROM ranks UNION ALL SELECT 0, 0"


def _chain_length(spark: SparkSession, data_dir: str) -> int:
    """Return the chain length k for which k * k is approximately the number of accounts."""
    return math.isqrt(read_table(spark, data_dir, "accounts").count())


def chain_adjacency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate k chains of k vertices as adjacency files."""
    output_dir = new_work_dir(spark, "chains")
    file_ranking.generate_chain_files(spark, _chain_length(spark, data_dir), output_dir)
    return read_adjacency_output(spark, output_dir)


CHAIN_ADJACENCY_FILES_SQL = sql.build_statement(
    _CHAINS_CTE, "SELECT id, neighbors, rank FROM vertices"
)


def chain_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate k chains of k vertices as an edge list, linking each chain's end to the sink."""
    return chains.chain_edges(spark, _chain_length(spark, data_dir), chains.SINK_ID)


CHAIN_EDGES_SQL = sql.build_statement(
    _CHAINS_CTE, "SELECT id AS src, if(id % k = 0, 0, id + 1) AS dst FROM chains"
)


def chain_files_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate chains as adjacency files, run PageRank on them, and write the ranked files."""
    paths = new_job_paths(spark, "chains")
    file_ranking.generate_chain_files(
        spark, _chain_length(spark, data_dir), paths.source
    )
    file_ranking.rank_adjacency_files(spark, paths.source, paths.output)
    return read_adjacency_output(spark, paths.output)


CHAIN_FILES_PAGERANK_SQL = sql.build_statement(
    _CHAINS_CTE,
    sql.PAGERANK_CTE,
    "SELECT id, neighbors, ranks.rank FROM ranks JOIN vertices USING (id)",
)


def chain_sink_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank generated chains that end in a sink, and write a single file of rank tuples."""
    output_dir = new_work_dir(spark, "chain-ranks")
    table_ranking.rank_chains(
        spark, _chain_length(spark, data_dir), output_dir, single_file=True
    )
    return read_rank_tuples(spark, output_dir)


CHAIN_SINK_PAGERANK_SQL = sql.build_statement(
    _CHAINS_CTE, sql.PAGERANK_CTE, _RANKS_WITH_SINK_SELECT
)


def chain_links_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the chains in ``chain_links``, which end in a sink, and write rank tuples."""
    output_dir = new_work_dir(spark, "chain-ranks")
    table_ranking.rank_sink_edges(
        read_table(spark, data_dir, "chain_links"), output_dir
    )
    return read_rank_tuples(spark, output_dir)


CHAIN_LINKS_PAGERANK_SQL = sql.build_statement(
    "vertices AS (SELECT src AS id, 1 / count(*) OVER () AS rank FROM chain_links WHERE src <> 0)",
    "links AS (SELECT src, dst FROM chain_links WHERE dst <> 0)",
    sql.PAGERANK_CTE,
    _RANKS_WITH_SINK_SELECT,
)


def chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's chain end and the hop count to it, flagging cycles and broken chains."""
    return dead_ends.find_chain_ends(read_table(spark, data_dir, "chain_links"))


CHAIN_ENDS_SQL = sql.build_statement(
    """
    ways AS (
        SELECT src AS id, src AS end_id, 0::BIGINT AS hops, if(dst = 0, 'sink', 'broken') AS outcome
        FROM chain_links WHERE dst = 0 OR dst NOT IN (SELECT src FROM chain_links)
        UNION ALL
        SELECT src, end_id, hops + 1, outcome FROM ways JOIN chain_links ON dst = id AND dst <> 0
    )""",
    """
    SELECT src AS id, end_id, hops, coalesce(outcome, 'ring') AS outcome
    FROM chain_links LEFT JOIN ways ON ways.id = src""",
)
