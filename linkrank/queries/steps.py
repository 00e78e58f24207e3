"""Queries that expose each step of a PageRank iteration as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs import edge_tables
from linkrank.operators import degrees, graph, propagation
from linkrank.operators.rank_reports import lookup_rank
from linkrank.plans.checkpoints import new_work_dir
from linkrank.queries import sql
from linkrank.sources.chains import SINK_ID
from linkrank.sources.tables import read_network, read_stored_ranks, read_table

_CONTRIBUTIONS_CTE = """
contributions AS (
    SELECT src, dst, rank_value AS whole_rank,
           rank_value / count(*) OVER (PARTITION BY src) AS contribution
    FROM follows JOIN stored_ranks ON id = src WHERE dst IS NOT NULL AND rank_value IS NOT NULL
),
received AS (SELECT dst AS id, sum(contribution) AS incoming FROM contributions GROUP BY dst)"""

_STORED_RANK_INFLOW_CTE = f"""{_CONTRIBUTIONS_CTE},
inflow AS (
    SELECT id, coalesce(incoming, 0) AS incoming, count(*) OVER () AS n,
           sum(if(src IS NULL, coalesce(rank_value, 0), 0)) OVER () / n AS dangling_share
    FROM stored_ranks LEFT JOIN received USING (id)
    LEFT JOIN (SELECT DISTINCT src FROM follows WHERE dst IS NOT NULL) ON src = id
)"""

_INITIAL_CHAIN_INFLOW_CTE = """
links AS (SELECT * FROM chain_links WHERE src <> 0),
inflow AS (
    SELECT src AS id, count(*) OVER () AS n, coalesce(in_links, 0) / n AS incoming,
           count(*) FILTER (dst = 0) OVER () / n / n AS dangling_share
    FROM links
    LEFT JOIN (SELECT dst AS src, count(*) AS in_links FROM links GROUP BY dst) USING (src)
)"""


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize every account with the same rank."""
    return propagation.uniform_ranks(read_table(spark, data_dir, "accounts"))


UNIFORM_RANKS_SQL = "SELECT id, 1 / count(*) OVER () AS rank FROM accounts"


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with no outgoing edges, with their in-degree and stored rank."""
    dangling = degrees.compute_link_degrees(*read_network(spark, data_dir)).filter(
        F.col("out_links") == 0
    )
    return dangling.join(read_stored_ranks(spark, data_dir), "id", "left").drop(
        "out_links"
    )


DANGLING_VERTICES_SQL = sql.build_statement(
    sql.ACCOUNT_LINKS_CTE,
    """
    SELECT id, (SELECT count(*) FROM links WHERE dst = id) AS in_links, rank_value AS rank
    FROM accounts LEFT JOIN stored_ranks USING (id) WHERE id NOT IN (SELECT src FROM links)""",
)


def source_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with no incoming edges, with their out-degree."""
    sources = degrees.compute_link_degrees(*read_network(spark, data_dir)).filter(
        F.col("in_links") == 0
    )
    return sources.drop("in_links")


SOURCE_VERTICES_SQL = sql.build_statement(
    sql.ACCOUNT_LINKS_CTE,
    """
    SELECT id, (SELECT count(*) FROM links WHERE src = id) AS out_links
    FROM accounts WHERE id NOT IN (SELECT dst FROM links)""",
)


def route_dangling_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the edge list with an edge from each dangling account to the sink vertex (-1)."""
    output_dir = new_work_dir(spark, "completed-edges")
    return edge_tables.add_sink_edges(*read_network(spark, data_dir), output_dir)


ROUTE_DANGLING_TO_SINK_SQL = sql.build_statement(
    sql.ACCOUNT_LINKS_CTE,
    """
    SELECT src, dst, false AS added FROM links
    UNION ALL SELECT id, -1, true FROM accounts WHERE id NOT IN (SELECT src FROM links)""",
)


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its source's stored rank and its contribution (rank / out-degree)."""
    follows = read_table(spark, data_dir, "follows")
    return propagation.edge_contributions(follows, read_stored_ranks(spark, data_dir))


EDGE_CONTRIBUTIONS_SQL = sql.build_statement(
    _CONTRIBUTIONS_CTE, "SELECT * FROM contributions"
)


def incoming_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rank contributions per destination id, including ids that are not accounts."""
    return propagation.incoming_rank(edge_contributions(spark, data_dir))


INCOMING_RANK_SQL = sql.build_statement(_CONTRIBUTIONS_CTE, "SELECT * FROM received")


def attach_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rank of each account. Contributions to other ids are dropped."""
    accounts = read_table(spark, data_dir, "accounts").select("id")
    return propagation.attach_incoming(accounts, incoming_rank(spark, data_dir))


ATTACH_INCOMING_SQL = sql.build_statement(
    _CONTRIBUTIONS_CTE,
    "SELECT id, coalesce(incoming, 0) AS incoming FROM accounts LEFT JOIN received USING (id)",
)


def restore_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rank per destination id, plus zero for accounts that receive none."""
    contributions = edge_contributions(spark, data_dir)
    sources = graph.source_vertices(
        read_table(spark, data_dir, "accounts"), contributions
    )
    return propagation.restore_sources(
        propagation.incoming_rank(contributions), sources
    )


RESTORE_SOURCES_SQL = sql.build_statement(
    _CONTRIBUTIONS_CTE,
    "SELECT id, coalesce(incoming, 0) AS incoming FROM accounts FULL JOIN received USING (id)",
)


def _compute_initial_chain_inflow(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Return the inflow to the chain vertices and sink from uniform ranks, and the vertex count."""
    links = read_table(spark, data_dir, "chain_links")
    vertices = propagation.drop_sink_vertex(
        links.select(F.col("src").alias("id")), SINK_ID
    )
    ranks = propagation.uniform_ranks(vertices, SINK_ID)
    incoming = propagation.incoming_rank(propagation.edge_contributions(links, ranks))
    sink_rank = lookup_rank(incoming.toDF("id", "rank"), [SINK_ID])
    dangling_mass = propagation.total_rank(sink_rank).toDF("dangling_mass")
    state = propagation.attach_incoming(ranks.select("id"), incoming)
    n = max(vertices.count(), 1)
    return propagation.spread_dangling_mass(state, dangling_mass, n), n


def spread_dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute the dangling mass that the input chains send to the sink in iteration one."""
    state, _ = _compute_initial_chain_inflow(spark, data_dir)
    return propagation.drop_sink_vertex(state, SINK_ID)


SPREAD_DANGLING_MASS_SQL = sql.build_statement(
    _INITIAL_CHAIN_INFLOW_CTE, "SELECT id, incoming, dangling_share FROM inflow"
)


def damped_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks of the input chains after one iteration, with the sink reset to zero."""
    state, n = _compute_initial_chain_inflow(spark, data_dir)
    return propagation.damped_update(state, n, sink_id=SINK_ID).select("id", "rank")


DAMPED_UPDATE_SQL = sql.build_statement(
    _INITIAL_CHAIN_INFLOW_CTE,
    """
    SELECT id, 0.15 / n + 0.85 * (incoming + dangling_share) AS rank FROM inflow
    UNION ALL SELECT 0, 0""",
)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration on the stored ranks and return each new rank with its components."""
    ranks = read_stored_ranks(spark, data_dir).fillna(0.0, ["rank"])
    updated_ranks = propagation.pagerank_step(
        read_table(spark, data_dir, "follows"), ranks
    )
    return updated_ranks.withColumnRenamed("rank", "new_rank")


PAGERANK_STEP_SQL = sql.build_statement(
    _STORED_RANK_INFLOW_CTE,
    """
    SELECT id, incoming, dangling_share, 0.15 / n + 0.85 * (incoming + dangling_share) AS new_rank
    FROM inflow""",
)
