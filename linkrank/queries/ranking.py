"""Queries that rank the follower network with PageRank, its variants and HITS."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import table_ranking
from linkrank.operators import hits, pagerank, pagerank_variants, rank_reports
from linkrank.plans.checkpoints import new_work_dir
from linkrank.queries import sql
from linkrank.sources.tables import read_network, read_stored_ranks, read_table

TELEPORT_PERCENTS = [5, 15, 30, 50]

_ALL_LINKS_CTE = (
    "links AS (SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL)"
)


def follower_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every account, and publish the ranks as a table and as rank tuples."""
    output_dir = new_work_dir(spark, "follower-ranks")
    return table_ranking.rank_network(*read_network(spark, data_dir), output_dir)


FOLLOWER_PAGERANK_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE, sql.PAGERANK_CTE, "SELECT id, rank FROM ranks"
)


def dangling_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dangling mass, total rank and L1 rank change of each iteration."""
    accounts, follows = read_network(spark, data_dir)
    return pagerank.dangling_mass_trace(follows, accounts)


DANGLING_MASS_TRACE_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE,
    sql.PAGERANK_CTE,
    """
    SELECT iteration, max(mass) AS dangling_mass, sum(rank) AS total_rank, max(movement) AS movement
    FROM steps WHERE iteration > 0 GROUP BY iteration""",
)


def edge_list_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every id in the raw edge list, so that no rank is lost to deleted accounts."""
    return pagerank.pagerank(read_table(spark, data_dir, "follows"))


EDGE_LIST_PAGERANK_SQL = sql.build_statement(
    _ALL_LINKS_CTE,
    sql.LINK_VERTICES_CTE,
    sql.PAGERANK_CTE,
    "SELECT id, rank FROM ranks",
)


def pagerank_undamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the raw edge list without teleportation, to reveal rank sinks."""
    return pagerank.pagerank_undamped(read_table(spark, data_dir, "follows"))


PAGERANK_UNDAMPED_SQL = sql.build_statement(
    _ALL_LINKS_CTE,
    sql.LINK_VERTICES_CTE,
    "surfers AS (SELECT 0 AS graph, *, rank AS landing, 0 AS teleport, 0 AS alpha FROM vertices)",
    sql.UNIT_WEIGHT_LINKS_CTE,
    sql.power_iteration_cte(),
    "SELECT id, rank FROM ranks",
)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the accounts until the L1 change between iterations is below 1e-6."""
    accounts, follows = read_network(spark, data_dir)
    return pagerank.pagerank_converged(follows, accounts)


PAGERANK_CONVERGED_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE,
    sql.UNIFORM_TELEPORT_CTE,
    sql.UNIT_WEIGHT_LINKS_CTE,
    sql.power_iteration_cte("movement >= 1e-6"),
    "SELECT id, rank, iteration AS iterations FROM ranks",
)


def approx_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the converged ranks within a guaranteed error bound, in far fewer iterations."""
    accounts, follows = read_network(spark, data_dir)
    return pagerank.approximate_pagerank(follows, accounts)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the personalized PageRank of the accounts for each teleport set."""
    accounts, follows = read_network(spark, data_dir)
    teleport_sets = read_table(spark, data_dir, "teleport_sets")
    return pagerank_variants.personalized_pagerank(follows, accounts, teleport_sets)


PERSONALIZED_PAGERANK_SQL = sql.build_statement(
    sql.ACCOUNT_LINKS_CTE,
    """
    members AS (
        SELECT set_name AS graph, id, 1 / count(*) OVER (PARTITION BY set_name) AS share
        FROM (SELECT DISTINCT set_name, id FROM teleport_sets SEMI JOIN accounts USING (id))
    ),
    surfers AS (
        SELECT graph, id, coalesce(share, 0) AS rank,
               rank AS landing, rank AS teleport, 0.15 AS alpha
        FROM (SELECT unnest((SELECT list(DISTINCT graph) FROM members)) AS graph, id FROM accounts)
        LEFT JOIN members USING (graph, id)
    )""",
    sql.UNIT_WEIGHT_LINKS_CTE,
    sql.power_iteration_cte(),
    "SELECT graph AS set_name, id, rank FROM ranks WHERE rank > 0",
)


def pagerank_teleport_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accounts with four teleport probabilities, as a sensitivity analysis."""
    accounts, follows = read_network(spark, data_dir)
    return pagerank_variants.run_teleport_sweep(follows, accounts, TELEPORT_PERCENTS)


PAGERANK_TELEPORT_SWEEP_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE,
    f"""
    surfers AS (
        SELECT *, rank AS landing, rank AS teleport, graph / 100 AS alpha
        FROM (SELECT unnest({TELEPORT_PERCENTS}) AS graph, id, rank FROM vertices)
    )""",
    sql.UNIT_WEIGHT_LINKS_CTE,
    sql.power_iteration_cte(),
    "SELECT graph AS teleport_percent, id, rank FROM ranks",
)


def pagerank_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rank history from a snapshot of the graph at the end of each quarter."""
    history_dir = new_work_dir(spark, "quarterly-ranks")
    return table_ranking.backfill_quarters(
        read_table(spark, data_dir, "follows"), history_dir
    )


PAGERANK_BY_QUARTER_SQL = sql.build_statement(
    f"""
    dated AS (
        SELECT src, dst, date_trunc('quarter', {sql.utc_date("followed_at")})::DATE AS since
        FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL AND followed_at IS NOT NULL
    ),
    weighted AS (
        SELECT graph, src, dst, 1 AS weight
        FROM dated JOIN (SELECT DISTINCT since AS graph FROM dated) ON since <= graph
    ),
    surfers AS (
        SELECT graph, id, 1 / count(*) OVER (PARTITION BY graph) AS rank,
               rank AS landing, rank AS teleport, 0.15 AS alpha
        FROM (SELECT graph, src AS id FROM weighted UNION SELECT graph, dst FROM weighted)
    )""",
    sql.power_iteration_cte(),
    "SELECT graph AS quarter_start, id, rank FROM ranks",
)


def pagerank_within_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the subgraph induced by each topic's accounts."""
    accounts, follows = read_network(spark, data_dir)
    return pagerank_variants.pagerank_by_group(follows, accounts, "topic")


PAGERANK_WITHIN_TOPIC_SQL = sql.build_statement(
    """
    surfers AS (
        SELECT topic AS graph, id, 1 / count(*) OVER (PARTITION BY topic) AS rank,
               rank AS landing, rank AS teleport, 0.15 AS alpha
        FROM accounts WHERE topic IS NOT NULL
    ),
    weighted AS (
        SELECT topic AS graph, src, dst, 1 AS weight
        FROM follows JOIN accounts a ON a.id = src
        SEMI JOIN accounts b ON b.id = dst AND b.topic = a.topic
    )""",
    sql.power_iteration_cte(),
    "SELECT id, graph AS topic, rank FROM ranks",
)


def recency_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accounts using edge weights that decay with a half-life of 180 days."""
    accounts, follows = read_network(spark, data_dir)
    return pagerank_variants.recency_weighted_pagerank(follows, accounts)


RECENCY_WEIGHTED_PAGERANK_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE,
    sql.UNIFORM_TELEPORT_CTE,
    f"""
    weighted AS (
        SELECT 0 AS graph, src, dst,
               pow(0.5, (max(day) OVER (PARTITION BY src) - day) / 180) AS weight
        FROM (SELECT src, dst, {sql.utc_date("followed_at")} AS day FROM links)
        WHERE day IS NOT NULL
    )""",
    sql.power_iteration_cte(),
    "SELECT id, rank FROM ranks",
)


def spam_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each account's rank that comes from unverified accounts."""
    accounts, follows = read_network(spark, data_dir)
    return pagerank_variants.compute_spam_mass(follows, accounts)


SPAM_MASS_SQL = sql.build_statement(
    sql.ACCOUNT_LINKS_CTE,
    """
    surfers AS (
        SELECT graph, id, 1 / count(*) OVER (PARTITION BY graph) AS landing,
               if(graph = 'unverified' AND verified, 0, landing) AS rank,
               rank AS teleport, 0.15 AS alpha
        FROM (SELECT unnest(['all', 'unverified']) AS graph, id, verified FROM accounts)
    )""",
    sql.UNIT_WEIGHT_LINKS_CTE,
    sql.power_iteration_cte(),
    """
    SELECT id, whole.rank, part.rank AS unverified_rank, part.rank / whole.rank AS spam_mass
    FROM ranks whole JOIN ranks part USING (id)
    WHERE whole.graph = 'all' AND part.graph = 'unverified'""",
)


def pagerank_warm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the follow and unfollow events, then warm-start PageRank from the stored ranks."""
    return table_ranking.refresh_ranks(
        *read_network(spark, data_dir),
        read_table(spark, data_dir, "follow_events"),
        read_stored_ranks(spark, data_dir),
        new_work_dir(spark, "refreshed-ranks"),
    )


PAGERANK_WARM_REFRESH_SQL = sql.build_statement(
    sql.LATEST_EVENTS_CTE,
    """
    links AS (
        SELECT src, dst FROM follows ANTI JOIN last_events USING (src, dst) WHERE dst IS NOT NULL
        UNION SELECT src, dst FROM last_events WHERE kind = 'follow'
    ),
    vertices AS (
        SELECT id, coalesce(rank_value, 1 / count(*) OVER ()) AS rank
        FROM accounts LEFT JOIN stored_ranks USING (id)
    )""",
    sql.PAGERANK_CTE,
    "SELECT id, vertices.rank AS start_rank, ranks.rank FROM ranks JOIN vertices USING (id)",
)


def rank_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed ranks into the rank table, and report the inserts, updates and deletes."""
    table_dir = new_work_dir(spark, "rank-table")
    table_ranking.rank_table(spark, table_dir).publish(
        read_stored_ranks(spark, data_dir)
    )
    return table_ranking.merge_fresh_ranks(*read_network(spark, data_dir), table_dir)


RANK_TABLE_UPSERT_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE,
    sql.PAGERANK_CTE,
    """
    SELECT id, rank_value AS old_rank, rank AS new_rank,
           CASE WHEN stored_ranks.id IS NULL THEN 'inserted'
                WHEN ranks.id IS NULL THEN 'deleted' ELSE 'updated' END AS change
    FROM ranks FULL JOIN stored_ranks USING (id)""",
)


def top_ranked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole network and list the top 100 accounts with their follower counts."""
    accounts, follows = read_network(spark, data_dir)
    return rank_reports.get_top_ranked_accounts(
        pagerank.pagerank(follows, accounts), accounts, follows
    )


TOP_RANKED_ACCOUNTS_SQL = sql.build_statement(
    sql.ACCOUNT_GRAPH_CTE,
    sql.PAGERANK_CTE,
    """
    followed AS (
        SELECT dst AS id, count(DISTINCT src) AS followers FROM links WHERE src <> dst GROUP BY dst
    )""",
    """
    SELECT row_number() OVER (
               ORDER BY round(rank * (SELECT count(*) FROM accounts), 6) DESC, id
           )::INT AS position,
           id, rank, topic, coalesce(followers, 0) AS followers
    FROM ranks JOIN accounts USING (id) LEFT JOIN followed USING (id)
    QUALIFY position <= 100""",
)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's HITS hub (follower) and authority (followee) scores."""
    return hits.compute_hits(read_table(spark, data_dir, "follows"))


HUBS_AND_AUTHORITIES_SQL = sql.build_statement(
    sql.EDGES_CTE,
    sql.EDGE_IDS_CTE,
    """
    passes AS (
        SELECT 0 AS parity, src AS sender, dst AS receiver FROM edges
        UNION ALL SELECT 1, dst, src FROM edges
    ),
    scores AS (
        SELECT 0 AS half_step, id, 1::DOUBLE AS score FROM ids
        UNION ALL
        SELECT half_step + 1, receiver, sum(score) / sum(sum(score)) OVER ()
        FROM scores JOIN passes ON sender = id AND parity = half_step % 2
        WHERE half_step < 20 GROUP BY half_step, receiver
    )""",
    """
    SELECT id, sum(if(half_step = 20, score, 0)) AS hub,
           sum(if(half_step = 19, score, 0)) AS authority
    FROM scores GROUP BY id""",
)
