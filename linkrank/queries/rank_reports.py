"""Reports on the stored ranks and on the output of past ranking runs."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import loading
from linkrank.operators import propagation, rank_reports, rank_runs
from linkrank.plans.checkpoints import new_work_dir
from linkrank.queries import sql
from linkrank.queries.staging import new_job_paths
from linkrank.sources import rank_tuples
from linkrank.sources.tables import read_network, read_stored_ranks, read_table

_RUN_RANKS_CTE = rf"""
tuples AS (
    SELECT run_date, regexp_extract(line, '^\(([^,]*),(.*)\)$', 1) AS id_text,
           regexp_extract(line, '^\(([^,]*),(.*)\)$', 2) AS rank_text
    FROM rank_lines
),
parsed AS (
    SELECT run_date, {sql.parse_bigint("id_text")} AS id, {sql.parse_double("rank_text")} AS rank FROM tuples
),
history AS (
    SELECT run_date, id, max(rank) AS rank
    FROM parsed WHERE id <> 0 AND rank IS NOT NULL GROUP BY ALL
)"""


def rank_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored ranks of the members of the teleport sets."""
    teleport_sets = read_table(spark, data_dir, "teleport_sets")
    return rank_reports.lookup_rank(read_stored_ranks(spark, data_dir), teleport_sets)


RANK_LOOKUP_SQL = """
SELECT id, rank_value AS rank FROM stored_ranks SEMI JOIN teleport_sets USING (id)"""


def ranks_up_to_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ranks of ids up to 100 for inspection."""
    return rank_reports.ranks_up_to(read_stored_ranks(spark, data_dir))


RANKS_UP_TO_ID_SQL = "SELECT id, rank_value AS rank FROM stored_ranks WHERE id <= 100"


def total_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored ranks to check how well total rank is conserved."""
    return propagation.total_rank(read_stored_ranks(spark, data_dir))


TOTAL_RANK_SQL = "SELECT coalesce(sum(rank_value), 0) AS total_rank FROM stored_ranks"


def write_rank_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the non-null stored ranks as rank tuple files."""
    output_dir = new_work_dir(spark, "rank-tuples")
    rank_tuples.write_rank_tuples(
        read_stored_ranks(spark, data_dir).dropna(), output_dir
    )
    return rank_tuples.read_rank_tuples(spark, output_dir)


WRITE_RANK_TUPLES_SQL = """
SELECT id, rank_value AS rank FROM stored_ranks WHERE rank_value IS NOT NULL"""


def top_ranked_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten accounts per topic, with their shares of the topic's total stored rank."""
    accounts = read_table(spark, data_dir, "accounts")
    return rank_reports.get_top_ranked_per_topic(
        accounts, read_stored_ranks(spark, data_dir)
    )


TOP_RANKED_PER_TOPIC_SQL = """
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY rank_value DESC, id)::INT AS position,
       id, rank_value AS rank,
       rank_value / nullif(sum(rank_value) OVER (PARTITION BY topic), 0) AS topic_share
FROM accounts JOIN stored_ranks USING (id)
WHERE topic IS NOT NULL AND rank_value IS NOT NULL
QUALIFY position <= 10"""


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's median and upper rank quantiles without sorting its accounts."""
    accounts = read_table(spark, data_dir, "accounts")
    return rank_reports.compute_rank_quantiles(
        accounts, read_stored_ranks(spark, data_dir)
    )


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of stored rank across vertex percentiles."""
    return rank_reports.compute_rank_concentration(read_stored_ranks(spark, data_dir))


RANK_CONCENTRATION_SQL = sql.build_statement(
    """
    placed AS (
        SELECT rank_value,
               (row_number() OVER (ORDER BY rank_value DESC, id) - 1) * 100 // count(*) OVER () + 1
               AS bucket
        FROM stored_ranks WHERE rank_value IS NOT NULL
    )""",
    """
    SELECT bucket::INT AS percentile, count(*) AS vertices, min(rank_value) AS min_rank,
           max(rank_value) AS max_rank, sum(rank_value) AS total_rank,
           sum(total_rank) OVER (ORDER BY bucket) / nullif(sum(total_rank) OVER (), 0)
           AS cumulative_share
    FROM placed GROUP BY bucket""",
)


def rank_flow_between_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored rank that one iteration propagates, by source and destination topic."""
    ranks = read_stored_ranks(spark, data_dir)
    return rank_reports.compute_topic_rank_flow(*read_network(spark, data_dir), ranks)


RANK_FLOW_BETWEEN_TOPICS_SQL = sql.build_statement(
    """
    sent AS (
        SELECT topic AS src_topic, dst,
               coalesce(rank_value, 0) / count(*) OVER (PARTITION BY src) AS share
        FROM accounts LEFT JOIN stored_ranks USING (id) JOIN follows ON src = id
        WHERE dst IS NOT NULL
    )""",
    """
    SELECT src_topic, topic AS dst_topic, count(*) AS links, sum(share) AS flow
    FROM sent JOIN accounts ON id = dst GROUP BY ALL""",
)


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three followers that contribute the most rank to each vertex."""
    follows = read_table(spark, data_dir, "follows")
    return rank_reports.get_top_rank_contributors(
        follows, read_stored_ranks(spark, data_dir)
    )


TOP_RANK_CONTRIBUTORS_SQL = sql.build_statement(
    """
    sent AS (
        SELECT src, dst,
               count(*) / sum(count(*)) OVER (PARTITION BY src) * rank_value AS contribution
        FROM follows JOIN stored_ranks ON id = src
        WHERE dst IS NOT NULL AND rank_value > 0 GROUP BY src, dst, rank_value
    )""",
    """
    SELECT dst,
           row_number() OVER (PARTITION BY dst ORDER BY contribution DESC, src)::INT AS position,
           src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS share
    FROM sent QUALIFY position <= 3""",
)


def rank_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rank files of past runs into a single history table."""
    paths = new_job_paths(spark, "rank-runs")
    rank_tuples.write_run_files(read_table(spark, data_dir, "rank_lines"), paths.source)
    return loading.load_rank_runs(spark, *paths)


RANK_FILE_LOAD_SQL = sql.build_statement(_RUN_RANKS_CTE, "SELECT * FROM history")


def rank_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ranks of each past run sum to one."""
    return rank_runs.compute_run_totals(
        rank_tuples.parse_rank_tuples(read_table(spark, data_dir, "rank_lines"))
    )


RANK_RUN_TOTALS_SQL = sql.build_statement(
    _RUN_RANKS_CTE,
    """
    runs AS (
        SELECT run_date, count(*) FILTER (id IS NULL OR rank IS NULL) AS invalid_lines
        FROM parsed GROUP BY run_date
    )""",
    """
    SELECT run_date, invalid_lines, count(id) AS vertices, coalesce(sum(rank), 0) AS total_rank,
           abs(total_rank - 1) <= 1e-9 AS conserved
    FROM runs LEFT JOIN history USING (run_date) GROUP BY run_date, invalid_lines""",
)


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position changes between consecutive runs, including added and removed vertices."""
    parsed_lines = rank_tuples.parse_rank_tuples(
        read_table(spark, data_dir, "rank_lines")
    )
    return rank_runs.compute_position_changes(rank_runs.get_run_ranks(parsed_lines))


RANK_MOVERS_SQL = sql.build_statement(
    _RUN_RANKS_CTE,
    """
    placed AS (
        SELECT dense_rank() OVER (ORDER BY run_date) AS run, run_date, id,
               rank() OVER (PARTITION BY run_date ORDER BY rank DESC) AS place
        FROM history
    )""",
    """
    SELECT run_date, id, old_position, new_position, old_position - new_position AS climb
    FROM (SELECT run + 1 AS run, id, place AS old_position FROM placed)
    FULL JOIN (SELECT run, id, place AS new_position FROM placed) USING (run, id)
    JOIN (SELECT DISTINCT run, run_date FROM placed WHERE run > 1) USING (run)""",
)
