"""Queries that backfill the streaming jobs in micro-batches from the stored files and event log."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.checkpoints import new_work_dir
from linkrank.queries import sql
from linkrank.queries.staging import stage_source_files
from linkrank.sources.tables import read_table
from linkrank.streaming.adjacency_load import AdjacencyLoad
from linkrank.streaming.events import replay_events
from linkrank.streaming.follow_activity import (
    DailyFollowerChange,
    FollowBacks,
    FollowBursts,
)
from linkrank.streaming.follow_state import FollowState, TrendingRanks
from linkrank.streaming.new_triangles import NewTriangles

_NEW_FOLLOWS_CTE = f"""{sql.VALID_EVENTS_CTE},
new_follows AS (SELECT * FROM usable WHERE kind = 'follow' AND src <> dst)"""


def stream_adjacency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest adjacency files as they arrive and record per-file load statistics."""
    staging_dirs = stage_source_files(spark, data_dir, "adjacency_lines")
    return AdjacencyLoad(spark, staging_dirs.output).backfill(staging_dirs.source)


STREAM_ADJACENCY_LOAD_SQL = sql.build_statement(
    sql.PARSED_ADJACENCY_CTE,
    """
    SELECT file_name, count(*) - count(reason) AS valid_lines, count(reason) AS invalid_lines,
           sum(if(reason IS NULL, len(neighbors), 0))::BIGINT AS links,
           count(*) FILTER (reason IS NULL AND len(neighbors) = 0) AS dangling_lines,
           sum(if(reason IS NULL, rank, 0)) AS total_rank
    FROM parsed GROUP BY file_name""",
)


def stream_follow_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest follow state for each ``(src, dst)`` pair."""
    job = FollowState(spark, new_work_dir(spark, "follow-state"))
    return replay_events(read_table(spark, data_dir, "follow_events"), job)


STREAM_FOLLOW_STATE_SQL = sql.build_statement(
    sql.LATEST_EVENTS_CTE,
    """
    SELECT src, dst, kind = 'follow' AS active, event_time AS changed_at, event_id AS last_event_id
    FROM last_events""",
)


def stream_daily_follower_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily follows and unfollows per vertex, excluding events more than 24 hours late."""
    job = DailyFollowerChange(spark, new_work_dir(spark, "daily-change"))
    return replay_events(read_table(spark, data_dir, "follow_events"), job)


STREAM_DAILY_FOLLOWER_CHANGE_SQL = sql.build_statement(
    sql.VALID_EVENTS_CTE,
    f"""
    SELECT {sql.utc_date("event_time")} AS event_date, dst,
           count(*) FILTER (kind = 'follow') AS gained,
           count(*) FILTER (kind = 'unfollow') AS lost, gained - lost AS net
    FROM usable WHERE received_at <= event_time + INTERVAL 24 HOUR GROUP BY event_date, dst""",
)


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect follows that are reciprocated within three days."""
    job = FollowBacks(spark, new_work_dir(spark, "follow-backs"))
    return replay_events(read_table(spark, data_dir, "follow_events"), job)


STREAM_FOLLOW_BACKS_SQL = sql.build_statement(
    _NEW_FOLLOWS_CTE,
    """
    SELECT a.event_id, a.src, a.dst, a.event_time AS followed_at, min(b.event_time) AS answered_at
    FROM new_follows a JOIN new_follows b ON b.src = a.dst AND b.dst = a.src
    WHERE b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 72 HOUR
    GROUP BY ALL""",
)


def stream_follow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions of ten or more follows by one vertex, using a five-minute session gap."""
    job = FollowBursts(spark, new_work_dir(spark, "follow-bursts"))
    return replay_events(read_table(spark, data_dir, "follow_events"), job)


STREAM_FOLLOW_BURSTS_SQL = sql.build_statement(
    _NEW_FOLLOWS_CTE,
    """
    pauses AS (
        SELECT src, dst, event_time,
               event_time > lag(event_time) OVER (PARTITION BY src ORDER BY event_time)
                            + INTERVAL 5 MINUTE AS paused
        FROM new_follows
    ),
    runs AS (
        SELECT *, count(*) FILTER (paused) OVER (PARTITION BY src ORDER BY event_time) AS run
        FROM pauses
    )""",
    """
    SELECT src, min(event_time) AS started_at, max(event_time) AS ended_at,
           count(*) AS follow_count, count(DISTINCT dst) AS targets
    FROM runs GROUP BY src, run HAVING count(*) >= 10""",
)


def stream_new_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the triangles closed by adding incoming follow events to the stored graph."""
    follows = read_table(spark, data_dir, "follows")
    job = NewTriangles(spark, new_work_dir(spark, "new-triangles"), follows)
    return replay_events(read_table(spark, data_dir, "follow_events"), job)


STREAM_NEW_TRIANGLES_SQL = sql.build_statement(
    _NEW_FOLLOWS_CTE,
    """
    edges AS (
        SELECT src, dst, min(event_time) AS since
        FROM new_follows ANTI JOIN follows USING (src, dst) GROUP BY ALL
        UNION SELECT src, dst, NULL FROM follows WHERE src <> dst
    )""",
    sql.TIMED_CYCLES_CTE,
    "SELECT * FROM cycles WHERE closed_at IS NOT NULL",
)


def stream_pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh PageRank over the active follows in the event stream to find trending accounts."""
    job = TrendingRanks(spark, new_work_dir(spark, "trending-ranks"))
    return replay_events(read_table(spark, data_dir, "follow_events"), job)


STREAM_PAGERANK_REFRESH_SQL = sql.build_statement(
    sql.LATEST_EVENTS_CTE,
    "links AS (SELECT src, dst FROM last_events WHERE kind = 'follow')",
    sql.LINK_VERTICES_CTE,
    sql.PAGERANK_CTE,
    "SELECT id, rank FROM ranks",
)
