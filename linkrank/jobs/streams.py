"""Entry points for streaming jobs that watch a directory. Restarted jobs resume where they stopped."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.text import read_lines_stream
from linkrank.streaming.adjacency_load import AdjacencyLoad
from linkrank.streaming.events import read_events_stream
from linkrank.streaming.follow_activity import (
    DailyFollowerChange,
    FollowBacks,
    FollowBursts,
)
from linkrank.streaming.follow_state import FollowState, TrendingRanks
from linkrank.streaming.job import StreamJob
from linkrank.streaming.new_triangles import NewTriangles

EVENT_REPORTS = {
    "state": FollowState,
    "daily-change": DailyFollowerChange,
    "follow-backs": FollowBacks,
    "bursts": FollowBursts,
    "trending": TrendingRanks,
}


def _run_stream(job: StreamJob, stream: DataFrame, interval: str | None) -> None:
    if interval is None:
        job.drain(stream)
    else:
        job.start(stream, processingTime=interval).awaitTermination()


def stream_adjacency_files(
    spark: SparkSession,
    source: str,
    folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Incrementally load adjacency files from ``source`` into tables under ``folder``.

    With a trigger ``interval`` such as "1 minute", the job runs continuously. Otherwise it
    processes the available files and stops.
    """
    _run_stream(
        AdjacencyLoad(spark, folder),
        read_lines_stream(spark, source, files_per_batch),
        interval,
    )


def stream_follow_events(
    spark: SparkSession,
    report: str,
    source: str,
    folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Incrementally update a ``report`` under ``folder`` from the event files in ``source``.

    With a trigger ``interval`` such as "1 minute", the job runs continuously. Otherwise it
    processes the available files and stops.
    """
    _run_stream(
        EVENT_REPORTS[report](spark, folder),
        read_events_stream(spark, source, files_per_batch),
        interval,
    )


def stream_triangles(
    edges: DataFrame,
    source: str,
    folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    buckets: int | None = None,
) -> None:
    """Track the triangles that events in ``source`` close in ``edges``, writing to ``folder``.

    With a trigger ``interval`` such as "1 minute", the job runs continuously. Otherwise it
    processes the available files and stops. The first run partitions the graph into ``buckets``,
    by default one per million edges.
    """
    job = NewTriangles(edges.sparkSession, folder, edges, buckets)
    _run_stream(job, read_events_stream(job.spark, source, files_per_batch), interval)
