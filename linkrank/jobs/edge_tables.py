"""Jobs that maintain and repair edge tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.changes import apply_follow_events, get_latest_follows
from linkrank.operators.dead_ends import dangling_peel
from linkrank.operators.graph import get_induced_edges, route_dangling_to_sink
from linkrank.plans.checkpoints import checkpoint
from linkrank.sources.tables import SCHEMAS, write_table
from linkrank.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)

NETWORK_SINK_ID = -1
"""Sink vertex id for follower networks, where 0 is a valid account id."""


def get_edge_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the ``src, dst, followed_at`` table maintained by :func:`merge_follow_changes`."""
    return SnapshotTable(spark, path, SCHEMAS["follows"])


def merge_follow_changes(
    events: DataFrame, table: str, edges: DataFrame | None = None
) -> DataFrame:
    """Merge follow and unfollow events into an edge table and return the updated table.

    The merge is idempotent, and readers see the previous snapshot until the new one is committed.

    Args:
        edges: Initial follows used to seed the table if it does not exist yet.
    """
    edge_table = get_edge_table(events.sparkSession, table)
    if edges is not None and edge_table.latest_version() is None:
        edge_table.publish(get_latest_follows(edges))
    edge_table.publish(apply_follow_events(edge_table.read(), events))
    return edge_table.read()


def add_sink_edges(
    vertices: DataFrame, edges: DataFrame, output: str, sink_id: int = NETWORK_SINK_ID
) -> DataFrame:
    """Add an edge from each dangling vertex to the sink and write all edges as ``src, dst, added``.

    Logs a warning if ``sink_id`` is already used as a vertex id or an edge endpoint.
    """
    storage.require_absent(vertices.sparkSession, output)
    sink_refs = edges.filter(
        (F.col("src") == sink_id) | (F.col("dst") == sink_id)
    ).select("src")
    ref_count = sink_refs.union(
        vertices.filter(F.col("id") == sink_id).select("id")
    ).count()
    if ref_count:
        log.warning(
            "the sink id %d is already in use, on %d vertex or edge rows",
            sink_id,
            ref_count,
        )
    return write_table(route_dangling_to_sink(vertices, edges, sink_id), output)


def peel_dangling_vertices(edges: DataFrame, output: str) -> DataFrame:
    """Iteratively remove dangling vertices and write the edges of the remaining subgraph.

    The remaining subgraph leaks no rank mass. Returns ``removed_in`` for each vertex.
    """
    storage.require_absent(edges.sparkSession, output)
    removal_rounds = checkpoint(dangling_peel(edges))
    core_vertices = removal_rounds.filter(F.col("removed_in").isNull()).select("id")
    get_induced_edges(core_vertices, edges).select(*edges.columns).write.parquet(output)
    return removal_rounds
