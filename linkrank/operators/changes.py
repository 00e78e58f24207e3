"""Change processing for stored tables: merging follow events into edges, and diffing ranks.

Events have ``event_id, src, dst, kind, event_time``. Rows sharing an ``event_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import drop_null_edges


def is_valid_event() -> Column:
    """Return a never-null predicate for ``follow`` or ``unfollow`` events with ids and a time."""
    is_known_kind = F.coalesce(F.col("kind").isin("follow", "unfollow"), F.lit(False))
    is_complete = (
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & F.col("event_time").isNotNull()
    )
    return is_known_kind & is_complete


def follow_events(events: DataFrame) -> DataFrame:
    """Return distinct ``event_id, src, dst, event_time`` of valid follows, without self-follows."""
    follows = events.filter(
        is_valid_event() & (F.col("kind") == "follow") & (F.col("src") != F.col("dst"))
    )
    return follows.select("event_id", "src", "dst", "event_time").distinct()


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return ``src, dst, changed_at, last_event_id, active`` from each pair's latest valid event.

    Events are ordered by time and then id, so duplicates and arrival order do not matter.
    """
    event = F.struct(
        F.col("event_time").alias("changed_at"),
        F.col("event_id").alias("last_event_id"),
        (F.col("kind") == "follow").alias("active"),
    )
    latest = (
        events.filter(is_valid_event())
        .groupBy("src", "dst")
        .agg(F.max(event).alias("last"))
    )
    return latest.select("src", "dst", "last.*")


def get_latest_follows(follows: DataFrame) -> DataFrame:
    """Deduplicate follows to the latest ``src, dst, followed_at`` for each non-null pair."""
    by_pair = drop_null_edges(follows).groupBy("src", "dst")
    return by_pair.agg(F.max("followed_at").alias("followed_at"))


def apply_follow_events(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert follows into the edge table and delete unfollows.

    Each pair's latest event takes precedence, regardless of the stored ``followed_at``.
    """
    merged = edges.join(get_latest_events(events), ["src", "dst"], "full")
    return merged.filter(F.col("active").isNull() | F.col("active")).select(
        "src", "dst", F.coalesce("changed_at", "followed_at").alias("followed_at")
    )


def diff_ranks(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Return ``id, old_rank, new_rank`` and a ``change`` of inserted, updated or deleted."""
    before = old_ranks.select(
        "id", F.col("rank").alias("old_rank"), F.lit(True).alias("stored")
    )
    after = new_ranks.select(
        "id", F.col("rank").alias("new_rank"), F.lit(True).alias("fresh")
    )
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("fresh").isNull(), "deleted")
        .otherwise("updated")
    )
    joined = before.join(after, "id", "full")
    return joined.select("id", "old_rank", "new_rank", change_type.alias("change"))
