"""Temporal patterns in follow events: follow-backs and bursts of follows.

The input is deduplicated ``event_id, src, dst, event_time`` rows. Events are first grouped into
short time buckets, so that no single task has to sort all events of a hot account or pair.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.times import shifted, time_slot
from linkrank.plans.checkpoints import checkpoint_and_measure
from linkrank.plans.skew import HotKeys, lookup

FOLLOW_BACK_WINDOW = timedelta(hours=72)
BURST_GAP = timedelta(minutes=5)
MIN_BURST_EVENTS = 10

_FOLLOW_BACK_TIME_BUCKET = timedelta(seconds=5)


def find_first_follow_backs(
    follows: DataFrame, window: timedelta = FOLLOW_BACK_WINDOW
) -> DataFrame:
    """Return ``event_id, src, dst, followed_at, answered_at`` for every follow.

    ``answered_at`` is the time of the first strictly later follow in the reverse direction. It is
    null if there is none within ``window``.
    """
    event_time = F.col("event_time")
    is_low_to_high = F.col("src") < F.col("dst")
    events = follows.withColumns(
        {"low": F.least("src", "dst"), "high": F.greatest("src", "dst")}
    )
    timestamp_key = ["low", "high", "event_time"]
    bucket_key = ["low", "high", "slot"]
    # Aggregating by timestamp bounds the rows per bucket, regardless of the event count.
    by_timestamp = (
        events.groupBy(*timestamp_key)
        .agg(
            F.min(F.when(is_low_to_high, event_time)).alias("up"),
            F.min(F.when(~is_low_to_high, event_time)).alias("down"),
            F.count("*").alias("events"),
        )
        .withColumn("slot", time_slot(event_time, _FOLLOW_BACK_TIME_BUCKET))
    )
    # Both windows sort by descending time, so the preceding rows are the later ones.
    later_buckets, later_timestamps = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys, order_col in ((["low", "high"], "slot"), (bucket_key, "event_time"))
    )
    next_after_bucket = by_timestamp.groupBy(*bucket_key).agg(
        *(
            F.min(F.min(direction)).over(later_buckets).alias(f"next_{direction}")
            for direction in ("up", "down")
        )
    )
    next_follow_cols = (
        F.coalesce(F.min(direction).over(later_timestamps), f"next_{direction}").alias(
            f"next_{direction}"
        )
        for direction in ("up", "down")
    )
    next_follows, stats = checkpoint_and_measure(
        by_timestamp.join(next_after_bucket, bucket_key).select(
            *timestamp_key, "events", *next_follow_cols
        ),
        instants=F.count("*"),
        fullest=F.coalesce(F.max("events"), F.lit(0)),
    )
    hot_keys = HotKeys.from_counts(
        next_follows, timestamp_key, "events", stats["fullest"]
    )
    next_reverse_at = F.when(is_low_to_high, F.col("next_down")).otherwise(
        F.col("next_up")
    )
    follow_back_at = F.when(
        next_reverse_at <= shifted(event_time, window), next_reverse_at
    )
    return lookup(
        events, next_follows, timestamp_key, hot=hot_keys, table_rows=stats["instants"]
    ).select(
        "event_id",
        "src",
        "dst",
        event_time.alias("followed_at"),
        follow_back_at.alias("answered_at"),
    )


def find_follow_bursts(
    follows: DataFrame, gap: timedelta = BURST_GAP, min_events: int = MIN_BURST_EVENTS
) -> DataFrame:
    """Sessionize follows by source and keep the sessions with at least ``min_events`` events.

    Returns ``src, started_at, ended_at, follow_count, targets``. Inactivity longer than ``gap``
    ends a session. Buckets are ``gap`` wide, so the events in a bucket always share a session and
    only whole buckets need to be merged.
    """
    events = follows.withColumn("slot", time_slot("event_time", gap))
    bucket_key = ["src", "slot"]
    source_window = Window.partitionBy("src").orderBy("slot")
    burst_window = Window.partitionBy("src", "started_at")
    continues_burst = F.col("first") <= shifted(F.lag("last").over(source_window), gap)
    buckets, stats = checkpoint_and_measure(
        events.groupBy(*bucket_key)
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
        )
        .withColumn(
            "opening", F.when(~continues_burst.eqNullSafe(True), F.col("first"))
        )
        .withColumn("started_at", F.max("opening").over(source_window))
        .withColumns(
            {
                "ended_at": F.max("last").over(burst_window),
                "follow_count": F.sum("events").over(burst_window),
            }
        )
        .filter(F.col("follow_count") >= min_events),
        slots=F.count("*"),
        fullest=F.coalesce(F.max("events"), F.lit(0)),
    )
    hot_keys = HotKeys.from_counts(buckets, bucket_key, "events", stats["fullest"])
    return (
        lookup(events, buckets, bucket_key, hot=hot_keys, table_rows=stats["slots"])
        .groupBy("src", "started_at", "ended_at", "follow_count")
        .agg(F.count_distinct("dst").alias("targets"))
    )
