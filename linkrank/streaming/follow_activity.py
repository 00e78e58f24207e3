"""Streaming reports on follow activity: daily follower changes, follow-backs and bursts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.times import shifted, utc_date
from linkrank.operators.activity import (
    FOLLOW_BACK_WINDOW,
    MIN_BURST_EVENTS,
    BURST_GAP,
    find_first_follow_backs,
    find_follow_bursts,
)
from linkrank.operators.changes import follow_events, is_valid_event
from linkrank.operators.graph import to_bidirectional_edges
from linkrank.plans.checkpoints import checkpoint, checkpoint_and_count
from linkrank.plans.skew import lookup
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versioned import AppendTable, HistoryTable, UpsertTable
from linkrank.streaming.events import FOLLOW_SCHEMA, EventLog, in_date_windows
from linkrank.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(hours=24)

_DAILY_COUNTS_SCHEMA = (
    "event_date DATE, dst BIGINT, gained BIGINT, lost BIGINT, net BIGINT"
)
_FOLLOW_BACKS_SCHEMA = "event_id BIGINT, src BIGINT, dst BIGINT, followed_at TIMESTAMP, answered_at TIMESTAMP"
_BURSTS_SCHEMA = "src BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, follow_count BIGINT, targets BIGINT"


class DailyFollowerChange(StreamJob):
    """Maintains ``event_date, dst, gained, lost, net``, recomputing the dates in each batch.

    Events received more than ``ALLOWED_LATENESS`` after their event time go to ``late_events``.
    Lateness depends on the event's own timestamps rather than a watermark, so the result is
    independent of batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._log = EventLog(spark, f"{folder}/events", SCHEMAS["follow_events"])
        self._counts = HistoryTable(
            spark, f"{folder}/counts", _DAILY_COUNTS_SCHEMA, "event_date"
        )
        self.late_events = AppendTable(
            spark, f"{folder}/late_events", SCHEMAS["follow_events"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events, batch_dates = self._log.add(
            batch.filter(is_valid_event()).distinct(), batch_id
        )
        is_late = F.col("received_at") > shifted("event_time", ALLOWED_LATENESS)
        self.late_events.append(new_events.filter(is_late), batch_id)
        gained, lost = (
            F.count_if(F.col("kind") == kind) for kind in ("follow", "unfollow")
        )
        daily_counts = (
            self._log.read(batch_id)
            .filter(in_date_windows(F.col("event_date"), batch_dates) & ~is_late)
            .groupBy("event_date", "dst")
            .agg(
                gained.alias("gained"), lost.alias("lost"), (gained - lost).alias("net")
            )
        )
        self._counts.replace(daily_counts, batch_dates)

    def result(self) -> DataFrame:
        return self._counts.read()


class FollowBacks(StreamJob):
    """Maintains ``event_id, src, dst, followed_at, answered_at`` for reciprocated follows.

    Only follow-backs within ``FOLLOW_BACK_WINDOW`` count. Each batch is matched against the logged
    events for the same pairs on the surrounding dates. A follow-back can therefore arrive before
    the original follow, and a late-arriving one can replace a match with a later event time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._log = EventLog(spark, f"{folder}/events", FOLLOW_SCHEMA)
        self._matches = UpsertTable(
            spark, f"{folder}/matches", _FOLLOW_BACKS_SCHEMA, ["event_id"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events, batch_dates = self._log.add(follow_events(batch), batch_id)
        window_days = math.ceil(FOLLOW_BACK_WINDOW / timedelta(days=1))
        window_events = self._log.read(batch_id).filter(
            in_date_windows(F.col("event_date"), batch_dates, window_days, window_days)
        )
        pairs = to_bidirectional_edges(new_events).select("src", "dst").distinct()
        follow_backs = find_first_follow_backs(
            lookup(window_events, pairs, ["src", "dst"], "semi")
        )
        # Only these follows can have a new follow-back, and all of their candidates were read.
        affected_follows = follow_backs.filter(
            in_date_windows(utc_date("followed_at"), batch_dates, before=window_days)
        )
        self._matches.upsert(
            affected_follows.filter(F.col("answered_at").isNotNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self._matches.read()


def _explode_by_day(
    df: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> DataFrame:
    """Explode each row into one row per ``event_date`` in its time range, padded by ``margin``."""
    bounds = shifted(start_col, -margin), shifted(end_col, margin)
    epoch_days = F.explode(
        F.sequence(*(F.unix_date(utc_date(bound)) for bound in bounds))
    )
    return df.withColumn("day", epoch_days).withColumn(
        "event_date", F.date_from_unix_date("day")
    )


class FollowBursts(StreamJob):
    """Maintains ``src, started_at, ended_at, follow_count, targets`` for every burst of follows.

    A source's bursts are recomputed around the dates on which it has new events, and no other dates
    are read. A late event can extend a burst or merge two, in which case stale rows are removed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._log = EventLog(spark, f"{folder}/events", FOLLOW_SCHEMA)
        self._bursts = UpsertTable(
            spark, f"{folder}/bursts", _BURSTS_SCHEMA, ["src", "started_at"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events, _ = self._log.add(follow_events(batch), batch_id)
        join_keys = ["src", "event_date"]
        affected_keys, affected_count = checkpoint_and_count(
            new_events.select(*join_keys).distinct()
        )

        def filter_to_affected_sources(bursts: DataFrame) -> DataFrame:
            return lookup(
                bursts,
                affected_keys.select("src").distinct(),
                "src",
                "semi",
                table_rows=affected_count,
            )

        def get_affected_bursts(bursts: DataFrame) -> DataFrame:
            overlapping = _explode_by_day(
                bursts, "started_at", "ended_at", BURST_GAP
            ).join(affected_keys, join_keys)
            return checkpoint(overlapping.select(*bursts.columns).distinct())

        stale_bursts = get_affected_bursts(
            self._bursts.read(before=batch_id, only=filter_to_affected_sources)
        )
        # A session too short to be stored as a burst cannot extend further from a new event.
        short_session_days = _explode_by_day(
            new_events, "event_time", "event_time", BURST_GAP * (MIN_BURST_EVENTS - 1)
        )
        stale_burst_days = _explode_by_day(
            stale_bursts, "started_at", "ended_at", timedelta(0)
        )
        required_keys, required_count = checkpoint_and_count(
            short_session_days.select(*join_keys)
            .union(stale_burst_days.select(*join_keys))
            .distinct()
        )
        required_dates = [
            row.event_date
            for row in required_keys.select("event_date").distinct().collect()
        ]
        logged_events = self._log.read(batch_id).filter(
            in_date_windows(F.col("event_date"), required_dates)
        )
        events = lookup(
            logged_events, required_keys, join_keys, "semi", table_rows=required_count
        )
        current_bursts = get_affected_bursts(find_follow_bursts(events))

        tombstones = stale_bursts.join(
            current_bursts, ["src", "started_at"], "anti"
        ).withColumn("deleted", F.lit(True))
        self._bursts.upsert(
            tombstones.unionByName(current_bursts.withColumn("deleted", F.lit(False))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._bursts.read()
