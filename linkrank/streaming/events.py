"""Streaming source, replay helper and deduplicated log for follow events."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.times import utc_date
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versioned import AppendTable
from linkrank.streaming.job import StreamJob

FOLLOW_SCHEMA = "event_id BIGINT, src BIGINT, dst BIGINT, event_time TIMESTAMP"


def read_events_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream follow events from the Parquet files that land in ``path``."""
    reader = spark.readStream.schema(SCHEMAS["follow_events"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_events(events: DataFrame, job: StreamJob, num_chunks: int = 3) -> DataFrame:
    """Backfill a new ``job`` by replaying stored events in arrival order, and return its result.

    The events are written to the job's inbox directory in ``num_chunks`` chunks of roughly equal
    size. The stream starts and stops once per chunk, as it would under a scheduler.
    """
    inbox_dir = f"{job.folder}/inbox"
    arrival_micros = F.unix_micros("received_at")
    quantiles = [(i + 1) / num_chunks for i in range(num_chunks)]
    bounds = events.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0] or []
    chunk_index = sum(
        ((arrival_micros > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
    for i in range(num_chunks):
        events.filter(chunk_index == i).write.mode("append").parquet(inbox_dir)
        job.drain(read_events_stream(job.spark, inbox_dir))
    return job.result()


def in_date_windows(
    column: Column, dates: Iterable[date], before: int = 0, after: int = 0
) -> Column:
    """Match ``column`` against ``dates``, plus ``before`` days before and ``after`` days after."""
    window_dates = {
        day + timedelta(days=offset)
        for day in dates
        for offset in range(-before, after + 1)
    }
    return column.isin(sorted(window_dates))


class EventLog:
    """A deduplicated log of all events seen so far, partitioned by UTC ``event_date``.

    Duplicates share an event time, so a batch is only checked against the partitions for its dates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._table = AppendTable(
            spark, path, f"{schema}, event_date DATE", "event_date"
        )

    def add(self, events: DataFrame, batch_id: int) -> tuple[DataFrame, list[date]]:
        """Append the events that are not yet in the log. ``events`` must already be distinct.

        Returns the new events and all event dates in the batch.
        """
        dated_events = events.withColumn("event_date", utc_date("event_time"))
        batch_dates = [
            row.event_date
            for row in dated_events.select("event_date").distinct().collect()
        ]
        existing_events = self._table.read(before=batch_id).filter(
            in_date_windows(F.col("event_date"), batch_dates)
        )
        new_events = dated_events.join(
            existing_events.select("event_id"), "event_id", "anti"
        )
        self._table.append(new_events, batch_id)
        return self._table.read_version(batch_id), batch_dates

    def read(self, batch_id: int) -> DataFrame:
        """Read events up to and including ``batch_id``. Filter on ``event_date`` to prune files."""
        return self._table.read(before=batch_id + 1)
