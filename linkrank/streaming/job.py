"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.plans.checkpoints import checkpoint_scope


class StreamJob(ABC):
    """A ``foreachBatch`` job that stores its tables and streaming checkpoint under one directory.

    Recreating the job on the same directory resumes it, and Spark may then replay the last batch.
    Replays are idempotent because every table commits a batch under its batch ID and state is read
    as it was before that batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch to the job's tables. Its DataFrame checkpoints are deleted afterwards."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def _process_and_clean_up(self, batch: DataFrame, batch_id: int) -> None:
        with checkpoint_scope(self.spark):
            self.process(batch, batch_id)

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start processing ``stream`` in the background, with ``trigger_options`` if given."""
        writer = stream.writeStream.foreachBatch(self._process_and_clean_up)
        writer = writer.option("checkpointLocation", f"{self.folder}/position")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all data currently available in ``stream``, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
