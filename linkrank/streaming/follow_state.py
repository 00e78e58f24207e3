"""Streaming jobs that maintain the current follow graph and its PageRank scores."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.changes import is_valid_event, get_latest_events
from linkrank.operators.pagerank import pagerank
from linkrank.plans.checkpoints import checkpoint
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versioned import AppendTable, SnapshotTable, UpsertTable
from linkrank.streaming.job import StreamJob

_STATE_SCHEMA = (
    "src BIGINT, dst BIGINT, active BOOLEAN, changed_at TIMESTAMP, last_event_id BIGINT"
)


class FollowState(StreamJob):
    """Maintains ``src, dst, active, changed_at, last_event_id`` from each pair's latest event.

    An older event never overwrites a newer one, regardless of arrival order. Events with an unknown
    kind or missing fields go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.state = UpsertTable(
            spark,
            f"{folder}/state",
            _STATE_SCHEMA,
            ["src", "dst"],
            ["changed_at", "last_event_id"],
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["follow_events"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.state.upsert(get_latest_events(batch), batch_id)
        self.quarantine.append(batch.filter(~is_valid_event()), batch_id)

    def result(self) -> DataFrame:
        return self.state.read()


class TrendingRanks(FollowState):
    """Extends ``FollowState`` to publish ``id, rank`` over the active follows after every batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ranks = SnapshotTable(spark, f"{folder}/ranks", "id BIGINT, rank DOUBLE")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        active_edges = (
            self.state.read(before=batch_id + 1).filter("active").select("src", "dst")
        )
        self.ranks.publish(pagerank(checkpoint(active_edges)), batch_id)

    def result(self) -> DataFrame:
        return self.ranks.read()
