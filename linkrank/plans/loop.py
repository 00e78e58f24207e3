"""Utilities for iterative message-passing algorithms over a fixed set of edges.

Edges are shuffled only once. The vertex state preserves its hash partitioning across checkpoints,
so each iteration shuffles only its pre-aggregated messages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import MeasuredFrame, RollingCheckpoint
from linkrank.plans.skew import HotKeys, estimated_bytes, partitions_for
from linkrank.session import clone_session, bind_to_session

_LOOP_SETTINGS = {
    # A checkpoint preserves its partitioning only if it was planned with AQE disabled.
    "spark.sql.adaptive.enabled": "false",
    # Size estimates for iterated joins are unreliable and must not trigger a broadcast join.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Generate identical code for identical stages so that it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Inferred constraints would accumulate across checkpoints and slow down planning.
    "spark.sql.constraintPropagation.enabled": "false",
    # Free executor disk space: shuffle files are not needed once an iteration is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# A checkpoint inherits its plan's size estimate, and joins multiply estimates. If unbounded, the
# estimate can reach millions of digits and stall planning. Caching resets it to the actual size.
_MAX_SIZE_ESTIMATE = 10**300


@dataclass(frozen=True)
class PartitionedEdges:
    """Cached edges partitioned by source. Edges of hot sources are spread evenly to avoid skew."""

    keys: list[str]
    ordinary: DataFrame
    hot: HotKeys
    spread: DataFrame | None

    def send(
        self, senders: DataFrame, hot_senders: DataFrame | None = None
    ) -> DataFrame:
        """Join ``senders`` to their outgoing edges and return one message per edge.

        The result contains the sender and edge columns, with the destination vertex as ``id``.

        Args:
            senders: The source vertices, with one row per ``id``.
            hot_senders: The rows of ``senders`` with a hot id, if available without a scan.
        """
        messages = self.ordinary.join(senders.withColumnRenamed("id", "src"), self.keys)
        if self.spread is not None:
            if hot_senders is None:
                hot_senders = senders.filter(self.hot.match("id"))
            hot_senders = F.broadcast(hot_senders.withColumnRenamed("id", "src"))
            messages = messages.union(self.spread.join(hot_senders, self.keys))
        return messages.withColumnRenamed("dst", "id")


class Loop:
    """Manages the cached edges and checkpointed state of an iterative computation.

    Iterations run in an isolated session whose partition count is sized for ``rows``, the row count
    of the largest table. Use it as a context manager and return results through :meth:`result`.
    """

    def __init__(self, spark: SparkSession, rows: int) -> None:
        self.partitions = partitions_for(spark, rows)
        self._caller = spark
        self._session = clone_session(
            spark,
            {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(self.partitions)},
        )
        self._state = RollingCheckpoint()
        self._tables: list[RollingCheckpoint] = []
        self._estimate = 0

    def __enter__(self) -> "Loop":
        return self

    def __exit__(self, *exc_info) -> None:
        for slot in self._tables:
            slot.discard()

    def adopt(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the loop's session."""
        return bind_to_session(self._session, df)

    def cached(self, df: DataFrame, *keys: str) -> DataFrame:
        """Cache ``df`` until the loop exits, partitioned and sorted by ``keys``.

        Without keys, rows are distributed round-robin. The cache is backed by a checkpoint, so
        partitions lost with an executor are reloaded without another shuffle.
        """
        partitioned_df = self.adopt(df).repartition(self.partitions, *keys)
        if keys:
            partitioned_df = partitioned_df.sortWithinPartitions(*keys)
        checkpointed_df, _ = self.new_slot().replace(partitioned_df)
        return checkpointed_df.persist()

    def pin(
        self, edges: DataFrame, hot_keys: HotKeys, extra_keys: Sequence[str] = ()
    ) -> PartitionedEdges:
        """Partition and cache ``edges``. ``extra_keys`` lists additional vertex key columns."""
        keys = [*extra_keys, "src"]
        is_hot = hot_keys.match("src")
        regular_edges = self.cached(edges.filter(~is_hot), *keys)
        return PartitionedEdges(
            keys,
            regular_edges,
            hot_keys,
            self.cached(edges.filter(is_hot)) if hot_keys else None,
        )

    def advance(self, state: DataFrame, **metrics: Column) -> MeasuredFrame:
        """Checkpoint the next state and compute ``metrics``, invalidating the previous state."""
        return self.store(self._state, state, **metrics)

    def keep(self, state: DataFrame, **metrics: Column) -> MeasuredFrame:
        """Checkpoint ``state`` like :meth:`advance`, but retain it until the loop exits."""
        return self.store(self.new_slot(), state, **metrics)

    def new_slot(self) -> RollingCheckpoint:
        """Create a rolling checkpoint that is discarded when the loop exits."""
        self._tables.append(RollingCheckpoint())
        return self._tables[-1]

    def store(
        self, slot: RollingCheckpoint, state: DataFrame, **metrics: Column
    ) -> MeasuredFrame:
        """Replace the checkpoint in ``slot`` with ``state`` and compute ``metrics``."""
        state = self.adopt(state)
        if self._estimate < _MAX_SIZE_ESTIMATE:
            checkpointed_df, metric_values = slot.replace(state, **metrics)
        else:
            try:
                checkpointed_df, metric_values = slot.replace(
                    state.persist().select("*"), **metrics
                )
            finally:
                state.unpersist()
        self._estimate = estimated_bytes(checkpointed_df)
        return checkpointed_df, metric_values

    def result(self, df: DataFrame) -> DataFrame:
        """Bind a DataFrame derived from the final state to the caller's session."""
        return bind_to_session(self._caller, df)


def with_bounded_partitions(df: DataFrame, row_weight: int) -> DataFrame:
    """Bind ``df`` to an isolated session whose scan and shuffle parallelism scales with its size.

    Args:
        row_weight: Memory footprint of each row within a task, relative to a regular row.
    """
    spark = df.sparkSession
    num_partitions = str(partitions_for(spark, df.count() * row_weight))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        # AQE coalesces by compressed size, which is a poor predictor of hash table size.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return bind_to_session(clone_session(spark, settings), df)


def aggregate_messages(
    state: DataFrame,
    messages: DataFrame,
    *agg_exprs: Column,
    keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Aggregate ``messages`` per vertex and left join to ``state``, with nulls where none match."""
    aggregated_df = messages.groupBy(*keys).agg(*agg_exprs)
    return state.join(aggregated_df, list(keys), "left")


class SparseState:
    """Incrementally checkpointed state for long loops where most iterations change few rows.

    Each iteration writes only the delta from the last full snapshot. A new snapshot is taken when
    the cumulative delta rows would reach the snapshot's row count, so the cost of a long
    convergence tail is roughly proportional to the rows it changes.

    Args:
        initial: One row per key. Iterations update rows but never insert or delete them.
        is_active: Predicate for rows with messages to send. An iteration must change all of them.

    Attributes:
        rows: The current state.
        active, active_count: The active rows and their count.
    """

    def __init__(
        self,
        loop: Loop,
        initial: DataFrame,
        is_active: Column,
        keys: Sequence[str] = ("id",),
    ) -> None:
        self._loop = loop
        self._is_active = is_active
        self._keys = list(keys)
        self._values = initial.drop(*keys).columns
        self._full_slot = loop.new_slot()
        self._changes_slot = loop.new_slot()
        partitioned_df = loop.adopt(initial).repartition(loop.partitions, *keys)
        self._write_in_full(partitioned_df.sortWithinPartitions(*keys))

    def _write(self, slot: RollingCheckpoint, rows: DataFrame) -> tuple[DataFrame, int]:
        active_count = F.count_if(self._is_active)
        checkpointed_df, metric_values = self._loop.store(
            slot, rows, rows=F.count("*"), active=active_count
        )
        self.active, self.active_count = (
            checkpointed_df.filter(self._is_active),
            metric_values["active"],
        )
        return checkpointed_df, metric_values["rows"]

    def _write_in_full(self, rows: DataFrame) -> None:
        self._full, self._allowance = self._write(self._full_slot, rows)
        self._changes_slot.discard()
        self._changed = 0
        self._marked = self._full.withColumn("_differs", F.lit(False))

    def _write_changes(self, rows: DataFrame) -> None:
        changes_df, self._changed = self._write(self._changes_slot, rows)
        self._allowance -= self._changed
        updates_df = changes_df.select(
            *self._keys, F.struct(*self._values).alias("_newer")
        )
        is_changed = F.col("_newer").isNotNull()
        merged_cols = {
            name: F.when(is_changed, F.col("_newer")[name]).otherwise(F.col(name))
            for name in self._values
        }
        joined_df = self._full.join(updates_df, self._keys, "left")
        self._marked = joined_df.withColumns(
            {**merged_cols, "_differs": is_changed}
        ).drop("_newer")

    @property
    def rows(self) -> DataFrame:
        return self._marked.drop("_differs")

    def step(
        self,
        messages: DataFrame,
        agg_exprs: Sequence[Column],
        updates: Mapping[str, Column],
    ) -> None:
        """Add ``agg_exprs`` via :func:`aggregate_messages`, then apply ``updates`` to all rows."""
        new_values = F.struct(*updates.values())
        old_values = F.struct(*updates)
        is_changed = F.col("_differs") | ~new_values.eqNullSafe(old_values)
        joined_df = aggregate_messages(
            self._marked, messages, *agg_exprs, keys=self._keys
        )
        updated_df = joined_df.withColumns({**updates, "_differs": is_changed})
        if self._allowance > self._changed:
            self._write_changes(
                updated_df.filter("_differs").select(*self._keys, *self._values)
            )
        else:
            self._write_in_full(updated_df.select(*self._keys, *self._values))

    def result(self) -> DataFrame:
        """Return the current state in the caller's session, checkpointed to outlive the loop."""
        return self._loop.result(self._loop.advance(self.rows)[0])
