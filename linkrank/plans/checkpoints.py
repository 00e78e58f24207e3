"""Reliable checkpoints for intermediate results, written to the cluster's shared storage.

No checkpoint depends on a single executor, so jobs survive executor loss.
"""

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

METRICS_WAIT_SECONDS = 30.0
"""Timeout for observed metrics, since a busy application may drop their listener event."""

_checkpoint_scope: ContextVar[list[str] | None] = ContextVar(
    "checkpoint_scope", default=None
)

MeasuredFrame = tuple[DataFrame, dict[str, Any]]
"""A checkpointed DataFrame and its aggregate metric values, keyed by name."""


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="linkrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (paths := _checkpoint_scope.get()) is not None:
        paths.append(_get_checkpoint_path(checkpointed_df))
    return checkpointed_df


def _get_checkpoint_path(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[None]:
    """Track the checkpoints this thread writes inside the context and delete them on exit."""
    paths: list[str] = []
    token = _checkpoint_scope.set(paths)
    try:
        yield
    finally:
        _checkpoint_scope.reset(token)
        for path in paths:
            storage.delete_owned_dir(spark, path)


def checkpoint_and_measure(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint ``frame`` and evaluate the named aggregates over it in the same pass."""
    if not metrics:
        return checkpoint(frame), {}
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(frame.observe(observation, *metric_cols))
    return checkpointed_df, (
        observation.get
        if _wait_for_observation(observation)
        else checkpointed_df.agg(*metric_cols).first().asDict()
    )


def _wait_for_observation(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + METRICS_WAIT_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count its rows in the same pass."""
    checkpointed_df, metric_values = checkpoint_and_measure(frame, rows=F.count("*"))
    return checkpointed_df, metric_values["rows"]


class RollingCheckpoint:
    """A series of checkpoints that retains only the latest one."""

    def __init__(self) -> None:
        self._current: DataFrame | None = None

    def replace(self, frame: DataFrame, **metrics: Column) -> MeasuredFrame:
        """Checkpoint ``frame`` and compute ``metrics`` before deleting the previous checkpoint."""
        checkpointed_df, metric_values = checkpoint_and_measure(frame, **metrics)
        self.discard()
        self._current = checkpointed_df
        return checkpointed_df, metric_values

    def discard(self) -> None:
        """Unpersist the current checkpoint and delete its files."""
        if self._current is not None:
            path = _get_checkpoint_path(self._current)
            storage.delete_owned_dir(self._current.unpersist().sparkSession, path)
            self._current = None
