"""Versioned Parquet tables that remain readable after an interrupted write.

Each write goes to a new directory ``version=N/attempt=...`` and becomes visible only once its
commit marker exists. Data is never overwritten. Writes are idempotent: writing an already committed
version is a no-op, so a stream can use its batch ID as the version and safely replay a batch.
Concurrent writers to the same table are not supported.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank import storage
from linkrank.session import empty_frame

MERGED_VERSIONS = 16
"""Number of consecutive versions of an append-only table that are compacted into one."""

_COMMIT_MARKER = "_COMMITTED"
_COMPACTED_SUFFIX = "-compacted"


class _VersionedTable:
    """Base class implementing the commit protocol shared by all table types."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._partition_by = partition_by

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max(self._committed(), default=None)

    def _committed(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version to its relative directory, in ascending version order."""
        version_dirs = {}
        for marker in storage.find(
            self.spark, self.path, f"version=*/attempt=*/{_COMMIT_MARKER}"
        ):
            version = int(marker.split("/")[0].removeprefix("version="))
            if before is None or version < before:
                version_dirs[version] = marker.removesuffix(f"/{_COMMIT_MARKER}")
        return dict(sorted(version_dirs.items()))

    def _commit(
        self,
        df: DataFrame,
        version: int | None,
        tag: str = "",
        subfolders: Iterable[str] = (),
    ) -> str | None:
        """Write and commit ``df`` as ``version``, which defaults to the next version.

        Returns:
            The created directory, or ``None`` if the version was already committed.
        """
        committed = self._committed()
        if version is None:
            version = max(committed, default=-1) + 1
        if version in committed:
            return None
        version_dir = f"{self.path}/version={version}"
        attempt_dir = f"{version_dir}/attempt={uuid.uuid4().hex}{tag}"
        created_dir = (
            attempt_dir if storage.exists(self.spark, version_dir) else version_dir
        )
        df.select(*self._columns).write.parquet(
            attempt_dir, partitionBy=self._partition_by
        )
        for subfolder in subfolders:
            storage.make_dirs(self.spark, f"{attempt_dir}/{subfolder}")
        storage.touch(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}")
        return created_dir

    def _scan(self, relative_dirs: Iterable[str]) -> DataFrame:
        """Read the given directories, including the ``version`` and ``attempt`` columns."""
        schema = f"{self._schema}, version BIGINT, attempt STRING"
        paths = [f"{self.path}/{relative_dir}" for relative_dir in relative_dirs]
        if not paths:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int = 2
    ) -> None:
        """Initialize the table, retaining the last ``keep`` versions this instance publishes."""
        super().__init__(spark, path, schema)
        self._keep = keep
        self._published: list[str] = []

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as a new snapshot. Versions from earlier runs are never deleted."""
        created_dir = self._commit(df, version)
        if created_dir is not None:
            self._published.append(created_dir)
        while len(self._published) > self._keep:
            storage.delete_owned_dir(self.spark, self._published.pop(0))

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if none has been published."""
        return self._scan(list(self._committed().values())[-1:]).select(*self._columns)


class AppendTable(_VersionedTable):
    """An append-only table with tiered compaction.

    Each complete group of ``MERGED_VERSIONS`` consecutive versions is copied into a single version
    of a next-tier ``AppendTable``, which is read in place of the originals. Both the number of
    directories scanned and the number of copies of each row therefore grow only logarithmically
    with the number of versions.
    """

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append the rows of ``df`` and compact any complete groups of versions."""
        self._commit(df, version)
        committed = self._committed()
        group_sizes = Counter(v // MERGED_VERSIONS for v in self._unmerged(committed))
        for group in (
            group for group, size in group_sizes.items() if size == MERGED_VERSIONS
        ):
            group_df = self._scan(
                committed[group * MERGED_VERSIONS + i] for i in range(MERGED_VERSIONS)
            )
            rebalanced_df = group_df.hint(
                "rebalance", *filter(None, [self._partition_by])
            )
            self._coarser().append(rebalanced_df, group)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those from versions earlier than ``before``."""
        committed = self._committed(before)
        num_groups = (max(committed, default=0) + 1) // MERGED_VERSIONS
        uncompacted = self._unmerged(committed, num_groups)
        df = self._scan(uncompacted.values()).select(*self._columns)
        return (
            df
            if uncompacted == committed
            else df.union(self._coarser().read(num_groups))
        )

    def read_version(self, version: int) -> DataFrame:
        """Return the rows appended in the given version."""
        return self._scan([self._committed()[version]]).select(*self._columns)

    def _coarser(self) -> "AppendTable":
        return AppendTable(
            self.spark, f"{self.path}/merged", self._schema, self._partition_by
        )

    def _unmerged(
        self, dirs: dict[int, str], num_groups: int | None = None
    ) -> dict[int, str]:
        """Return the entries of ``dirs`` that have not been compacted into the next tier.

        If ``num_groups`` is given, only the first ``num_groups`` groups can count as compacted.
        """
        compacted = (
            self._coarser()._committed(num_groups)
            if len(dirs) >= MERGED_VERSIONS
            else {}
        )
        return {
            v: path for v, path in dirs.items() if v // MERGED_VERSIONS not in compacted
        }


class HistoryTable(_VersionedTable):
    """A date-partitioned table in which each version replaces entire partitions."""

    def replace(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Replace the partitions for ``dates`` with ``df``. Dates with no rows become empty."""
        self._commit(
            df, None, subfolders=[f"{self._partition_by}={day}" for day in dates]
        )

    def dates(self) -> list[date]:
        """Return the committed partition dates in ascending order."""
        return sorted(self._current())

    def read(self) -> DataFrame:
        """Return the rows from the latest version of each partition."""
        return self._scan(self._current().values()).select(*self._columns)

    def _current(self) -> dict[date, str]:
        """Map each date to its relative partition directory in the latest version that wrote it."""
        version_by_dir = {path: version for version, path in self._committed().items()}
        partition_dirs = storage.find(
            self.spark, self.path, f"version=*/attempt=*/{self._partition_by}=*"
        )
        committed_dirs = [
            path for path in partition_dirs if dirname(path) in version_by_dir
        ]
        committed_dirs.sort(key=lambda path: version_by_dir[dirname(path)])
        return {
            date.fromisoformat(path.rpartition("=")[2]): path for path in committed_dirs
        }


class UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per key, in which each version stores only changed rows.

    The cost of an upsert is proportional to the number of changed rows, and reads deduplicate by
    key. To bound read cost, one upsert in every ``compact_every`` writes the full compacted table
    instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = ("version",),
        compact_every: int = 16,
    ) -> None:
        """Keep the row with the highest ``precedence`` per ``key``, by default the last written."""
        super().__init__(spark, path, f"{schema}, deleted BOOLEAN")
        self._key = list(key)
        self._precedence = list(precedence)
        self._compact_every = compact_every

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or update rows. A row whose optional ``deleted`` flag is true deletes its key."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        live_dirs = self._live_folders(before=version)
        if len(live_dirs) < self._compact_every:
            self._commit(changes_df, version)
            return
        versioned_df = changes_df.select(
            *self._columns, F.lit(version).alias("version")
        )
        merged_df = self._winners(
            self._scan(live_dirs).drop("attempt").unionByName(versioned_df)
        )
        self._commit(merged_df, version, tag=_COMPACTED_SUFFIX)

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, or the table's state just before version ``before``.

        Args:
            only: Filters the stored rows by key before deduplication, to avoid merging other keys.
        """
        stored_df = self._scan(self._live_folders(before))
        return self._winners(stored_df if only is None else only(stored_df)).drop(
            "deleted"
        )

    def _live_folders(self, before: int | None) -> list[str]:
        dirs = list(self._committed(before).values())
        compacted_indices = [
            i for i, path in enumerate(dirs) if path.endswith(_COMPACTED_SUFFIX)
        ]
        return dirs[max(compacted_indices, default=0) :]

    def _winners(self, rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self._columns if name not in self._key + self._precedence
        ]
        latest_record = F.max(F.struct(*self._precedence, *value_cols)).alias("winner")
        deduplicated_df = (
            rows.groupBy(*self._key).agg(latest_record).select(*self._key, "winner.*")
        )
        return deduplicated_df.filter(~F.col("deleted")).select(*self._columns)
