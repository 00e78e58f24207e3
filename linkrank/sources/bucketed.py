"""An append-only, hash-bucketed table that uses partition pruning for key lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import checkpoint_and_count, checkpoint_and_measure
from linkrank.plans.skew import HotKeys, fits_broadcast, lookup, bloom_prefilter
from linkrank.sources.versioned import AppendTable


class BucketedTable:
    """A table partitioned by a hash of its integer ``keys``. ``buckets`` must never change.

    Writes are rebalanced, so the bucket of a hot key is split across several tasks and files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int,
    ) -> None:
        self._table = AppendTable(
            spark, path, f"{schema}, bucket BIGINT", partition_by="bucket"
        )
        key_hash = F.xxhash64(*(F.col(key).cast("bigint") for key in keys))
        self._bucket = F.pmod(key_hash, F.lit(buckets))

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` as ``version``. This is a no-op if the version already exists."""
        bucketed_rows = rows.withColumn("bucket", self._bucket)
        self._table.append(bucketed_rows.hint("rebalance", "bucket"), version)

    def read_version(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        return self._table.read_version(version).drop("bucket")

    def matching(
        self,
        lookup_keys: DataFrame,
        before: int,
        unique: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        """Semi-join the rows of versions earlier than ``before`` with ``lookup_keys``.

        Only the relevant buckets are scanned, and only once. A small ``lookup_keys`` is broadcast,
        so stored rows are not shuffled. Otherwise a Bloom filter prunes them before the shuffle.

        Args:
            lookup_keys: The rows to match on. Must include all of the table's key columns.
            unique: Whether the join key is unique within each version, which rules out hot keys.
            only: A filter predicate that all matching rows are known to satisfy.
        """
        lookup_keys, metrics = checkpoint_and_measure(
            lookup_keys.distinct(),
            rows=F.count("*"),
            buckets=F.collect_set(self._bucket),
        )
        candidates = self._table.read(before).filter(
            F.col("bucket").isin(metrics["buckets"])
        )
        if only is not None:
            candidates = candidates.filter(only)
        hot_keys = HotKeys()
        if not fits_broadcast(lookup_keys, metrics["rows"]):
            candidates = bloom_prefilter(candidates, lookup_keys, lookup_keys.columns)
            if not unique:
                candidates, row_count = checkpoint_and_count(candidates)
                hot_keys = HotKeys.of(
                    candidates, lookup_keys.columns, at_most=row_count
                )
        matched = lookup(
            candidates,
            lookup_keys,
            lookup_keys.columns,
            "semi",
            hot=hot_keys,
            table_rows=metrics["rows"],
        )
        return matched.drop("bucket")
