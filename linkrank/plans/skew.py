"""Skew-aware joins for data where one join key holds a large share of the rows.

Adaptive query execution splits a skewed partition only if both join inputs come directly from a
shuffle, which is not the case for a degree table or a cached edge list. These joins detect hot keys
themselves. Their results are identical to those of a regular join.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from linkrank.plans.checkpoints import checkpoint, checkpoint_and_count

HOT_KEY_ROWS = 100_000
"""Row count above which a key is considered hot and is spread over several tasks."""

HOT_KEY_PAIRS = 1_000_000
"""Output row count above which a key is considered hot in a many-to-many join."""

BROADCAST_ROWS = 1_000_000
"""Maximum row count for broadcasting a narrow table."""

BROADCAST_BYTES = 64 << 20
"""Maximum total bytes of variable-width values, such as strings and arrays, in a broadcast."""

_MIN_HOT_KEY_LIMIT = 4096
_MIN_PARTITION_ROWS = 25_000
_LARGEST_PARTITION_ROWS = 16_000_000

JoinKeys = str | Sequence[str]


def _normalize_keys(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses the cores without tiny partitions or oversized sorts."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_PARTITION_ROWS)
    )
    return max(1, parallelism, math.ceil(rows / _LARGEST_PARTITION_ROWS))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_limit(spark: SparkSession) -> int:
    """Return the maximum number of hot keys. Any other key is smaller than an average partition."""
    return max(_MIN_HOT_KEY_LIMIT, _shuffle_partitions(spark))


@dataclass(frozen=True)
class HotKeys:
    """Up to :func:`hot_key_limit` skewed join keys, stored as hashes to support any key type."""

    hashes: tuple[int, ...] = ()
    types: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, on: JoinKeys, at_most: int | None = None) -> "HotKeys":
        """Detect hot keys by row count. A known per-key bound, ``at_most``, may skip the job."""
        return cls.from_counts(
            df.groupBy(*_normalize_keys(on)).count(), on, "count", at_most
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, on: JoinKeys, size: str, at_most: int | None = None
    ) -> "HotKeys":
        """Select the hot keys from precomputed per-key row counts in the column ``size``."""
        if at_most is not None and at_most <= HOT_KEY_ROWS:
            return cls()
        hot_counts = counts.filter(F.col(size) > HOT_KEY_ROWS).select(
            F.xxhash64(*_normalize_keys(on)), size
        )
        top_keys = hot_counts.orderBy(F.desc(size)).take(
            hot_key_limit(counts.sparkSession)
        )
        hashes = tuple(row[0] for row in top_keys)
        return cls(
            hashes, tuple(dict(counts.dtypes)[name] for name in _normalize_keys(on))
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self, on: JoinKeys) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        if not self:
            return F.lit(False)
        # Cast first: equal values have the same hash only if they have the same data type.
        columns = ", ".join(
            f"try_cast(`{name}` AS {dtype})"
            for name, dtype in zip(_normalize_keys(on), self.types)
        )
        return F.expr(
            f"xxhash64({columns}) IN ({', '.join(f'{key}L' for key in self.hashes)})"
        )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, as shown by ``explain("cost")``."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_auto_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold > 0 and estimated_bytes(table) <= threshold


def _variable_width_sizes(value: Column, kind: DataType) -> Iterator[Column]:
    """Yield a byte size expression for each variable-width field of ``value``."""
    if isinstance(kind, StructType):
        for field in kind:
            yield from _variable_width_sizes(value[field.name], field.dataType)
    elif isinstance(kind, (StringType, BinaryType)):
        yield F.octet_length(value)
    elif isinstance(kind, (ArrayType, MapType)):
        yield F.octet_length(F.to_json(value)) + 8 * F.size(value).cast("long")


def fits_broadcast(
    table: DataFrame, rows: int | None, variable_bytes: int | None = None
) -> bool:
    """Check the broadcast limits. May run a job to measure ``variable_bytes`` if it is omitted."""
    if rows is None or rows > BROADCAST_ROWS:
        return False
    if variable_bytes is None:
        sizes = [
            F.zeroifnull(F.sum(size))
            for size in _variable_width_sizes(F.struct("*"), table.schema)
        ]
        variable_bytes = sum(table.agg(*sizes).first()) if sizes and rows else 0
    return variable_bytes <= BROADCAST_BYTES


def find_join_hot_keys(rows: DataFrame, on: JoinKeys, *tables: DataFrame) -> HotKeys:
    """Return the hot keys of ``rows``, or an empty set if Spark auto-broadcasts all ``tables``."""
    return HotKeys() if all(map(_is_auto_broadcast, tables)) else HotKeys.of(rows, on)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    table_rows: int | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` with a lookup ``table`` that has at most one row per key.

    Rows with a hot key are not shuffled. They are broadcast-joined with the few matching table
    rows, which also works when they are all exact duplicates.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        hot: The hot keys of ``rows``, if already known. Otherwise a Spark job detects them.
        table_rows: The row count of a narrow ``table``. A small table is broadcast in full.
        table_bytes: The total bytes of the variable-width values in ``table``, if already known.
    """
    keys = _normalize_keys(on)
    if fits_broadcast(table, table_rows, table_bytes):
        return rows.join(F.broadcast(table), keys, how)
    if hot is None:
        hot = find_join_hot_keys(rows, keys, table)
    if not hot:
        return rows.join(table, keys, how)
    is_hot = hot.match(keys)
    shuffle_joined = rows.filter(~is_hot).join(table, keys, how)
    return shuffle_joined.union(
        rows.filter(is_hot).join(F.broadcast(table.filter(is_hot)), keys, how)
    )


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, *probe_keys: JoinKeys
) -> DataFrame:
    """Keep the ``rows`` that match ``keys`` on any of ``probe_keys``, plus some false positives.

    The keys are broadcast as a Bloom filter whose size is bounded regardless of the key count. This
    avoids shuffling ``rows`` and reduces the input of a subsequent exact join.
    """

    def hash_to_word_and_mask(on: JoinKeys) -> tuple[Column, Column]:
        # Cast first: equal values have the same hash only if they have the same data type.
        fields = zip(_normalize_keys(on), keys.schema)
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(field.dataType) for name, field in fields)
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.shiftrightunsigned(key_hash, 6) % max(BROADCAST_ROWS, 1), mask

    word_index, mask = hash_to_word_and_mask(keys.columns)
    bitmap = checkpoint(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    flagged = rows.withColumn("_passes", F.lit(False))
    for word_index, mask in map(hash_to_word_and_mask, probe_keys):
        might_match = F.col("_passes") | (F.col("_bits").bitwiseAND(mask) != 0)
        flagged = flagged.join(
            F.broadcast(bitmap), word_index == F.col("_word"), "left"
        )
        flagged = flagged.select(*rows.columns, might_match.alias("_passes"))
    return flagged.filter("_passes").drop("_passes")


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys, hot: HotKeys
) -> DataFrame:
    """Perform an inner :func:`lookup` that scans ``rows`` only once, which suits chained joins.

    Rows with a hot key are salted by input partition id, so they stay as spread out as the input.
    The matching table row is replicated for each salt value.
    """
    keys, is_hot = _normalize_keys(on), hot.match(on)
    if not hot:
        return rows.join(table, keys)
    num_salts = _shuffle_partitions(rows.sparkSession)
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    salts = F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0)))
    replicated = table.withColumn("_salt", salts)
    return (
        rows.withColumn("_salt", salt).join(replicated, [*keys, "_salt"]).drop("_salt")
    )


def balanced_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform a skew-aware, many-to-many inner join of two DataFrames of distinct rows.

    For a key with a large output, the side with more rows is salted and the other side is
    replicated for each salt value. Both inputs are scanned twice, so materialize them first.
    """
    keys = _normalize_keys(on)
    key_counts = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("left"))
        .join(right.groupBy(*keys).agg(F.count("*").alias("right")), keys)
        .withColumn("pairs", F.col("left").cast("double") * F.col("right"))
    )
    limit = hot_key_limit(left.sparkSession)
    num_salts = F.least(F.ceil(F.col("pairs") / HOT_KEY_PAIRS), F.lit(limit))
    hot_keys, hot_key_count = checkpoint_and_count(
        key_counts.filter(F.col("pairs") > HOT_KEY_PAIRS)
        .orderBy(F.desc("pairs"), *keys)
        .limit(limit)
        .select(
            *keys,
            num_salts.alias("_slices"),
            (key_counts.left >= key_counts.right).alias("_cut_left"),
        )
    )
    if not hot_key_count:
        return left.join(right, keys)

    def add_salt(df: DataFrame, should_split: Column) -> DataFrame:
        salt_count = F.coalesce("_slices", F.lit(1))
        row_salt = F.array(F.pmod(F.xxhash64(*df.columns), salt_count))
        salts = F.when(should_split, row_salt).otherwise(
            F.sequence(F.lit(0), salt_count - 1)
        )
        flagged = df.join(F.broadcast(hot_keys), keys, "left")
        return flagged.select(*df.columns, F.explode(salts).alias("_salt"))

    split_left = F.col("_cut_left")
    return (
        add_salt(left, split_left)
        .join(add_salt(right, ~split_left), [*keys, "_salt"])
        .drop("_salt")
    )
