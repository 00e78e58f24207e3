"""Sharding by Maglev consistent hashing, using a lookup table populated round-robin.

Based on Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer", 2016. Slot
counts differ by at most one between shards, and adding or removing a shard reassigns few of the
other shards' slots.
"""

import math
from collections.abc import Iterable
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm.batches import get_unused_column_name

DEFAULT_SLOTS = 65_537

MAX_SLOTS = 2_000_003
"""The maximum size of the broadcast lookup table, enough for 20,000 shards."""

_MIN_SLOTS_PER_SHARD = 100
_MAX_NAME_BYTES = 64


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def generate_shard_names(num_shards: int) -> list[str]:
    """Return the names ``shard-00000``, ``shard-00001`` and so on."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


class ShardTable:
    """A Maglev lookup table that maps each slot to a shard.

    Each shard's name is hashed to an offset and a stride that define its slot preference list. The
    list is a permutation of all slots because the table size is prime. Shards claim their most
    preferred free slot in round-robin order. The result does not depend on the order of the names.

    Args:
        slots: The table size, which must be prime. Defaults to the smallest prime that is at least
            ``DEFAULT_SLOTS`` and gives every shard 100 slots. Keep it fixed when adding or removing
            shards, or nearly all keys will be remapped.
    """

    def __init__(self, shard_names: Iterable[str], slots: int | None = None) -> None:
        names = sorted(set(shard_names))
        if not names or not all(
            0 < len(name.encode()) <= _MAX_NAME_BYTES for name in names
        ):
            raise ValueError(
                f"one or more shard names of 1 to {_MAX_NAME_BYTES} bytes are needed"
            )
        if slots is None:
            min_slots = max(DEFAULT_SLOTS, _MIN_SLOTS_PER_SHARD * len(names))
            slots = next(filter(_is_prime, count(min_slots)))
        if not (len(names) <= slots <= MAX_SLOTS and _is_prime(slots)):
            raise ValueError(
                f"the slots must be a prime from the shard count up to {MAX_SLOTS}"
            )

        next_slots = {name: xxh64_intdigest(name.encode(), 0) % slots for name in names}
        strides = {
            name: xxh64_intdigest(name.encode(), 1) % (slots - 1) + 1 for name in names
        }
        self.owners: list[str] = [""] * slots
        for name in islice(cycle(names), slots):
            while self.owners[next_slots[name]]:
                next_slots[name] = (next_slots[name] + strides[name]) % slots
            self.owners[next_slots[name]] = name


def assign_shards(
    df: DataFrame, shard_table: ShardTable, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``slot``, the key's hash modulo the table size, and the ``shard`` that slot maps to.

    The lookup table is broadcast, so there is no shuffle and each row costs one probe. Equal keys
    of the same type map to the same shard, including null keys and duplicate rows. Only the key
    column is inspected. Empty input gives empty output. Existing ``slot`` and ``shard`` columns are
    overwritten.
    """
    slot_column = get_unused_column_name(df, "table_slot")
    shard_column = get_unused_column_name(df, "table_shard")
    num_slots = len(shard_table.owners)
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({slot_column: range(num_slots), shard_column: shard_table.owners})
    )
    key_slot = F.pmod(F.xxhash64(key_column), F.lit(num_slots))
    joined_df = df.join(F.broadcast(lookup_df), key_slot == F.col(slot_column), "left")
    return joined_df.withColumns(
        {"slot": F.col(slot_column), "shard": F.col(shard_column)}
    ).drop(slot_column, shard_column)


def write_shards(
    df: DataFrame, shard_table: ShardTable, path: str, key_column: str = "doc_id"
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory and return the written table.

    Each shard is a ``shard=NAME`` partition of Parquet files. Spark splits a large shard across
    tasks and files by size, so a hot key makes its shard bigger without causing straggler tasks.
    """
    sharded_df = assign_shards(df, shard_table, key_column)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
