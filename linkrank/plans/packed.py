"""Iterative sum aggregation over a large graph, using packed arrays instead of a row per message.

The source-to-target mapping never changes, so it is computed once per partition and stored as
array indices. An iteration then needs no per-edge lookups, and each partition sends a single array
of partial sums, without ids, to each target block.

Task functions are nested so that they are pickled by value and run on executors without this
package installed.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from linkrank.plans.loop import Loop
from linkrank.plans.skew import HotKeys

PACKED_FROM_MESSAGES = 10_000_000
"""Minimum messages per iteration to justify the overhead of packing and two Python stages."""

PACKED_ROW_WEIGHT = 2
"""Memory footprint of an edge while it is being packed, relative to a regular row."""


def should_pack_edges(edges: DataFrame, vertices: DataFrame, num_messages: int) -> bool:
    """Return whether the graph has long ids and enough messages per iteration to justify packing."""
    id_fields = edges.schema["src"], edges.schema["dst"], vertices.schema["id"]
    return num_messages >= PACKED_FROM_MESSAGES and all(
        field.dataType == LongType() for field in id_fields
    )


class PackedEdges:
    """Edges with ``LongType`` ids, cached as packed arrays for summing source values by target.

    Args:
        hot: Source ids whose edges remain regular rows, distributed evenly across tasks.
        weights: Maps each column to send to its edge weight column, or ``None`` if unweighted.
    """

    def __init__(
        self,
        loop: Loop,
        edges: DataFrame,
        hot: HotKeys,
        weights: Mapping[str, str | None],
    ) -> None:
        self._loop = loop
        self._hot = hot
        self._columns = list(weights)
        self._weights = {
            f"value_{index}": weight and f"weight_{index}"
            for index, weight in enumerate(weights.values())
        }
        weight_cols = [
            F.col(weight).cast("double").alias(name)
            for weight, name in zip(weights.values(), self._weights.values())
            if weight
        ]
        edges = loop.adopt(edges).select("src", "dst", *weight_cols)
        is_hot = hot.match("src")
        self._spread = loop.cached(edges.filter(is_hot)) if hot else None
        slot = loop.new_slot()
        packed_df, _ = slot.replace(self._packs(edges.filter(~is_hot)))
        self._outboxes = loop.cached(packed_df.drop("targets"), "id")
        self._inboxes = (
            loop.new_slot()
            .replace(self._by_block(self._addresses(packed_df)))[0]
            .persist()
        )
        slot.discard()

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._loop.partitions, "block").sortWithinPartitions(
            "block"
        )

    def _packs(self, edges: DataFrame) -> DataFrame:
        """Pack each partition into one row of source ids and one row per target block.

        Each row's ``id`` is one of the partition's source ids, which colocates it with its senders.
        """
        weight_names = list(filter(None, self._weights.values()))
        array_names = ["sources", "slots", "targets", *weight_names]
        fields = {
            "id": pa.int64(),
            "block": pa.int32(),
            **dict.fromkeys(array_names, pa.binary()),
        }

        def downcast_weights(weights):
            return (
                weights.astype("u1")
                if ((weights == 0) | (weights == 1)).all()
                else weights
            )

        def pack_partition(batches):
            if not (batches := [batch for batch in batches if batch.num_rows]):
                return
            edge_table = pa.Table.from_batches(batches)
            encoded_sources = edge_table["src"].combine_chunks().dictionary_encode()
            source_ids = encoded_sources.dictionary.to_numpy()
            source_indices = encoded_sources.indices.to_numpy()
            dst = edge_table["dst"].to_numpy()
            blocks = edge_table["block"].to_numpy()
            weights = {
                name: downcast_weights(edge_table[name].fill_null(0.0).to_numpy())
                for name in weight_names
            }

            def build_row(block, **arrays):
                packed = {name: array.tobytes() for name, array in arrays.items()}
                record = {"id": int(source_ids.min()), "block": block, **packed}
                return pa.RecordBatch.from_pylist([record], pa.schema(fields))

            yield build_row(None, sources=source_ids)
            order = np.argsort(
                blocks.astype(np.min_scalar_type(blocks.max())), kind="stable"
            )
            for block, edge_indices in enumerate(
                np.split(order, np.cumsum(np.bincount(blocks)))
            ):
                if len(edge_indices):
                    encoded_targets = pa.array(dst[edge_indices]).dictionary_encode()
                    yield build_row(
                        block,
                        sources=source_indices[edge_indices],
                        slots=encoded_targets.indices.to_numpy(),
                        targets=encoded_targets.dictionary.to_numpy(),
                        **{
                            name: weight[edge_indices]
                            for name, weight in weights.items()
                        },
                    )

        num_partitions = self._loop.partitions
        partitioned_df = edges.repartition(num_partitions, "src")
        partitioned_df = partitioned_df.withColumn(
            "block", F.pmod(F.hash("dst"), num_partitions)
        )
        schema = ", ".join(
            ["id BIGINT, block INT", *(f"{name} BINARY" for name in array_names)]
        )
        return partitioned_df.mapInArrow(pack_partition, schema)

    def _addresses(self, packed_df: DataFrame) -> DataFrame:
        """Build each block's routing table: its target ids and each source partition's indices."""

        def build_routing_table(target_table):
            targets = [
                np.frombuffer(ids.as_buffer(), "i8") for ids in target_table["targets"]
            ]
            encoded_targets = pa.array(np.concatenate(targets)).dictionary_encode()
            target_indices = np.split(
                encoded_targets.indices.to_numpy(),
                np.cumsum(list(map(len, targets)))[:-1],
            )
            arrays = [*target_indices, encoded_targets.dictionary.to_numpy()]
            return pa.table(
                {
                    "block": pa.repeat(target_table["block"][0], len(arrays)),
                    "feeder": [*target_table["id"].to_pylist(), None],
                    "slots": [array.tobytes() for array in arrays],
                }
            )

        targets_df = packed_df.filter("block IS NOT NULL").select(
            "block", "id", "targets"
        )
        grouped_blocks = self._by_block(targets_df).groupBy("block")
        return grouped_blocks.applyInArrow(
            build_routing_table, "block INT, feeder BIGINT, slots BINARY"
        )

    def _partial_sums(self, senders: DataFrame) -> DataFrame:
        """Compute the partial sums that each partition of ``senders`` sends to each block."""
        weights = self._weights
        fields = {"block": pa.int32(), "feeder": pa.int64(), "sums": pa.binary()}

        def compute_partial_sums(batches):
            packed_rows, sender_batches = {}, []
            for batch in batches:
                is_packed = batch["sources"].is_valid()
                packed_rows.update(
                    (row["block"], row) for row in batch.filter(is_packed).to_pylist()
                )
                sender_batches.append(
                    batch.select(["id", *weights]).filter(pc.invert(is_packed))
                )
            if not packed_rows:
                return
            sender_table = pa.Table.from_batches(sender_batches).combine_chunks()
            source_ids = pa.array(np.frombuffer(packed_rows.pop(None)["sources"], "i8"))
            sender_indices = pc.index_in(source_ids, value_set=sender_table["id"])
            values = {
                name: sender_table[name].take(sender_indices).fill_null(0.0).to_numpy()
                for name in weights
            }
            for block, row in packed_rows.items():
                source_indices, target_indices = (
                    np.frombuffer(row[name], "i4") for name in ("sources", "slots")
                )
                sums = []
                for name, weight in weights.items():
                    contributions = values[name].take(source_indices)
                    if weight:
                        dtype = "u1" if len(row[weight]) == len(contributions) else "f8"
                        edge_weights = np.frombuffer(row[weight], dtype)
                        contributions = (
                            np.where(edge_weights == 0, 0.0, contributions)
                            * edge_weights
                        )
                    sums.append(np.bincount(target_indices, contributions).tobytes())
                record = {"block": block, "feeder": row["id"], "sums": b"".join(sums)}
                yield pa.RecordBatch.from_pylist([record], pa.schema(fields))

        # Put senders first: after a packed row, Arrow would clear its large buffers for every small batch.
        senders = senders.repartition(self._loop.partitions, "id")
        combined_df = senders.unionByName(self._outboxes, allowMissingColumns=True)
        # Spark eliminates this shuffle when both sides of the union are partitioned by id.
        combined_df = combined_df.repartition(self._loop.partitions, "id")
        return combined_df.mapInArrow(
            compute_partial_sums, "block INT, feeder BIGINT, sums BINARY"
        )

    def _totals(self, partial_sums_df: DataFrame) -> DataFrame:
        """Merge the partial sums into one row per target."""
        value_names = list(self._weights)

        def merge_partial_sums(routing_table, sums_table):
            indices_by_partition = dict(
                zip(routing_table["feeder"].to_pylist(), routing_table["slots"])
            )
            sums_by_partition = dict(
                zip(sums_table["feeder"].to_pylist(), sums_table["sums"])
            )
            target_ids = np.frombuffer(indices_by_partition[None].as_buffer(), "i8")
            totals = np.zeros((len(value_names), len(target_ids)))
            for partition_key in sorted(sums_by_partition):
                target_indices = np.frombuffer(
                    indices_by_partition[partition_key].as_buffer(), "i4"
                )
                partial_sums = np.frombuffer(
                    sums_by_partition[partition_key].as_buffer(), "f8"
                ).reshape(len(value_names), -1)
                for total, partial_sum in zip(totals, partial_sums):
                    total[target_indices] += partial_sum
            return pa.table({"id": target_ids, **dict(zip(value_names, totals))})

        cogrouped_blocks = self._inboxes.groupBy("block").cogroup(
            self._by_block(partial_sums_df).groupBy("block")
        )
        schema = ", ".join(["id BIGINT", *(f"{name} DOUBLE" for name in value_names)])
        return cogrouped_blocks.applyInArrow(merge_partial_sums, schema)

    def sums(self, senders: DataFrame) -> DataFrame:
        """Sum each sent column by target ``id``. ``senders`` must have one row per id.

        Null values are ignored. A target that receives nothing may have a sum of 0, a null sum or
        no row at all.
        """
        value_cols = (F.col(name).cast("double") for name in self._columns)
        senders = (
            self._loop.adopt(senders)
            .select("id", *value_cols)
            .toDF("id", *self._weights)
        )
        totals_df = self._totals(self._partial_sums(senders))
        if self._spread is not None:
            hot_senders = F.broadcast(
                senders.filter(self._hot.match("id")).withColumnRenamed("id", "src")
            )
            weighted_exprs = (
                f"{name} * {weight or 1}" for name, weight in self._weights.items()
            )
            messages = totals_df.union(
                self._spread.join(hot_senders, "src").selectExpr("dst", *weighted_exprs)
            )
            totals_df = messages.groupBy("id").sum(*self._weights)
        return totals_df.toDF("id", *self._columns)
