"""Run a fixed number of graph iterations as sparse block matrix-vector multiplications.

Vertices are hash-partitioned into blocks. Each block's edges and values remain arrays throughout,
so an iteration is a single shuffle of partial sums, with no per-vertex joins, sorts or rows.

Edges are partitioned by source, and the source block pre-aggregates its messages per target. Edges
of hot sources are partitioned by target instead, and the source value is sent to those blocks. In
a backward iteration the two edge types swap roles, so one layout supports both directions.
"""

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.loop import Loop
from linkrank.plans.skew import HotKeys

# Pickle by value so that task functions run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROW_WEIGHT = 4
"""Memory footprint of an edge while its block is being built, relative to a regular row."""

# Each iteration's shuffle files stay on disk until the next checkpoint.
_PASSES_PER_CHECKPOINT = 4

_MESSAGE_SCHEMA = "block INT, sender INT, data BINARY"


class BlockState(NamedTuple):
    """The state of a block before or after an iteration.

    Attributes:
        vectors: Rows with one entry per vertex: the values to send, or the final result.
        totals: Values that are summed across all blocks and passed to the next update.
        kept: Block-local state for the next update. Its final value is returned to the caller.
    """

    vectors: np.ndarray
    totals: Any = 0.0
    kept: Any = None


ColumnArrays = dict[str, np.ndarray]
InitFn = Callable[[ColumnArrays], BlockState]
UpdateFn = Callable[[ColumnArrays, int, BlockState], BlockState]


def _serialize_messages(sender: int, payloads: dict[int, Any]) -> pa.Table:
    data = [
        pickle.dumps(payload, pickle.HIGHEST_PROTOCOL) for payload in payloads.values()
    ]
    schema = pa.schema({"block": pa.int32(), "sender": pa.int32(), "data": pa.binary()})
    return pa.table([list(payloads), [sender] * len(data), data], schema=schema)


def _deserialize_messages(mail: pa.Table) -> dict[int, Any]:
    """Return payloads keyed by sender, sorted so that sums are deterministic on task retries."""
    serialized = dict(zip(mail["sender"].to_pylist(), mail["data"]))
    return {
        sender: pickle.loads(serialized[sender].as_buffer())
        for sender in sorted(serialized)
    }


def _downcast(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Fill nulls with 0 and downcast to uint8 or float32 if lossless, else return float64."""
    values = column.cast(pa.float64()).fill_null(0.0).to_numpy()
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in ("u1", "f4"):
            if np.array_equal(downcast := values.astype(dtype), values):
                return downcast
    return values.copy()


def _build_edge_index(
    edges: ColumnArrays, indices: np.ndarray, weights: list[str], blocks: int
) -> SimpleNamespace:
    """Build a CSR-style index of the edges at ``indices``, grouped by their local endpoint.

    ``near`` holds the local vertex ids and ``counts`` their edge counts. ``slots`` maps each edge
    to the position of its remote endpoint in ``far``, and ``bounds`` splits ``far`` by block.
    """
    indices = indices[np.argsort(edges["near"][indices])]
    local_ids, counts = np.unique(edges["near"][indices], return_counts=True)
    remote_ids, slots = np.unique(edges["far"][indices], return_inverse=True)
    peers = np.empty(len(remote_ids), np.min_scalar_type(blocks))
    peers[slots] = edges["peer"][indices]
    order = np.argsort(peers, kind="stable")
    inverse_order = np.empty(len(remote_ids), "i4")
    inverse_order[order] = np.arange(len(remote_ids))
    weight_arrays = [edges[name][indices] for name in weights]
    return SimpleNamespace(
        near=local_ids,
        counts=counts.astype("i4"),
        slots=inverse_order[slots],
        far=remote_ids[order],
        bounds=np.searchsorted(peers[order], np.arange(blocks + 1)),
        weights=[None if (array == 1).all() else array for array in weight_arrays],
    )


def _build_edge_block(
    weights: list[str], blocks: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Index a block's regular and hot edges, and send each block the ids they reference in it."""
    chunks = [
        {
            name: _downcast(batch[name]) if name in weights else np.array(batch[name])
            for name in batch.column_names
        }
        for batch in batches
        if batch.num_rows
    ]
    if not chunks:
        return
    edges = {
        name: np.concatenate([chunk.pop(name) for chunk in chunks])
        for name in list(chunks[0])
    }
    block_id = int(edges["block"][0])
    edge_indexes = [
        _build_edge_index(edges, np.flatnonzero(edges["hot"] == hot), weights, blocks)
        for hot in (0, 1)
    ]
    ids_by_peer = zip(
        *(
            np.split(vars(index).pop("far"), index.bounds[1:-1])
            for index in edge_indexes
        )
    )
    payloads = {
        peer: (ids, edge_indexes if peer == block_id else [])
        for peer, ids in enumerate(ids_by_peer)
    }
    yield from _serialize_messages(block_id, payloads).to_batches()


def _assemble_block(key: tuple, vertices: pa.Table, mail: pa.Table) -> pa.Table:
    """Index a block's vertices and replace the ids in its edges and routes with local positions."""
    block_id = key[0].as_py()
    payloads = _deserialize_messages(mail)
    edge_indexes = payloads[block_id][1] if block_id in payloads else []
    vertex_ids = vertices["id"].to_numpy()
    referenced_ids = [
        id_array for id_arrays, _ in payloads.values() for id_array in id_arrays
    ]
    ids = np.concatenate(
        [vertex_ids, *referenced_ids, *(index.near for index in edge_indexes)]
    )
    ids = np.sort(np.array(pa.array(ids).unique()))

    def get_positions(lookup_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(ids, lookup_ids).astype("i4")

    columns = {"id": ids}
    positions = get_positions(vertex_ids)
    for name in vertices.drop_columns(["id", "block"]).column_names:
        values = _downcast(vertices[name])
        columns[name] = np.zeros(len(ids), values.dtype)
        columns[name][positions] = values
    for index in edge_indexes:
        index.near = get_positions(index.near)
    routes = {
        peer: list(map(get_positions, id_arrays))
        for peer, (id_arrays, _) in payloads.items()
    }
    return _serialize_messages(
        block_id,
        {block_id: SimpleNamespace(columns=columns, kinds=edge_indexes, routes=routes)},
    )


def _apply_weights(values: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    return values if weights is None else np.where(weights == 0, 0.0, values) * weights


def _build_messages(
    block: SimpleNamespace, vectors: np.ndarray, backward: bool, blocks: int
) -> list[tuple]:
    """Build each peer's message: non-zero sums over local edges, and values for its own edges."""
    partial_sums = [[] for _ in range(blocks)]
    if block.kinds:
        index = block.kinds[backward]
        for vector, weights in zip(vectors, index.weights):
            contributions = _apply_weights(
                np.repeat(vector.take(index.near), index.counts), weights
            )
            for peer_sums, sums in zip(
                partial_sums,
                np.split(np.bincount(index.slots, contributions), index.bounds[1:]),
            ):
                is_nonzero = sums != 0
                peer_sums.append((np.packbits(is_nonzero), sums.compress(is_nonzero)))
    values = {
        peer: vectors.take(route[not backward], 1)
        for peer, route in block.routes.items()
    }
    return [
        (peer_sums, values.get(peer)) for peer, peer_sums in enumerate(partial_sums)
    ]


def _aggregate_messages(
    block: SimpleNamespace, messages: dict, backward: bool, num_vectors: int
) -> np.ndarray:
    """Sum, for each vertex, the ``messages`` that :func:`_build_messages` built in all blocks."""
    aggregated = np.zeros((num_vectors, len(block.columns["id"])))
    for peer, route in block.routes.items():
        targets = route[backward]
        for vector, (nonzero_mask, sums) in zip(aggregated, messages[peer][0]):
            nonzero_mask = np.unpackbits(nonzero_mask, count=len(targets)).view(bool)
            np.add.at(vector, targets.compress(nonzero_mask), sums.astype("f8"))
    if block.kinds:
        index = block.kinds[not backward]
        remote_values = np.concatenate(
            [values for _, values in messages.values()], axis=1
        )
        offsets = np.cumsum(index.counts) - index.counts
        for vector, values, weights in zip(aggregated, remote_values, index.weights):
            contributions = _apply_weights(values.take(index.slots), weights)
            vector[index.near] += np.add.reduceat(contributions, offsets)
    return aggregated


class BlockedGraph:
    """A graph whose edges and vertex columns are cached as arrays, one block per loop partition.

    Args:
        edges: Non-null ``src`` and ``dst`` columns of the same type, plus any weight columns.
        hot: Source ids with too many edges to fit in one block.
        weights: The edge weight column for each vector to send, or ``None`` if it is unweighted.
        vertices: Distinct ids of the same type, with numeric or boolean columns. Values default
            to 0 for nulls and for ids that appear only in ``edges``.
    """

    def __init__(
        self,
        loop: Loop,
        edges: DataFrame,
        hot: HotKeys,
        weights: Sequence[str | None] = (None,),
        vertices: DataFrame | None = None,
    ) -> None:
        self._loop, self._width = loop, len(weights)
        self._id_type = edges.schema["src"].dataType.simpleString()
        if vertices is None:
            vertices = edges.select(F.col("src").alias("id")).filter(F.lit(False))
        vertices = loop.adopt(vertices).withColumn("block", self._block_of("id"))
        messages = self._cut_edges(loop.adopt(edges), hot, weights)
        blocks = (
            self._grouped(vertices)
            .cogroup(self._grouped(messages))
            .applyInArrow(_assemble_block, _MESSAGE_SCHEMA)
        )
        blocks = blocks.repartitionById(loop.partitions, "block").sortWithinPartitions(
            "block"
        )
        self._blocks = loop.new_slot().replace(blocks)[0].persist()

    def _block_of(self, column: str) -> Column:
        return F.pmod(F.hash(column), self._loop.partitions)

    def _grouped(self, df: DataFrame):
        return df.repartitionById(self._loop.partitions, "block").groupBy("block")

    def _cut_edges(
        self, edges: DataFrame, hot: HotKeys, weights: Sequence
    ) -> DataFrame:
        weight_names = [f"weight_{index}" for index in range(len(weights))]
        weight_cols = (
            F.col(name).cast("double") if name else F.lit(1.0) for name in weights
        )
        block_edges = edges.select("src", "dst", hot.match("src"), *weight_cols)
        block_edges = block_edges.toDF("near", "far", "hot", *weight_names)
        if hot:
            # Merge duplicate edges so that a target has at most one edge per hot source.
            reversed_hot_edges = (
                block_edges.filter("hot")
                .groupBy("far", "near", "hot")
                .sum(*weight_names)
            )
            block_edges = block_edges.filter("NOT hot").union(reversed_hot_edges)
        block_edges = block_edges.repartitionById(
            self._loop.partitions, self._block_of("near")
        )
        block_edges = block_edges.withColumns(
            {"block": self._block_of("near"), "peer": self._block_of("far")}
        )
        return block_edges.mapInArrow(
            partial(_build_edge_block, weight_names, self._loop.partitions),
            _MESSAGE_SCHEMA,
        )

    def run(
        self,
        init_fn: InitFn,
        update_fn: UpdateFn,
        backward: Sequence[bool],
        output_cols: Sequence[str],
    ) -> tuple[DataFrame, list]:
        """Run the iterations and return the final vectors and each block's final ``kept`` value.

        Args:
            init_fn: Builds a block's initial state from its vertex columns.
            update_fn: Builds the next state from the columns, the 1-based iteration number and the
                previous state, which now holds the aggregated messages as ``vectors`` and the sum
                across blocks as ``totals``.
            backward: For each iteration, whether to traverse edges in reverse. Must not be empty.
            output_cols: Column names for the final vectors, which are returned alongside ``id``.
        """
        num_blocks = self._loop.partitions
        num_vectors = self._width
        num_iterations = len(backward)

        def build_stage(
            mail: DataFrame | None,
            iteration: int,
            should_receive: bool,
            should_send: bool,
        ) -> DataFrame:
            def process_block(block_table, inbox):
                if not block_table.num_rows:
                    return _serialize_messages(0, {})
                [(block_id, block)] = _deserialize_messages(block_table).items()
                if inbox is None:
                    state = init_fn(block.columns)
                elif should_receive:
                    received = _deserialize_messages(inbox)
                    messages = {
                        peer: message for peer, (message, _, _) in received.items()
                    }
                    aggregated = _aggregate_messages(
                        block, messages, backward[iteration - 1], num_vectors
                    )
                    totals = sum(total for _, total, _ in received.values())
                    state = update_fn(
                        block.columns,
                        iteration,
                        BlockState(aggregated, totals, received[block_id][2]),
                    )
                    del received, messages
                else:
                    state = BlockState(*_deserialize_messages(inbox)[block_id])
                if iteration == num_iterations:
                    return _serialize_messages(
                        block_id,
                        {
                            block_id: [block.columns["id"], *state.vectors],
                            None: state.kept,
                        },
                    )
                if not should_send:
                    return _serialize_messages(block_id, {block_id: tuple(state)})
                messages = _build_messages(
                    block, state.vectors, backward[iteration], num_blocks
                )
                payloads = {
                    peer: (message, state.totals, None)
                    for peer, message in enumerate(messages)
                }
                return _serialize_messages(
                    block_id,
                    {
                        **payloads,
                        block_id: (messages[block_id], state.totals, state.kept),
                    },
                )

            grouped_blocks = self._blocks.groupBy("block")
            if mail is None:
                return grouped_blocks.applyInArrow(
                    lambda block: process_block(block, None), _MESSAGE_SCHEMA
                )
            return grouped_blocks.cogroup(self._grouped(mail)).applyInArrow(
                process_block, _MESSAGE_SCHEMA
            )

        def deserialize_results(batches):
            for payload in (payload for batch in batches for payload in batch["data"]):
                if len((arrays := pickle.loads(payload.as_buffer()))[0]):
                    yield pa.record_batch(arrays, ["id", *output_cols])

        messages_df = None
        local_states_agg = F.collect_list(
            F.when(F.col("block").isNull(), F.col("data"))
        )
        for start in range(0, num_iterations, _PASSES_PER_CHECKPOINT):
            stop = min(start + _PASSES_PER_CHECKPOINT, num_iterations)
            for iteration in range(start, stop + 1):
                messages_df = build_stage(
                    messages_df,
                    iteration,
                    should_receive=iteration > start,
                    should_send=iteration < stop,
                )
            messages_df, metrics = self._loop.advance(
                messages_df, kept=local_states_agg
            )
        schema = ", ".join(
            [f"id {self._id_type}", *(f"`{name}` DOUBLE" for name in output_cols)]
        )
        result_df = messages_df.filter("block IS NOT NULL").mapInArrow(
            deserialize_results, schema
        )
        return result_df, [pickle.loads(data) for data in sorted(metrics["kept"])]
