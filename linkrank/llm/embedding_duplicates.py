"""Detect near-duplicate embeddings with an exact cosine similarity join using cover trees.

Spark handles the top-level partitioning. Exact duplicates are removed, and each group's vectors
are partitioned into Voronoi cells around sampled landmarks. A vector is also replicated to every
higher-numbered cell whose boundary is within the search radius. Cells are split into blocks of
bounded size, and each task joins a pair of blocks (a tile) by dual-tree traversal. A task returns a
neighbour count and at most one edge per vector, so the matching pairs are never materialised.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_matrix, lengths_to_offsets, concat_ranges
from linkrank.llm.batches import share
from linkrank.llm.copies import (
    DuplicateClusters,
    GroupSummary,
    DistinctRecords,
    fingerprint,
)
from linkrank.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    normalize_vectors,
    find_similar_node_pairs,
)
from linkrank.plans.checkpoints import checkpoint

MAX_LANDMARK_VALUES = 4_000_000
"""Maximum total elements across landmark vectors. Beyond this, cells grow and have more blocks."""


def _sample_landmarks(
    points_df: DataFrame, num_points: int, cell_rows: int
) -> dict[bytes, np.ndarray]:
    """Sample about one in ``cell_rows`` points and return their unit vectors, keyed by space."""
    dimension = points_df.agg(F.max(F.size("vector"))).first()[0] or 1
    max_landmarks = max(MAX_LANDMARK_VALUES // max(dimension, 64), 1)
    hash_bucket = F.pmod(
        F.xxhash64("fingerprint"), F.lit(max(cell_rows, num_points // max_landmarks))
    )
    sample = (
        points_df.filter(hash_bucket == 0)
        .orderBy("fingerprint")
        .limit(max_landmarks)
        .toArrow()
    )
    vectors_by_space = defaultdict(list)
    for space, vector in zip(sample["space"].to_pylist(), sample["vector"].to_numpy()):
        vectors_by_space[space].append(vector)
    return {
        space: normalize_vectors(np.stack(vectors))
        for space, vectors in vectors_by_space.items()
    }


def _find_candidate_cells(
    points: np.ndarray, landmarks: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each point's primary cell and later cells that may hold a point within ``radius``."""
    similarities = points @ landmarks.T
    primary_cells = similarities.argmax(axis=1)
    # The similarity margin between the nearest landmark and another one, divided by the distance
    # between them, is the distance from the point to the hyperplane separating their cells.
    margins = similarities.max(axis=1, keepdims=True) - similarities
    is_candidate = (
        margins
        <= radius * cosine_to_distance(landmarks[primary_cells] @ landmarks.T)
        + DISTANCE_TOLERANCE
    )
    return [
        cell + np.flatnonzero(mask[cell:])
        for cell, mask in zip(primary_cells, is_candidate)
    ]


def _assign_cells(
    points_df: DataFrame, num_points: int, radius: float, cell_rows: int
) -> Column:
    """Return a column of each point's candidate cells, primary cell first.

    A space with no landmarks is treated as a single cell.
    """
    broadcast_landmarks = share(
        points_df.sparkSession, _sample_landmarks(points_df, num_points, cell_rows)
    )

    @F.arrow_udf("array<bigint>")
    def assign_cells_udf(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        cells = [[0]] * len(spaces)
        rows_by_space = defaultdict(list)
        for row, space in enumerate(spaces.to_pylist()):
            rows_by_space[space].append(row)
        for space in rows_by_space.keys() & broadcast_landmarks.value.keys():
            landmarks = broadcast_landmarks.value[space]
            rows = rows_by_space[space]
            for batch in np.array_split(
                rows, 1 + len(rows) * len(landmarks) // 1_000_000
            ):
                batch_cells = _find_candidate_cells(
                    normalize_vectors(to_matrix(vectors.take(batch))), landmarks, radius
                )
                for row, candidate_cells in zip(batch, batch_cells):
                    cells[row] = candidate_cells
        return pa.array(cells, pa.list_(pa.int64()))

    return assign_cells_udf("space", "vector")


def _tiles(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Emit one row per point for each block pair (``low``, ``high``) it belongs to.

    A cell's primary points go in its first blocks, and replicas from other cells go in the rest.
    Replicas are not compared with each other, because a pair is compared only in the
    higher-numbered of its two primary cells.
    """
    cell_points_df = assigned_df.select(
        "*", F.posexplode("cells").alias("visit", "number")
    ).select(
        "node",
        "copies",
        "vector",
        F.struct("space", "number").alias("cell"),
        (F.col("visit") == 0).alias("resides"),
    )
    is_primary = F.col("resides")
    block_counts = GroupSummary(
        cell_points_df,
        "cell",
        F.ceil(F.count_if(is_primary) / block_rows).alias("homes"),
        F.ceil(F.count_if(~is_primary) / block_rows).alias("lodgings"),
    )
    node_hash = F.xxhash64("node")
    num_primary_blocks = F.col("homes")
    block = F.when(is_primary, F.pmod(node_hash, num_primary_blocks)).otherwise(
        num_primary_blocks + F.pmod(node_hash, "lodgings")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        num_primary_blocks + F.when(is_primary, F.col("lodgings")).otherwise(0) - 1,
    )
    return (
        block_counts.attach(cell_points_df, "homes", "lodgings")
        .filter(num_primary_blocks > 0)
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("cell", "low", "high", "block", "node", "copies", "vector")
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


class _TileBlock:
    """Cover tree over the given ``rows`` of a tile, with a running link count per tree node."""

    def __init__(
        self, rows: np.ndarray, vectors: np.ndarray, copy_counts: np.ndarray
    ) -> None:
        self.tree = CoverTree(vectors[rows])
        self._rows = rows[self.tree.order]
        prefix_sums = lengths_to_offsets(copy_counts[self._rows])
        self.weights = (
            prefix_sums[self.tree.starts + self.tree.sizes]
            - prefix_sums[self.tree.starts]
        )
        self.centres = self._rows[self.tree.starts]
        self.gains = np.zeros_like(self.weights)

    def rows_below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in the subtrees of ``nodes`` and each row's ancestor node."""
        sizes = self.tree.sizes[nodes]
        return self._rows[concat_ranges(self.tree.starts[nodes], sizes)], np.repeat(
            nodes, sizes
        )


def _iter_tile_blocks(tile: pa.Table) -> Iterator[_TileBlock]:
    vectors = to_matrix(tile["vector"])
    copy_counts = tile["copies"]
    block_ids = tile["block"].to_numpy()
    for block_id in np.unique(block_ids):
        yield _TileBlock(
            np.flatnonzero(block_ids == block_id), vectors, copy_counts.to_numpy()
        )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched ``node`` with its ``links`` count and component ``root`` in this tile."""
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    blocks = list(_iter_tile_blocks(tile))
    low, high = blocks[0], blocks[-1]
    is_block_missing = low is high and tile["low"][0] != tile["high"][0]
    for a, b in (
        ()
        if is_block_missing
        else find_similar_node_pairs(low.tree, high.tree, threshold)
    ):
        is_self_pair = (a == b) & (low is high)
        np.add.at(low.gains, a, high.weights[b])
        np.add.at(high.gains, b[~is_self_pair], low.weights[a[~is_self_pair]])
        self_pair_rows, _ = low.rows_below(a[is_self_pair])
        link_counts[self_pair_rows] -= copy_counts[self_pair_rows]
        _union_sets(roots, low.centres[a], high.centres[b])
    for block in blocks:
        rows, ancestors = block.rows_below(np.flatnonzero(block.gains))
        np.add.at(link_counts, rows, block.gains[ancestors])
        _union_sets(roots, rows, block.centres[ancestors])
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _with_embedding_keys(
    embeddings: DataFrame, id_column: str, vector_column: str, group_key: Column
) -> DataFrame:
    """Select ``id``, ``vector``, ``space`` and ``fingerprint``.

    ``space`` is a hash of the group key and vector length. Only vectors in the same space can be
    linked, and it is null for rows that cannot be linked at all.
    """
    vector = F.col(vector_column)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    can_link = (
        group_key.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )

    def hash_columns(*columns: Column) -> Column:
        aliased = (column.alias(str(index)) for index, column in enumerate(columns))
        return fingerprint(F.to_json(F.struct(*aliased)))

    # Key rows that cannot be linked by their ID to avoid skew in the join.
    join_key = F.when(can_link, hash_columns(group_key, vector)).otherwise(
        hash_columns(F.col(id_column))
    )
    return embeddings.select(
        F.col(id_column).alias("id"),
        vector.alias("vector"),
        F.when(can_link, hash_columns(group_key, F.size(vector))).alias("space"),
        join_key.alias("fingerprint"),
    )


def mark_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the ID, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts a row's direct links, including exact duplicates. ``component_id`` is the
    smallest ID in the row's connected component, and ``kept`` is true for rows with that ID.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different lengths. Duplicate rows count as separate vectors. Null IDs sort
    last. Empty input gives empty output, and other columns are ignored.

    Args:
        group_column: If set, only rows with the same non-null value in this column are linked.
        block_rows: Target number of vectors per block. Each task holds two blocks. Does not affect
            the result.
    """
    if not -1 <= threshold <= 1 or block_rows < 1:
        raise ValueError("the threshold must be a cosine, and a block must hold a row")
    group_key = F.lit(0) if group_column is None else F.col(group_column)
    keyed_df = _with_embedding_keys(embeddings, id_column, vector_column, group_key)
    distinct_records = DistinctRecords(keyed_df.filter(F.col("space").isNotNull()))
    cells = _assign_cells(
        distinct_records.table,
        distinct_records.count,
        cosine_to_distance(threshold),
        max(block_rows // 4, 1),
    )
    matches_df = checkpoint(
        _tiles(
            checkpoint(distinct_records.table.withColumn("cells", cells)), block_rows
        )
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "node BIGINT, links BIGINT, root BIGINT",
        )
    )
    edges_df = matches_df.filter(F.col("node") != F.col("root")).selectExpr(
        "node AS src", "root AS dst"
    )
    clusters = DuplicateClusters(distinct_records, edges_df)
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = clusters.table.join(link_counts_df, "node", "left").select(
        "fingerprint",
        "class_id",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    component_id = F.coalesce("class_id", "id")
    return clusters.attach(
        keyed_df, checkpoint(linked_df), "fingerprint", "left"
    ).select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
