"""Cover trees over unit vectors, with a dual-tree search for all pairs above a cosine threshold.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006, and Curtin et
al., "Tree-Independent Dual-Tree Algorithms", 2013. Distances are Euclidean, between unit vectors.
"""

import math
from collections.abc import Iterator

import numpy as np

from linkrank.llm.arrays import concat_ranges

DISTANCE_TOLERANCE = 1e-6
"""Slack added to distance bounds. It exceeds the rounding error, so pruning never drops a match."""

_SMALL_POINT_COUNT = 16
_ROW_BATCH_SIZE = 128

# Up to this many pairs, row-wise dot products are cheaper than a separate matrix multiplication.
_SMALL_PAIR_COUNT = 256

_NodePairs = tuple[np.ndarray, np.ndarray]
_ComparedPairs = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Left tree nodes, right tree nodes, and the cosine similarity of each pair's centres."""


def cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and avoids over- or underflow in norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize finite, non-zero vectors to unit length."""
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_greedy_centers(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius``, choosing centres greedily in input order."""
    centres = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        neighbour_masks = (
            points[unassigned[:_ROW_BATCH_SIZE]] @ points[unassigned].T
            >= 1 - radius**2 / 2
        )
        for point, is_neighbour in zip(unassigned, neighbour_masks):
            if centres[point] < 0:
                neighbours = unassigned[is_neighbour]
                centres[neighbours[centres[neighbours] < 0]] = centres[point] = point
    return centres


class CoverTree:
    """A cover tree over one or more vectors, stored in flat arrays. Node 0 is the root.

    The children of a node cover its points with balls whose radius is the next smaller power of
    two, and their centres are further apart than that. The first child inherits the node's centre.
    Levels without a split are skipped, and all children of a node with few points are leaves.

    Attributes:
        order: Input row indices, ordered so that each node is a contiguous range starting with its
            centre.
        starts, sizes: Each node's range in ``order``.
        radii: The distance from each node's centre to its farthest point.
        child_counts: The number of children of each node.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        points = normalize_vectors(vectors)
        self.order = np.arange(len(points))
        starts, sizes, nodes = [0], [len(points)], []
        for node, (start, size) in enumerate(zip(starts, sizes)):
            if size == 1:
                nodes.append((0.0, node, 1))
                continue
            radius, child_offsets = self._split(
                points, self.order[start : start + size]
            )
            nodes.append((radius, len(starts), len(child_offsets)))
            starts += (start + child_offsets).tolist()
            sizes += np.diff(child_offsets, append=size).tolist()
        self.starts = np.array(starts)
        self.sizes = np.array(sizes)
        self.radii, self._first_children, self.child_counts = map(np.array, zip(*nodes))
        self._points, self._vectors = points[self.order], vectors[self.order]

    @staticmethod
    def _split(points: np.ndarray, indices: np.ndarray) -> tuple[float, np.ndarray]:
        """Sort a node's ``indices`` by child, in place. Return its radius and the child offsets."""
        members = points[indices]
        radius = float(cosine_to_distance((members @ members[0]).min()))
        if len(indices) <= _SMALL_POINT_COUNT or radius < DISTANCE_TOLERANCE:
            return radius, np.arange(len(indices))
        centres = _assign_greedy_centers(
            members, 2.0 ** math.floor(math.log2(0.99 * radius))
        )
        indices[:] = indices[np.argsort(centres, kind="stable")]
        return radius, np.flatnonzero(np.diff(np.sort(centres), prepend=-1))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated children of ``nodes``. A leaf is its own child."""
        return concat_ranges(self._first_children[nodes], self.child_counts[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the unit vectors at the centres of ``nodes``."""
        return self._points[self.starts[nodes]]

    def cosines(
        self, nodes: np.ndarray, other: "CoverTree", other_nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of paired centres directly, for reproducible rounding."""
        x = _rescale_vectors(self._vectors[self.starts[nodes]])
        y = other._vectors[other.starts[other_nodes]]
        y = _rescale_vectors(y)
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _find_nearby_pairs(
    left: CoverTree,
    left_nodes: np.ndarray,
    right: CoverTree,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[_ComparedPairs]:
    """Yield the pairs in the nodes' cross product whose balls are at most ``max_distance`` apart."""
    centres = right.centres(right_nodes).T
    radii = right.radii[right_nodes] + max_distance + DISTANCE_TOLERANCE
    for start in range(0, len(left_nodes), _ROW_BATCH_SIZE):
        batch = left_nodes[start : start + _ROW_BATCH_SIZE]
        cosines = left.centres(batch) @ centres
        matches = np.flatnonzero(
            cosines >= 1 - (left.radii[batch, None] + radii) ** 2 / 2
        )
        yield batch[matches // len(right_nodes)], right_nodes[
            matches % len(right_nodes)
        ], cosines.take(matches)


def _expand_child_pairs(
    left: CoverTree, a: np.ndarray, right: CoverTree, b: np.ndarray, max_distance: float
) -> Iterator[_ComparedPairs]:
    """Expand node pairs ``a, b`` into batches of child pairs that may be within ``max_distance``."""
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    is_small = (
        np.bincount(a, left.child_counts[a] * right.child_counts[b])[a]
        <= _SMALL_PAIR_COUNT
    )
    small_indices = np.flatnonzero(is_small)
    for batch in (
        small_indices[start : start + _SMALL_PAIR_COUNT]
        for start in range(0, len(small_indices), _SMALL_PAIR_COUNT)
    ):
        right_parents = np.repeat(b[batch], left.child_counts[a[batch]])
        left_children = np.repeat(
            left.children(a[batch]), right.child_counts[right_parents]
        )
        right_children = right.children(right_parents)
        yield left_children, right_children, np.vecdot(
            left.centres(left_children), right.centres(right_children)
        )
    left_parents, group_starts = np.unique(a[~is_small], return_index=True)
    for left_parent, right_parents in zip(
        left_parents[:, None], np.split(b[~is_small], group_starts[1:])
    ):
        yield from _find_nearby_pairs(
            left,
            left.children(left_parent),
            right,
            right.children(right_parents),
            max_distance,
        )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[_NodePairs]:
    """Yield batches of node pairs whose point pairs all have cosine similarity >= ``threshold``.

    Each matching pair of points belongs to exactly one node pair. Both trees are traversed together.
    Node pairs that are too far apart are pruned, and those entirely within the threshold are emitted
    without further expansion. A self-join (``left is right``) yields each unordered pair once, and
    may pair a node with itself.
    """
    max_distance = cosine_to_distance(threshold)

    def traverse(
        left_parents: np.ndarray, right_parents: np.ndarray
    ) -> Iterator[_NodePairs]:
        for a, b, cosines in _expand_child_pairs(
            left, left_parents, right, right_parents, max_distance
        ):
            distances = cosine_to_distance(cosines)
            radius_sums = left.radii[a] + right.radii[b] + DISTANCE_TOLERANCE
            is_candidate = distances - radius_sums <= max_distance
            if left is right:
                is_candidate &= left.starts[a] <= right.starts[b]
            is_match = is_candidate & (distances + radius_sums <= max_distance)
            is_borderline = (
                is_candidate & ~is_match & (left.sizes[a] == 1) & (right.sizes[b] == 1)
            )
            needs_expansion = is_candidate & ~is_match & ~is_borderline
            if is_borderline.any():
                is_match[is_borderline] = (
                    left.cosines(a[is_borderline], right, b[is_borderline]) >= threshold
                )
            if is_match.any():
                yield a[is_match], b[is_match]
            if needs_expansion.any():
                yield from traverse(a[needs_expansion], b[needs_expansion])

    root = np.zeros(1, int)
    return traverse(root, root)
