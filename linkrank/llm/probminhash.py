"""Weighted shingles, probability Jaccard similarity, and ProbMinHash signatures to estimate it.

Based on Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity", 2020, and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard
Index of Probability Distributions", 2018.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from linkrank.llm.arrays import (
    hash_combine,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from linkrank.llm.words import TokenizedTexts, normalize_unicode


class Shingles:
    """The distinct shingles of ``shingle_size`` words for each text in a batch.

    A shorter text yields one shingle, and a text with no words yields none. A shingle that occurs n
    times has weight 1 + ln n, so repeats count but a single repeated line cannot dominate.

    Attributes:
        hashes, weights: Shingle hashes and weights for all texts, sorted by hash within each text.
        offsets: The start offset of each text's shingles.
    """

    def __init__(self, texts: pa.Array, shingle_size: int) -> None:
        words = TokenizedTexts(normalize_unicode(texts))
        padding = (shingle_size - 1) * np.arange(len(texts) + 1)
        padded = np.zeros(len(words.codes) + padding[-1], np.uint64)
        padded[concat_ranges(words.offsets[:-1] + padding[:-1], words.counts)] = (
            words.hashes()
        )
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1] + padding[:-1], counts)
        hashes = hash_combine(*(padded[k:][starts] for k in range(shingle_size)))
        offsets = lengths_to_offsets(counts)

        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_run_start = np.append(hashes != np.roll(hashes, 1), True)
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        self.hashes = hashes[run_starts[:-1]]
        self.weights = 1 + np.log(np.diff(run_starts))
        self.offsets = np.searchsorted(run_starts, offsets)

    def _of(self, text_index: int) -> slice:
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    def signatures(self, signature_size: int) -> np.ndarray:
        """Return ``signature_size`` shingle hashes per text, all 0 for a text with no shingles.

        Two signatures match in a slot with probability equal to the texts' similarity. Each shingle
        generates arrivals at random slots as a Poisson process whose rate is its weight, and each
        slot keeps the shingle with the earliest arrival. Sampling stops for a shingle once its
        arrival time exceeds the minimum recorded in every slot of its text.
        """
        min_times = np.full((len(self.offsets) - 1, signature_size), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_indices = offsets_to_parent_indices(self.offsets)
        last_times, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            draw_indices = np.arange(num_draws, num_draws + 1 + num_draws // 3)
            random_bits = hash_combine(hashes[None, :], draw_indices[:, None])
            intervals = -np.log(((random_bits >> 32) + 0.5) / 2**32) / rates
            times = last_times + np.cumsum(intervals, axis=0)
            slots = text_indices * signature_size + (
                ((random_bits & 0xFFFFFFFF) * signature_size) >> 32
            ).view(np.int64)
            np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times.ravel()[slots])
            signatures.ravel()[slots.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_indices])
            hashes = hashes[active]
            rates = rates[active]
            text_indices = text_indices[active]
            last_times = times[-1][active]
            num_draws += len(draw_indices)
        return signatures

    def similarity(self, left_index: int, right_index: int) -> float:
        """Return the exact probability Jaccard similarity of two texts, rounded to 12 decimals.

        For weights x and y, this is the sum over shared shingles i of
        ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)``. With equal weights it reduces to plain
        Jaccard similarity. Sorting by x / y turns the inner sums into cumulative sums.
        """
        left = self._of(left_index)
        right = self._of(right_index)
        _, left_shared, right_shared = np.intersect1d(
            self.hashes[left], self.hashes[right], True, True
        )
        x = self.weights[left][left_shared]
        y = self.weights[right][right_shared]
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        x_suffix_sums = self.weights[left].sum() - np.cumsum(x) + x
        y_prefix_sums = self.weights[right].sum() - y.sum() + np.cumsum(y) - y
        return round(float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y))), 12)

    @cached_property
    def _codes(self) -> np.ndarray:
        return pa.array(self.hashes).dictionary_encode().indices.to_numpy()

    def upper_bounds(
        self, query_index: int, candidate_indices: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the similarity between the query text and each candidate.

        Every text must have at least one shingle. If the shared shingles account for fractions a
        and b of two texts' total weights, their similarity is at most ``ab / (a + b - ab)``. The
        bound is exact for equal weights.
        """
        query_weights = np.zeros(len(self.hashes))
        query_weights[self._codes[self._of(query_index)]] = self.weights[
            self._of(query_index)
        ]
        sizes = self.offsets[candidate_indices + 1] - self.offsets[candidate_indices]
        positions = concat_ranges(self.offsets[candidate_indices], sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        matched_weights = query_weights[self._codes[positions]]
        weights = self.weights[positions]
        a = (
            np.add.reduceat(matched_weights, starts)
            / self.weights[self._of(query_index)].sum()
        )
        b = np.add.reduceat(weights * (matched_weights > 0), starts) / np.add.reduceat(
            weights, starts
        )
        return a * b / np.maximum(a + b - a * b, 1e-300) + 1e-9
