"""Cluster a bounded set of texts into near-duplicate groups within a single task."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges, row_sums
from tallyhouse.llm.probminhash import Shingles

# Floating-point tolerance, so that a similarity equal to the threshold still passes.
EPSILON = 1e-9


def cluster_texts(
    shingles: Shingles, buckets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return, for each text, the lowest index in its connected component.

    Two texts are linked if they share a bucket and their similarity reaches the threshold. The
    traversal only compares against unvisited texts, so n duplicates take O(n) comparisons.
    """
    scorer = _SimilarityScorer(shingles)
    min_score = threshold - EPSILON
    roots = np.arange(len(buckets))
    unvisited = np.flatnonzero(scorer.shared_weight >= min_score * scorer.totals)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            node = stack.pop()
            candidates = unvisited[(buckets[unvisited] == buckets[node]).any(axis=1)]
            if len(candidates) and (
                matches := scorer.similar(node, candidates, min_score)
            ):
                roots[matches] = root
                unvisited = unvisited[roots[unvisited] != root]
                stack += matches
    return roots


class _SimilarityScorer:
    """Compares one text against many candidates using dense shingle ids."""

    def __init__(self, shingles: Shingles) -> None:
        self._shingles = shingles
        _, self._numbers, doc_freqs = np.unique(shingles.hashes, False, True, True)
        self._weight_of = np.zeros(len(doc_freqs))
        self.totals = row_sums(shingles.weights, shingles.bounds)
        # The fraction of a text's weight in shared shingles is an upper bound on its similarity
        # to any other text.
        is_shared = doc_freqs[self._numbers] > 1
        self.shared_weight = row_sums(shingles.weights * is_shared, shingles.bounds)

    def similar(
        self, query: int, candidates: np.ndarray, min_score: float
    ) -> list[int]:
        """Return the candidates whose similarity to text ``query`` is at least ``min_score``.

        Using the query's term (``x``) for every common shingle gives an upper bound on the
        similarity, which is exact if the common shingles have equal weights. The full similarity
        is computed only where the bound passes but may be inexact.
        """
        weights = self._shingles.weights
        bounds = self._shingles.bounds
        query_slice = slice(*bounds[query : query + 2])
        sizes = bounds[candidates + 1] - bounds[candidates]
        entries = concat_ranges(bounds[candidates], sizes)
        self._weight_of[self._numbers[query_slice]] = weights[query_slice]
        x = self._weight_of[self._numbers[entries]]
        self._weight_of[self._numbers[query_slice]] = 0

        common = np.flatnonzero(x)
        x = x[common]
        y = weights[entries[common]]
        offsets = np.searchsorted(common, sizes_to_offsets(sizes))
        unmatched_weight = np.repeat(
            self.totals[candidates] - row_sums(y, offsets), np.diff(offsets)
        )
        may_match = (
            row_sums(1 / (self.totals[query] / x + unmatched_weight / y), offsets)
            >= min_score
        )
        is_exact = row_sums(x != y, offsets) == 0
        return [
            candidate
            for candidate, bound_is_exact in zip(
                candidates[may_match].tolist(), is_exact[may_match]
            )
            if bound_is_exact
            or self._shingles.similarity(query, candidate) >= min_score
        ]
