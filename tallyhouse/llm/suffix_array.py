"""Longest previous and next factors from a suffix array (Crochemore and Ilie, 2008).

The longest previous factor at a position is the longest substring starting there that also starts
at an earlier position. Only two earlier suffixes need to be checked for the longest common prefix:
the nearest suffix array entry on each side with a smaller position. Using larger positions instead
gives the longest next factor.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import sliding_uint64, run_start_mask

INITIAL_PREFIX_BYTES = 4


class SuffixArray:
    """The suffixes of ``data`` at ascending ``starts``, sorted by their first ``max_length`` bytes.

    Built by prefix doubling. Each start must begin a valid window of ``max_length`` bytes, and
    reported lengths are capped at ``max_length``.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, max_length: int) -> None:
        self._limit = max_length
        self._ranks = {1: data}
        width = min(INITIAL_PREFIX_BYTES, max_length)
        prefixes = sliding_uint64(data)[:-1].byteswap()
        for prefix_width in (min(2, width), width):
            self._ranks[prefix_width] = (prefixes >> 64 - 8 * prefix_width).astype(
                np.uint32
            )
        ranks = _dense_ranks(self._ranks[width].astype(np.uint64))
        while width < max_length:
            step = min(width, max_length - width)
            rank_pairs = (
                ranks[:-step].astype(np.uint64) << int(ranks.max()).bit_length()
                | ranks[step:]
            )
            width += step
            ranks = self._ranks[width] = _dense_ranks(rank_pairs)
        self.order = _sorted_order(ranks[starts].astype(np.uint64))[0]
        self.positions = starts[self.order]

    def longest_previous_factors(self) -> np.ndarray:
        """Return, for each start, the byte length of its longest match at an earlier start."""
        return self._longest_factors(self.order)

    def longest_next_factors(self) -> np.ndarray:
        """Return, for each start, the byte length of its longest match at a later start."""
        return self._longest_factors(len(self.order) - self.order)

    def _longest_factors(self, scan_order: np.ndarray) -> np.ndarray:
        last = len(scan_order) - 1
        factors = np.zeros(len(scan_order), np.int64)
        for neighbours in (
            find_previous_smaller(scan_order),
            last - find_previous_smaller(scan_order[::-1])[::-1],
        ):
            entries = np.flatnonzero((neighbours >= 0) & (neighbours <= last))
            positions = self.positions[entries]
            neighbour_positions = self.positions[neighbours[entries]]
            lcp = self._common_prefix(positions, neighbour_positions)
            np.maximum.at(factors, self.order[entries], lcp)
        return factors

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return capped longest common prefix lengths by comparing ranks at decreasing widths."""
        full_ranks = self._ranks[self._limit]
        lengths = np.full(len(left), self._limit)
        mismatches = np.flatnonzero(full_ranks[left] != full_ranks[right])
        left, right = left[mismatches], right[mismatches]
        lcp = np.zeros(len(mismatches), np.int64)
        for width, ranks in sorted(self._ranks.items(), reverse=True)[1:]:
            left_ranks, right_ranks = (
                ranks.take(start + lcp, mode="clip") for start in (left, right)
            )
            is_match = left_ranks == right_ranks
            lcp += width * (is_match & (lcp + width <= self._limit))
        lengths[mismatches] = lcp
        return lengths


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each value, or -1 if none.

    Values must be distinct and non-negative. Using a sparse table of range minima, each index
    skips backwards over progressively shorter ranges whose minimum exceeds its value.
    """
    values = values.astype(np.int32)
    minima = [np.append(np.int32(-1), values[:-1])]
    while (span := 1 << len(minima) - 1) < len(values):
        next_level = minima[-1].copy()
        np.minimum(minima[-1][span:], minima[-1][:-span], out=next_level[span:])
        minima.append(next_level)
    ends = np.arange(len(values))
    active = np.flatnonzero(minima[0][: len(values)] > values)
    cursors = active.copy()
    active_values = values[active]
    for level in reversed(range(len(minima))):
        cursors -= (minima[level][cursors] > active_values) * (1 << level)
    ends[active] = cursors
    return ends - 1


def _sorted_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices and sorted keys. A packed sort is much faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order, sorted_keys = _sorted_order(keys)
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(
        run_start_mask(sorted_keys).astype(np.uint32), dtype=np.uint32
    )
    return ranks
