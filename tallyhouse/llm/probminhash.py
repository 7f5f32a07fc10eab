"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020).

The similarity of weights x and y is the sum, over their common shingles i, of
1 / sum over j of max(x_j / x_i, y_j / y_i). For equal weights it is the Jaccard similarity of sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    row_sums,
    offsets_to_row_indices,
    run_start_mask,
)
from tallyhouse.llm.text import Words, hash_word_windows

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
EMPTY_REGISTER = np.uint64(np.float32(np.inf).view(np.uint32)) << 32
ARRIVALS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build weighted shingles, splitting words on ASCII whitespace and lowercasing A-Z.

        A shingle that occurs n times has weight 1 + ln n, so that a heavily repeated line does not
        dominate. A text with fewer than ``width`` words, even an empty one, yields one shingle.
        """
        words = Words.of(texts, fold_case=True)
        word_counts = np.diff(words.bounds)
        hashes = np.insert(words.hashes(), words.bounds[:-1][word_counts == 0], 0)
        offsets = sizes_to_offsets(np.maximum(word_counts, 1))
        windows, is_valid = hash_word_windows(hashes, offsets, width)
        is_valid[offsets[:-1]] = True
        windows = windows[is_valid]
        offsets = sizes_to_offsets(row_sums(is_valid, offsets))
        for text_windows in np.split(windows, offsets[1:-1]):
            text_windows.sort()
        is_first = run_start_mask(windows)
        is_first[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_first)
        weights = 1 + np.log(np.diff(run_starts, append=len(windows)))
        return cls(windows[run_starts], weights, np.searchsorted(run_starts, offsets))

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute the ProbMinHash signature of each text.

        Two texts agree in a register with probability equal to their similarity.

        Each shingle generates arrivals from a Poisson process seeded by its hash, with its weight
        as the rate. Each arrival goes to a random register, which keeps the earliest shingle.
        A shingle is dropped once its arrival time exceeds that of every register of its text.
        """
        registers = np.full((len(self.bounds) - 1, n_registers), EMPTY_REGISTER)
        rows = offsets_to_row_indices(self.bounds)
        seeds = self.hashes
        scales = (1 / self.weights).astype(np.float32)
        elapsed = np.zeros(len(seeds), np.float32)
        n_arrivals = 0
        while len(seeds):
            batch_size = min(
                max(ARRIVALS_PER_STEP // len(seeds), 1), n_arrivals // 2 + 1
            )
            counters = np.arange(
                n_arrivals + 1, n_arrivals + batch_size + 1, dtype=np.uint64
            )
            draws = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
            uniform = ((draws >> 40).astype(np.float32) + 1) / (1 << 24)
            times = -np.log(uniform) * scales
            # Accumulate sequentially so that rounding does not depend on the batch size.
            for step_times in times:
                step_times += elapsed
                elapsed = step_times
            targets = ((draws & LOW_32_BITS_MASK) * n_registers >> 32).view(
                np.int64
            ) + rows * n_registers
            packed = (
                times.view(np.uint32).astype(np.uint64) << 32 | seeds & LOW_32_BITS_MASK
            )
            np.minimum.at(registers.reshape(-1), targets.ravel(), packed.ravel())
            max_times = (registers.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
            active = np.flatnonzero(elapsed <= max_times[rows])
            rows = rows[active]
            seeds = seeds[active]
            scales = scales[active]
            elapsed = elapsed[active]
            n_arrivals += batch_size
        return registers & LOW_32_BITS_MASK

    def similarity(self, left_row: int, right_row: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        With the common shingles sorted by x / y, the maximum is y's term up to a given shingle and
        x's term after it, so two cumulative sums give all denominators.
        """
        left, right = (
            slice(*self.bounds[row : row + 2]) for row in (left_row, right_row)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.hashes[left], self.hashes[right], True, True
        )
        x = self.weights[left][left_idx]
        y = self.weights[right][right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sums = self.weights[left].sum() - np.cumsum(x)
        y_prefix_sums = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per band of registers. Different bands never share a bucket."""
    salted = mix64(
        signatures
        + np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
